"""Table schemas, readers and writers."""

from bitext.sources.tables import SCHEMAS, PAIRS, read_table, read_stream, table_path
from bitext.sources.workspace import job_dir, fresh_dir, shared_root
from bitext.sources.csv_io import read_csv, write_csv, PANDAS_NA_MARKERS

__all__ = [
    "SCHEMAS",
    "PAIRS",
    "read_table",
    "read_stream",
    "table_path",
    "job_dir",
    "fresh_dir",
    "shared_root",
    "read_csv",
    "write_csv",
    "PANDAS_NA_MARKERS",
]
