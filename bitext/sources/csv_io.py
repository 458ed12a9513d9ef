"""Header CSV that pandas-style readers and writers agree on.

Spark's defaults corrupt such files: a doubled quote is not an escape and a
quoted newline splits a record. These options fix both, keep whitespace at
both ends of a field and keep microseconds in timestamps. An empty field
means missing, so an empty string comes back as null; use Parquet between
stages where that matters.

Files are bound to the declared schema by header name, never by position:
each input is read with its own header and selected by name, so files with
different column orders union correctly and a missing column fails.
A ``multiLine`` file cannot be split across tasks, so convert deliveries to
Parquet once and keep CSV at the edges.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",  # files of one folder must share a header
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Markers that pandas reads as missing by default, in its own order.
PANDAS_NA_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with header CSV; one folder per partition value."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _parse(raw: Column, dtype: T.DataType, name: str, source: str) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampType):
        parsed = F.coalesce(F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT)), raw.try_cast(dtype))
    else:
        parsed = raw.try_cast(dtype)
    bad = raw.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"{source}: column {name} does not parse as {dtype.simpleString()}: "), raw)
    return F.when(bad, F.raise_error(message).cast(dtype)).otherwise(parsed)


def read_csv(
    spark: SparkSession,
    paths: Iterable[str],
    schema: T.StructType,
    na_markers: Iterable[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read header CSV inputs and bind them to ``schema`` by header name.

    Each path (a file, or a folder of files sharing a header) is read on its
    own; columns are chosen by name and parsed to the declared types, and a
    value that does not parse fails the job. ``na_markers`` (off by default)
    turns the listed strings into null in string columns.
    """
    frames = []
    markers = list(na_markers) if na_markers else None
    for path in paths:
        raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
        present = set(raw.columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path}: header lacks declared column(s) {missing}")
        cols = []
        for field in schema.fields:
            c = F.col(f"`{field.name}`")
            if markers and isinstance(field.dataType, T.StringType):
                c = F.when(c.isin(markers), F.lit(None)).otherwise(c)
            cols.append(_parse(c, field.dataType, field.name, path).alias(field.name))
        frames.append(raw.select(*cols))
    if not frames:
        raise ValueError("no CSV inputs given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
