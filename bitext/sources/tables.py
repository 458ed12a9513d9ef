"""Declared schemas of the project's tables and their readers.

Tables are read with their declared schema. Spark alone would read a declared
column that the files lack as nulls, so readers compare the names first and
fail when the plan is built.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_ROWS = T.StructType(
    [
        T.StructField("sn", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("en", T.StringType()),
        T.StructField("ko", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
    ]
)

TEST_ROWS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("kor", T.StringType()),
        T.StructField("eng", T.StringType()),
    ]
)

HYPOTHESES = T.StructType(
    [
        T.StructField("hyp_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("system", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("translated", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)

NOTES = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("charted_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

STEM_LEXICON = T.StructType([T.StructField("word", T.StringType()), T.StructField("stem", T.StringType())])

SYNONYM_LEXICON = T.StructType([T.StructField("word", T.StringType()), T.StructField("synonym", T.StringType())])

NOTE_REPLIES = T.StructType([T.StructField("note_id", T.LongType()), T.StructField("translated", T.StringType())])

GLOSSARY = T.StructType([T.StructField("en_term", T.StringType()), T.StructField("ko_term", T.StringType())])

FILE_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLE_READS = T.StructType(
    [
        T.StructField("read_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "glossary": GLOSSARY,
    "file_log": FILE_LOG,
    "table_reads": TABLE_READS,
    "note_replies": NOTE_REPLIES,
    "corpus_rows": CORPUS_ROWS,
    "test_rows": TEST_ROWS,
    "hypotheses": HYPOTHESES,
    "notes": NOTES,
    "stem_lexicon": STEM_LEXICON,
    "synonym_lexicon": SYNONYM_LEXICON,
}

# Pairs after preparation: corpus rows carry sn, test rows carry item_id.
PAIRS = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("sn", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    path = table_path(base_dir, name)
    _require_columns(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _require_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks declared column(s) {sorted(missing)}")


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, read in file order.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its folder through a name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    _require_columns(spark, path, SCHEMAS[name])
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
