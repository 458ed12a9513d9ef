"""Helpers shared by the jobs: scoping job folders to a source and writing
partitioned outputs that a rerun replaces."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from bitext.sources.workspace import job_dir

log = logging.getLogger("bitext")


def source_scope(source_dir: str) -> str:
    """Short stable name for a source folder, so tables built from different
    sources never merge into each other. A URI names its folder from anywhere."""
    name = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str:
    return out_dir or job_dir(spark, job, source_scope(source_dir))


def write_partitioned(df: DataFrame, path: str, partition_by=("split",)) -> None:
    """Overwrite ``path`` with Parquet, one folder per partition value.

    Each task writes its own file per value it holds; no shuffle is added,
    so a large split is written by as many tasks as it has partitions.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


# ---------------------------------------------------------------- reference SQL
# Building blocks for the DuckDB statements that state what some jobs
# return; tests run them over the same tables and compare.

SQL_WS = "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
SQL_NON_WS = "[^" + SQL_WS[1:]


def sql_normalize(x: str) -> str:
    """DuckDB form of ``normalize_text``."""
    return f"trim(regexp_replace(replace(replace({x}, '“', '\"'), '”', '\"'), '{SQL_WS}+', ' ', 'g'), ' ')"


def sql_blank(x: str) -> str:
    return f"({x} IS NULL OR NOT regexp_matches({x}, '{SQL_NON_WS}'))"


SQL_PREPARED_PAIRS = f"""
SELECT split, sn, item_id, {sql_normalize('input')} AS input, {sql_normalize('output')} AS output
FROM (
  SELECT split, sn, CAST(NULL AS BIGINT) AS item_id, en AS input, ko AS output
  FROM corpus_rows WHERE contains(domain, '의학')
  UNION ALL
  SELECT 'test', CAST(NULL AS VARCHAR), item_id, eng, kor FROM test_rows
)"""
