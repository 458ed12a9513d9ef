"""Readers for the corpus tables and the folders that jobs write under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitext.sources.store import remove_own
from bitext.sources.workspace import fresh_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a result to the shared folder and read it back. This cuts the
    lineage: a lost executor repeats no earlier step, and no step runs twice."""
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Tables of an iteration, of which only the last is kept."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, fresh_dir(spark, "llm", name)
        self.made = 0

    def next(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the table before, then remove that one."""
        df.write.parquet(f"{self.path}/{self.made}")
        if self.made:
            remove_own(self.spark, f"{self.path}/{self.made - 1}")
        self.made += 1
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{self.made - 1}")
