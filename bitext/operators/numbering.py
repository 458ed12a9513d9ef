"""Gapless row numbers in large groups, from counts of small slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of the hash range that are counted and sorted on their own.
SLICES = 1024


def numbered(rows: DataFrame, name: str, within: list[str], first: list[str], hashed: list[Column]) -> DataFrame:
    """``rows`` with their place among those equal in ``within``, from 0, by ``first``,
    then by the hash of ``hashed``, which tells rows apart. No task sorts a whole group."""
    rows = rows.withColumn("_hash", F.xxhash64(*hashed)).withColumn("_slice", F.floor(F.col("_hash") / (2.0**64 / SLICES)))
    place = [*within, *first, "_slice"]
    before = Window.partitionBy(*within).orderBy(*first, "_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*place).agg(F.count("*").alias("_n"))
    counts = counts.select(*place, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("_hash", *hashed)) - 1
    return rows.withColumn("_inside", inside).join(counts, place).withColumn(name, F.col("_before") + F.col("_inside")).drop(
        "_hash", "_slice", "_inside", "_before"
    )
