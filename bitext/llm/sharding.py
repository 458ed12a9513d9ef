"""Weighted rendezvous hashing of records to shards.

Every shard draws a score for a record from a hash of the record's key and
the shard's name, and the highest score wins. A new shard can only win records
for itself; all others stay where they are. A shard of weight 2 wins twice
as many records as one of weight 1.

A null key is a key like any other. Rows with equal keys share a shard. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.llm import tables

SHARDS = 16
#: Parts in which each shard's rows are numbered.
PARTS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``, by the shards' weights."""

    def score(shard: int, weight: float) -> Column:
        # (0, 1] from the top 53 bits; -w / ln(u) is the weighted draw.
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 1
        return F.when(drawn < F.lit(1 << 53), -weight / F.log(drawn / F.lit(float(1 << 53)))).otherwise(float("inf"))

    scores = F.array(*(F.struct(score(i, w).alias("score"), F.lit(-i).alias("shard")) for i, w in enumerate(weights)))
    return -F.array_max(scores)["shard"]


def numbered(rows: DataFrame, shard: str, *order: str) -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 without gaps.

    Rows are numbered in parts of a shard, and a small table with one row per
    part holds how many rows come before it.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    rows = rows.withColumn("_part", part)
    counts = rows.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    ahead = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(before), [shard, "_part"])  # at most PARTS rows per shard
        .withColumn("slot", F.col("_before") + F.col("_place"))
        .drop("_part", "_place", "_before")
    )


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = SHARDS) -> DataFrame:
    """Give every document of the ``documents`` table a shard and a slot, and
    name the shard it would have with one more shard."""
    text = F.coalesce("text", F.lit(""))
    rows = tables.read(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return numbered(rows, "shard", "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
