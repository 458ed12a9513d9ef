"""Connected groups in a graph of numbered nodes (alternating large and small
stars, Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.operators.joins import attach
from bitext.sources.workspace import fresh_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its group, for every linked node but
    the roots. ``links`` has the columns ``node`` and ``to``, in any direction.

    Each round points nodes at the least node known so far and is written, so a lost
    executor repeats no earlier one."""
    path = fresh_dir(links.sparkSession, "components")
    rounds = 0

    def kept(edges: DataFrame) -> DataFrame:
        nonlocal rounds
        rounds += 1
        edges.select("node", "to").distinct().write.parquet(f"{path}/{rounds}")
        return links.sparkSession.read.schema(edges.select("node", "to").schema).parquet(f"{path}/{rounds}")

    def least(edges: DataFrame, node: str) -> DataFrame:
        return edges.groupBy(F.col("node").alias(node)).agg(F.min("to").alias("least"))

    edges = kept(links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")))
    while True:
        large = attach(edges, least(edges, "to"), "to", F.col("node"))
        edges = kept(large.select("node", F.coalesce("least", "to").alias("to")))
        small = attach(edges, least(edges, "node"), "node", F.col("to"))
        ends = F.explode(F.array("node", "to")).alias("node")
        edges = kept(small.select(ends, F.col("least").alias("to")).where("node <> to"))
        several = edges.groupBy("node").count().where("count > 1").select("node")
        chained = edges.select(F.col("to").alias("node")).distinct().join(edges.select("node"), "node", "left_semi")
        if several.union(chained).isEmpty():
            return edges.withColumnRenamed("to", "root")
