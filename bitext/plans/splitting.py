"""A new division into training and validation pairs that keeps documents, and
documents with a sentence in common, on one side."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators.components import connected
from bitext.operators.corpus import domain_filter, normalize_columns, pair_projection
from bitext.operators.joins import attach
from bitext.operators.numbering import numbered
from bitext.operators.upsert import upsert_corpus
from bitext.plans.common import output_dir, read_partitioned, write_partitioned
from bitext.plans.prepare import cleanse
from bitext.sources.tables import read_table

VALIDATION_SHARE = 1 / 9


def groups_to_take(counts: dict[int, int], share: float) -> dict[int, int]:
    """How many groups of each size go to validation, given how many there are.

    Each size gives its share, rounded down. What is still free is filled from the
    largest size to the smallest, so that no group left over would fit."""
    part = Fraction(share).limit_denominator(1_000_000)
    taken = {size: int(n * part) for size, n in counts.items()}
    free = int(sum(size * n for size, n in counts.items()) * part) - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        more = min(counts[size] - taken[size], free // size)
        taken[size] += more
        free -= more * size
    return taken


def divide(pairs: DataFrame, share: float = VALIDATION_SHARE, seed: int = 0) -> DataFrame:
    """``pairs`` (doc_id, input and others) with ``split``: train or validation.

    No document and no input is in both. Validation gets at most ``share`` of the rows,
    and as many whole groups as fit. The driver sees one row for each size of group;
    N pairs have fewer than the root of 2 N sizes."""
    texts = pairs.groupBy("input").agg(F.min("doc_id").alias("to"))
    shared = attach(pairs.select("input", F.col("doc_id").alias("node")), texts, "input", F.col("node"))
    roots = connected(shared.select("node", "to")).withColumnRenamed("node", "doc_id")
    documents = pairs.groupBy("doc_id").agg(F.count("*").alias("rows")).join(roots, "doc_id", "left")
    documents = documents.withColumn("root", F.coalesce("root", "doc_id"))
    groups = documents.groupBy("root").agg(F.sum("rows").alias("size"))
    taken = groups_to_take({r["size"]: r["count"] for r in groups.groupBy("size").count().collect()}, share)
    limits = pairs.sparkSession.createDataFrame(list(taken.items()), "size long, taken long")
    placed = numbered(groups, "place", ["size"], [], [F.lit(seed), F.col("root")]).join(limits, "size")
    split = F.when(F.col("place") < F.col("taken"), "validation").otherwise("train")
    sides = attach(documents.select("doc_id", "root"), placed.select("root", split.alias("split")), "root", F.col("doc_id"))
    return attach(pairs, sides.select("doc_id", "split"), "doc_id", F.col("input"))


def clean_pairs(corpus: DataFrame) -> DataFrame:
    """The current medical pairs that pass cleansing, with their documents."""
    medical = domain_filter(upsert_corpus(corpus)).where("split in ('train', 'validation')")
    return cleanse(normalize_columns(medical.select("sn", "doc_id", *pair_projection("en", "ko"))))


def split_by_document(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, share: float = VALIDATION_SHARE, seed: int = 0
) -> DataFrame:
    """Divide the clean medical pairs anew, whatever split they were delivered with,
    write them per split and return them."""
    pairs = clean_pairs(read_table(spark, source_dir, "corpus_rows"))
    divided = divide(pairs, share, seed).select("split", "sn", "doc_id", "input", "output")
    path = output_dir(spark, "split_by_document", source_dir, out_dir)
    write_partitioned(divided, path)
    return read_partitioned(spark, path, divided.schema, divided.columns)
