"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before kept, and its decisions take effect: rows
leave or texts shrink. All but the last return the columns of the documents
they were given, with ``n_chars`` brought up to date. Between stages the rows
are written to the shared folder as Parquet and read again.

Null text and empty text fail the quality rules. A document whose whole text
is removed as a repeat leaves. Repeated rows become one row in the near-copy
stage. An empty table passes through all stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import near_copies, packing, quality, repeated_lines, repeated_passages, tables


def _others(docs: DataFrame) -> F.Column:
    """All columns but the text as one struct, so that no name can clash."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again from ``row`` and the new ``text``."""
    made = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*(made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, with cutoffs per language."""
    stratum = F.col("lang").alias("stratum")
    measured = tables.stored(quality.measure(docs.select("doc_id", stratum, "text")), "quality")
    cutoffs = tables.stored(quality.choose_cutoffs(measured, tables.read(spark, sf_dir, "labels")), "cutoffs")
    rows = quality.measure(docs.select(stratum, F.struct("*").alias("row"), "text"))
    return quality.judged(rows, cutoffs).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has."""
    rows = repeated_lines.remove_runs(docs.select(repeated_lines.document_key().alias("key"), _others(docs), "text"))
    return _restored(rows.where("n_removed_lines = 0 or text rlike '[^ \\t-\\r]'"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = near_copies.similar_groups(docs.select("doc_id", "text"))
    # Texts without words are in no group; each row stands for itself.
    group = F.struct("component", F.when(F.col("component").isNull(), F.struct("doc_id", "text_hash")).alias("alone"))
    one = groups.groupBy(group.alias("group")).agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept")
    rows = docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).alias("kept"), _others(docs), "text"
    )
    return _restored(rows.join(one, "kept", "left_semi").dropDuplicates(["kept"]), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out every passage of 200 bytes or more that occurs twice."""
    rows = repeated_passages.remove_passages(docs.select(repeated_passages.row_id().alias("id"), _others(docs), "text"), characters=True)
    rows = rows.withColumn("text", F.col("kept").cast("string"))
    return _restored(rows.where("n_removed = 0 or text rlike '[^ \\t-\\r]'"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length and like cost."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack(packing.tokenize(docs, f.read()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
