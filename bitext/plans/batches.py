"""Batches of training examples of similar length, in random order.

Examples are numbered by length within their split, and each ``BATCH`` neighbours
form a batch. Then the batches are numbered anew by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.tokens13a import tokenize_13a
from bitext.operators.numbering import numbered
from bitext.plans.common import output_dir, read_partitioned, write_partitioned
from bitext.plans.prepare import current_pairs
from bitext.plans.training import MAX_LENGTH, prompt_rows
from bitext.sources.store import stored
from bitext.sources.tables import read_table

BATCH = 8


def count_words(text: str) -> Column:
    return F.size(tokenize_13a(text))


def group_by_length(examples: DataFrame, batch_size: int = BATCH, seed: int = 0) -> DataFrame:
    """``examples`` (split, sn, length and others; sn occurs once) with ``batch`` and
    ``padded_length``, the greatest length of the batch.

    Every batch of a split but one is full. A split's padding is below ``batch_size``
    times the range of its lengths, however many examples it has."""
    placed = numbered(examples, "_place", ["split"], ["length"], [F.lit(seed), F.col("sn")])
    placed = placed.withColumn("_batch", F.floor(F.col("_place") / batch_size)).drop("_place")
    batches = placed.groupBy("split", "_batch").agg(F.max("length").alias("padded_length"))
    return placed.join(numbered(batches, "batch", ["split"], [], [F.lit(seed), F.col("_batch")]), ["split", "_batch"]).drop("_batch")


def length_grouped_batches(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    count_tokens: Callable[[str], Column] = count_words,
    max_length: int = MAX_LENGTH,
    batch_size: int = BATCH,
    seed: int = 0,
) -> DataFrame:
    """Write the current training examples in batches, per split, and return them.

    ``count_tokens`` gives the number of tokens of a text column; pass one that uses
    the model's tokenizer."""
    pairs = current_pairs(read_table(spark, source_dir, "corpus_rows"), read_table(spark, source_dir, "test_rows"))
    length = F.least(count_tokens("prompt"), F.lit(max_length)).cast("int")
    # Numbering reads the examples several times; their tokens are counted once.
    examples = stored(prompt_rows(pairs).select("split", "sn", "prompt", length.alias("length")), "measured_examples")
    batches = group_by_length(examples, batch_size, seed).select("split", "batch", "sn", "prompt", "length", "padded_length")
    path = output_dir(spark, "length_grouped_batches", source_dir, out_dir)
    write_partitioned(batches, path)
    return read_partitioned(spark, path, batches.schema, batches.columns)
