"""Agreement between many outputs for one item, by character n-gram F-score.

An item's different texts are dealt into blocks, and each two blocks are compared
in one step of their own, so an item with very many outputs is spread over tasks.
Only sums leave a step, never single pairs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.functions.text import WS_CLASS
from bitext.operators.joins import attach
from bitext.sources.shipping import ship_by_value

MAX_N = 6
#: Different texts that one block holds on average.
BLOCK = 64
#: Agreements closer than this are equal.
TIE = 1e-9


def similarity_sums(texts: list[str], weights: np.ndarray, block: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each text, its similarities to the texts of its ``other`` block, times
    their weights. A text is compared with its own copies, but not with itself."""
    number: dict[tuple[str, int], int] = {}
    grams = []
    for text in texts:
        for n in range(1, MAX_N + 1):
            seen: Counter[str] = Counter()
            for i in range(len(text) - n + 1):
                gram = text[i : i + n]
                seen[gram] += 1
                # The second "ab" of a text matches only a second "ab": matches are clipped.
                grams.append(number.setdefault((gram, seen[gram]), len(number)))
    held = np.array(grams, np.int64)
    sizes = np.maximum(np.array([len(t) for t in texts])[:, None] - np.arange(MAX_N), 0)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts = ends - sizes
    sums = np.zeros(len(texts))
    for i in range(len(texts)):
        mine = np.zeros(len(number), bool)
        mine[held[starts[i, 0] : ends[i, -1]]] = True
        hits = np.append(0, np.cumsum(mine[held]))
        matches = hits[ends] - hits[starts]
        orders = np.maximum(((sizes > 0) & (sizes[i] > 0)).sum(axis=1), 1)
        precision = (matches / np.maximum(sizes[i], 1)).sum(axis=1) / orders
        recall = (matches / np.maximum(sizes, 1)).sum(axis=1) / orders
        both = 4 * precision + recall
        score = 5 * precision * recall / np.where(both > 0, both, 1)
        times = np.where(block == other[i], weights, 0)
        times[i] -= block[i] == other[i]
        sums[i] = score @ times
    return sums


def consensus(outputs: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each ``item_id``, the output that agrees most with all others.

    ``outputs`` has hyp_id, item_id, system, attempt and translated. Null texts are
    left out, and rows with one hyp_id are one output. ``agreement`` is the mean
    similarity to each other output, null where there is none; ties go to the lowest
    hyp_id. White space does not count."""

    def run(texts: pd.Series, weights: pd.Series, blocks: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([similarity_sums(list(t), *map(np.asarray, rest)) for t, *rest in zip(texts, weights, blocks, others)])

    ship_by_value("bitext")
    single = outputs.where("translated is not null").dropDuplicates(["hyp_id"])
    text = F.regexp_replace("translated", WS_CLASS, "")
    texts = single.groupBy("item_id", text.alias("text")).agg(F.count("*").alias("weight"), F.min("hyp_id").alias("hyp_id"))
    items = texts.groupBy("item_id").agg(F.sum("weight").alias("candidates"), F.ceil(F.count("*") / block).alias("blocks"))
    dealt = attach(texts, items, "item_id", F.col("text")).withColumn("block", F.pmod(F.xxhash64("text"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    steps = met.groupBy("item_id", "candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("hyp_id", "text", "weight", "block", "other")).alias("m")
    )
    sums = F.pandas_udf(run, "array<double>")("m.text", "m.weight", "m.block", "m.other")
    compared = steps.select("item_id", "candidates", F.inline(F.arrays_zip(F.col("m.hyp_id").alias("hyp_id"), sums.alias("sum"))))
    agreement = F.try_divide(F.sum("sum"), F.col("candidates") - 1)
    scores = compared.groupBy("item_id", "candidates", "hyp_id").agg(agreement.alias("agreement"))
    best = scores.groupBy("item_id").agg(F.max("agreement").alias("best"))
    tied = attach(scores, best, "item_id", F.col("hyp_id")).where(F.coalesce(F.col("best") - F.col("agreement") < TIE, F.lit(True)))
    chosen = tied.groupBy("item_id", "candidates").agg(F.min(F.struct("hyp_id", "agreement")).alias("c"))
    chosen = chosen.select("c.hyp_id", "candidates", "c.agreement")
    return single.join(chosen, "hyp_id").select("item_id", "hyp_id", "system", "attempt", "translated", "candidates", "agreement")
