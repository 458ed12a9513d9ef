"""BLEU (Papineni et al., 2002) as Spark aggregates.

Per row, the sufficient statistics are token lengths and, for n = 1..4, the
clipped n-gram matches and the n-gram totals. Matches are counted row by row on
Arrow batches, so no n-gram is ever shuffled or sorted. The statistics are
additive: a corpus score sums them over rows before dividing, which Spark
does as a partial and a final aggregate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.sources.shipping import ship_by_value

MAX_N = 4


def ngrams(tokens: Column, n: int) -> Column:
    """All n-grams of a token array, each joined by one space.

    Tokens never hold whitespace, so the space cannot create false matches.
    """
    grams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - n),
        lambda i: F.array_join(F.slice(tokens, i + 1, n), " "),
    )
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def clipped_matches(prediction: Column, reference: Column, max_n: int) -> Column:
    """Struct of ``match_1..n``: the n-grams that two token arrays share, each
    counted as often as the side that has fewer of it."""

    def grams(tokens: list[str], n: int) -> Counter:
        return Counter(zip(*(tokens[i:] for i in range(n))))

    def run(predictions: pd.Series, references: pd.Series) -> pd.DataFrame:
        found = []
        for p, r in zip(predictions, references):
            p, r, row = list(p), list(r), [0] * max_n
            for n in range(1, max_n + 1):
                row[n - 1] = (grams(p, n) & grams(r, n)).total()
                if not row[n - 1]:
                    break  # longer ones can't match either
            found.append(row)
        return pd.DataFrame(found, columns=names)

    names = [f"match_{n}" for n in range(1, max_n + 1)]
    ship_by_value("bitext")
    return F.pandas_udf(run, ", ".join(f"{name} long" for name in names))(prediction, reference)


def segment_stats(
    df: DataFrame,
    keys: Sequence[str],
    prediction_tokens: str = "pred_tokens",
    reference_tokens: str = "ref_tokens",
    max_n: int = MAX_N,
) -> DataFrame:
    """One row per key: ``pred_len, ref_len, match_1..n, total_1..n``."""
    pred, ref = F.col(prediction_tokens), F.col(reference_tokens)
    out = df.select(
        *keys,
        F.size(pred).cast("bigint").alias("pred_len"),
        F.size(ref).cast("bigint").alias("ref_len"),
        clipped_matches(pred, ref, max_n).alias("_found"),
    ).select(*keys, "pred_len", "ref_len", "_found.*")
    for n in range(1, max_n + 1):
        out = out.withColumn(f"total_{n}", F.greatest(F.col("pred_len") - (n - 1), F.lit(0)).cast("bigint"))
    return out


def corpus_score(stats: DataFrame, group_by: Sequence[str] = ("system",), max_n: int = MAX_N) -> DataFrame:
    """Corpus BLEU per group from row statistics: sums first, then ratios.

    ``precision_n`` is 0 when there are no n-grams; the brevity penalty is 1
    when the output is longer than the reference, ``exp(1 - r/c)`` otherwise
    and 0 for an empty output; BLEU is 0 when any n has no match.
    """
    sums = stats.groupBy(*group_by).agg(
        F.sum("pred_len").alias("c"),
        F.sum("ref_len").alias("r"),
        F.count(F.lit(1)).alias("pairs"),
        *[F.sum(f"match_{n}").alias(f"m{n}") for n in range(1, max_n + 1)],
        *[F.sum(f"total_{n}").alias(f"t{n}") for n in range(1, max_n + 1)],
    )
    return finish_corpus_score(sums, group_by, max_n)


def finish_corpus_score(sums: DataFrame, group_by: Sequence[str], max_n: int = MAX_N) -> DataFrame:
    """Turn summed statistics (``c, r, pairs, m1.., t1..``) into scores."""
    c, r = F.col("c"), F.col("r")
    precision = {
        n: F.when(F.col(f"t{n}") > 0, F.col(f"m{n}") / F.col(f"t{n}")).otherwise(F.lit(0.0)) for n in range(1, max_n + 1)
    }
    bp = F.when(c > r, F.lit(1.0)).when(c > 0, F.exp(1 - r / c)).otherwise(F.lit(0.0))
    any_zero = F.lit(False)
    log_sum = F.lit(0.0)
    for n in range(1, max_n + 1):
        any_zero = any_zero | (F.col(f"m{n}") == 0)
        log_sum = log_sum + F.log(precision[n])
    bleu = F.when(any_zero | (c == 0), F.lit(0.0)).otherwise(bp * F.exp(log_sum / max_n))
    return sums.select(
        *group_by,
        bleu.alias("bleu"),
        *[precision[n].alias(f"precision_{n}") for n in range(1, max_n + 1)],
        bp.alias("brevity_penalty"),
        F.try_divide(c, r).cast("double").alias("length_ratio"),
        c.cast("bigint").alias("translation_length"),
        r.cast("bigint").alias("reference_length"),
        F.col("pairs").cast("bigint").alias("pairs"),
    )
