"""METEOR (Banerjee and Lavie, 2005) as a Spark job.

Alignment is one-to-one in three stages, each over tokens still unmatched:
equal tokens, then equal stems, then synonyms. In every stage prediction
positions are taken from last to first and each takes the last unmatched
reference position that qualifies.

Each row is aligned on its own, on Arrow batches, so no token is sorted or
shuffled but for the lexicons: the distinct words of a row that a lexicon knows
are looked up by a join and come back to the row as a short list.

Lexicons are caller tables: ``stem_lexicon(word, stem)`` and
``synonym_lexicon(word, synonym)``, used lower-cased. Spark joins them by
broadcast where their size allows it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.sources.shipping import ship_by_value

ALPHA, BETA, GAMMA = 0.9, 3.0, 0.5


def stem_table(stems: DataFrame) -> DataFrame:
    """word -> stem, lower-cased; one stem per word (the least on conflict)."""
    return stems.select(F.lower("word").alias("word"), F.lower("stem").alias("stem")).groupBy("word").agg(
        F.min("stem").alias("stem")
    )


def synonym_table(synonyms: DataFrame) -> DataFrame:
    """word -> every token it may align with in the synonym stage.

    The pair qualifies in either direction, so the table holds both.
    """
    s = synonyms.select(F.lower("word").alias("a"), F.lower("synonym").alias("b"))
    both = s.unionByName(s.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy(F.col("a").alias("word")).agg(F.array_sort(F.collect_set("b")).alias("syns"))


def align(prediction: list[str], reference: list[str], stems: dict[str, str], synonyms: dict[str, list[str]]) -> tuple[int, int]:
    """Number of matches and of chunks, which are maximal runs of matches adjacent
    in both texts."""
    partner: dict[int, int] = {}
    free = list(range(len(reference)))
    for known in ({}, stems):  # equal tokens, then equal stems
        places = defaultdict(list)
        for i in free:
            places[known.get(reference[i], reference[i])].append(i)
        for i in reversed(range(len(prediction))):
            if i not in partner and (found := places.get(known.get(prediction[i], prediction[i]))):
                partner[i] = found.pop()
        free = sorted(i for left in places.values() for i in left)
    places = defaultdict(list)
    for i in free:
        places[reference[i]].append(i)
    for i in reversed(range(len(prediction))):
        if i not in partner:
            last = max((places[w] for w in synonyms.get(prediction[i], ()) if places.get(w)), key=lambda x: x[-1], default=None)
            if last:
                partner[i] = last.pop()
    return len(partner), sum(i == 0 or partner.get(i - 1, -2) + 1 != at for i, at in partner.items())


def alignments(prediction: Column, reference: Column, facts: Column) -> Column:
    """Struct of ``matches`` and ``chunks``; ``facts`` lists word, stem and synonyms
    of the row's words."""

    def run(predictions: pd.Series, references: pd.Series, known: pd.Series) -> pd.DataFrame:
        found = []
        for p, r, words in zip(predictions, references, known):
            words = [] if words is None else list(words)
            stems = {w["word"]: w["stem"] for w in words if w["stem"] is not None}
            synonyms = {w["word"]: w["syns"] for w in words if w["syns"] is not None}
            found.append(align(list(p), list(r), stems, synonyms))
        return pd.DataFrame(found, columns=["matches", "chunks"])

    ship_by_value("bitext")
    return F.pandas_udf(run, "matches long, chunks long")(prediction, reference, facts)


def segment_scores(
    df: DataFrame,
    keys: Sequence[str],
    stems: DataFrame | None = None,
    synonyms: DataFrame | None = None,
    prediction_tokens: str = "pred_tokens",
    reference_tokens: str = "ref_tokens",
) -> DataFrame:
    """One row per key: ``pred_len, ref_len, matches, chunks, precision,
    recall, fmean, score``. Tokens should already be lower-cased, and the keys
    not null and without repeats.

    Rows without any match keep score 0; none is dropped.
    """
    keys = list(keys)
    pred, ref = F.col(prediction_tokens), F.col(reference_tokens)
    # A struct is never null, and explode_outer drops no row: with plain keys or explode, Spark
    # would filter one of the two readers of ``df`` early, and compute all of ``df`` for each.
    rows = df.select(F.struct(*keys).alias("_key"), pred.alias("_p"), ref.alias("_r"))
    lexicons = [t for t in (None if stems is None else stem_table(stems), None if synonyms is None else synonym_table(synonyms)) if t is not None]
    if lexicons:
        lexicon = reduce(lambda a, b: a.join(b, "word", "full"), lexicons)
        for name, kind in (("stem", "string"), ("syns", "array<string>")):
            if name not in lexicon.columns:
                lexicon = lexicon.withColumn(name, F.lit(None).cast(kind))
        # Words that both sides have equally often are matched by then, but a lookup costs less than to tell.
        words = rows.select("_key", F.explode_outer(F.array_distinct(F.concat("_p", "_r"))).alias("word")).join(lexicon, "word")
        facts = words.groupBy("_key").agg(F.collect_list(F.struct("word", "stem", "syns")).alias("_facts"))
        rows = rows.join(facts, "_key", "left")
    else:
        rows = rows.withColumn("_facts", F.lit(None).cast("array<struct<word:string,stem:string,syns:array<string>>>"))
    scored = rows.select(
        "_key.*", F.size("_p").alias("pred_len"), F.size("_r").alias("ref_len"), alignments(F.col("_p"), F.col("_r"), F.col("_facts")).alias("_a")
    )
    m, chunks = F.col("_a.matches"), F.col("_a.chunks")
    precision = F.when(F.col("pred_len") > 0, m / F.col("pred_len")).otherwise(F.lit(0.0))
    recall = F.when(F.col("ref_len") > 0, m / F.col("ref_len")).otherwise(F.lit(0.0))
    fmean = F.when(m > 0, precision * recall / (ALPHA * precision + (1 - ALPHA) * recall)).otherwise(F.lit(0.0))
    penalty = GAMMA * F.pow(chunks / m, BETA)
    score = F.when(m > 0, fmean * (1 - penalty)).otherwise(F.lit(0.0))
    return scored.select(
        *keys,
        F.col("pred_len").cast("bigint").alias("pred_len"),
        F.col("ref_len").cast("bigint").alias("ref_len"),
        m.cast("bigint").alias("matches"),
        chunks.cast("bigint").alias("chunks"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        fmean.cast("double").alias("fmean"),
        score.cast("double").alias("score"),
    )
