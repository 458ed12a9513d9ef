"""Terminology: candidates for a glossary mined from sentence pairs, and an
audit of how consistently the systems render its terms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.functions.text import normalize_text
from bitext.functions.tokens13a import lower_tokens, tokenize_13a
from bitext.operators.joins import attach
from bitext.operators.topk import top_k_per_group
from bitext.operators.upsert import upsert_hypotheses
from bitext.plans.prepare import current_pairs
from bitext.sources.shipping import ship_by_value
from bitext.sources.tables import read_table

#: Rows that two words must share, and Korean words listed for an English one.
LEAST_SHARED, LISTED = 5, 5

# ---------------------------------------------------------------- mining


def pair_words(pairs: DataFrame, stems: DataFrame) -> DataFrame:
    """Every word of each pair once: row, side (``en`` or ``ko``) and word, as its
    stem where the lexicon has one."""

    def of(column: str, side: str, pattern: str) -> Column:
        words = F.array_distinct(F.filter(lower_tokens(tokenize_13a(column)), lambda w: w.rlike(pattern)))
        return F.transform(words, lambda w: F.struct(F.lit(side).alias("side"), w.alias("word")))

    both = F.concat(of("input", "en", r"^[a-z]+\z"), of("output", "ko", r"^[\x{AC00}-\x{D7A3}]+\z"))
    found = pairs.select("row", F.inline(both))
    one = stems.groupBy("word").agg(F.min("stem").alias("stem"))
    return attach(found, one, "word", F.col("row")).select("row", "side", F.coalesce("stem", "word").alias("word")).distinct()


def word_translations(pairs: DataFrame, stems: DataFrame, least: int = LEAST_SHARED, k: int = LISTED) -> DataFrame:
    """For each English word the ``k`` Korean words that share most of their rows
    with it, by the Dice coefficient.

    Words of fewer than ``least`` rows can't share as many, so they leave before
    words are paired. The pairs of a row grow with the square of its length only."""
    words = pair_words(pairs, stems)
    counts = words.groupBy("side", "word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    known = counts.select(F.struct("side", "word").alias("key"), "n")
    kept = attach(words.select("row", F.struct("side", "word").alias("key")), known, "key", F.col("row")).where("n is not null")
    sides = [F.collect_list(F.when(F.col("key.side") == s, F.struct(F.col("key.word").alias("word"), "n"))).alias(s) for s in ("en", "ko")]
    rows = kept.groupBy("row").agg(*sides)
    paired = rows.select(F.explode("en").alias("en"), "ko").select("en", F.explode("ko").alias("ko"))
    shared = paired.groupBy("en", "ko").agg(F.count("*").alias("shared")).where(F.col("shared") >= least)
    scored = shared.select(
        F.col("en.word").alias("en_word"), F.col("ko.word").alias("ko_word"), "shared", (2 * F.col("shared") / (F.col("en.n") + F.col("ko.n"))).alias("score")
    )
    top = top_k_per_group(scored, ["en_word"], [F.col("score").desc(), F.col("ko_word").asc()], k, salt_columns=["ko_word"])
    return top.select("en_word", F.col("rank").cast("int").alias("rank"), "ko_word", "shared", "score")


def mine_term_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates for a glossary from the medical training and validation pairs."""
    pairs = current_pairs(read_table(spark, source_dir, "corpus_rows"), read_table(spark, source_dir, "test_rows"))
    used = pairs.where("split in ('train', 'validation') and input is not null and output is not null")
    return word_translations(used.select(F.col("sn").alias("row"), "input", "output"), read_table(spark, source_dir, "stem_lexicon"))


# ---------------------------------------------------------------- consistency

LETTERS = r"[\p{L}\p{Nd}]+"


def occurrences(text: str, term: str, whole: bool) -> list[tuple[int, int]]:
    """Where ``term`` stands in ``text`` with no letter or digit before it, and
    none after it either if it must be ``whole``."""
    found, at = [], text.find(term)
    while at >= 0:
        end = at + len(term)
        around = text[max(at - 1, 0) : at] + (text[end : end + 1] if whole else "")
        if not any(c.isalpha() or c.isdecimal() for c in around):
            found.append((at, end))
        at = text.find(term, at + 1)
    return found


def renderings(eng: pd.Series, term: pd.Series, translated: pd.Series, ko_terms: pd.Series) -> pd.Series:
    """The Korean terms that a translation uses for an English one, null if the
    source doesn't have it. A place inside a longer term's doesn't count."""
    out = []
    for source, en, text, terms in zip(eng, term, translated, ko_terms):
        if not occurrences(source, en, True):
            out.append(None)
            continue
        places = {t: occurrences(text, t, False) for t in terms}
        spans = {p for found in places.values() for p in found}
        free = {t: [(a, b) for a, b in found if not any(c <= a and b <= d and (c, d) != (a, b) for c, d in spans)] for t, found in places.items()}
        out.append([t for t, found in free.items() if found])
    return pd.Series(out, dtype=object)


def term_renderings(outputs: DataFrame, glossary: DataFrame) -> DataFrame:
    """How often each system renders each glossary term in which way, for terms
    with several renderings. ``outputs`` has system, eng and translated.

    A term can only stand where each of its runs of letters stands as a word, so
    the glossary is indexed by the longest of them and joined to the words of the
    sources; only such rows are searched for the term."""
    ship_by_value("bitext")
    clean = {c: F.lower(normalize_text(c)) for c in ("en_term", "ko_term")}
    terms = glossary.select(*(v.alias(c) for c, v in clean.items())).where("en_term <> '' and ko_term <> ''")
    terms = terms.groupBy("en_term").agg(F.sort_array(F.collect_set("ko_term")).alias("ko_terms"))
    pieces = F.transform(F.regexp_extract_all("en_term", F.lit(LETTERS), 0), lambda p: F.struct(F.length(p), p.alias("piece")))
    index = terms.withColumn("piece", F.coalesce(F.array_max(pieces)["piece"], F.lit("")))
    texts = outputs.select("system", *(F.lower(normalize_text(c)).alias(c) for c in ("eng", "translated")))
    words = F.array_distinct(F.concat(F.regexp_extract_all("eng", F.lit(LETTERS), 0), F.array(F.lit(""))))
    likely = texts.withColumn("piece", F.explode(words)).join(index, "piece")
    found = F.pandas_udf(renderings, "array<string>")("eng", "en_term", "translated", "ko_terms")
    seen = likely.select("system", "en_term", found.alias("found")).where("found is not null")
    # One row for the term itself (null) and one for each rendering.
    ways = seen.select("system", "en_term", F.explode(F.concat(F.array(F.lit(None).cast("string")), "found")).alias("ko_term"), (F.size("found") == 0).alias("none"))
    counts = ways.groupBy("system", "en_term", "ko_term").agg(F.count("*").alias("items"), F.count_if("none").alias("unrendered"))
    term = Window.partitionBy("system", "en_term")  # as many rows as the term has renderings
    totals = {"term_items": F.max(F.when(F.col("ko_term").isNull(), F.col("items"))).over(term), "unrendered": F.max("unrendered").over(term), "ways": F.count("ko_term").over(term)}
    return counts.withColumns(totals).where("ways >= 2 and ko_term is not null").select("system", "en_term", "ko_term", "items", "term_items", "unrendered")


def term_consistency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Glossary terms that a system renders in different ways across test items."""
    current = upsert_hypotheses(read_table(spark, source_dir, "hypotheses")).where(F.col("translated").isNotNull())
    sources = read_table(spark, source_dir, "test_rows").where(F.col("eng").isNotNull()).select("item_id", "eng")
    return term_renderings(current.join(sources, "item_id"), read_table(spark, source_dir, "glossary"))
