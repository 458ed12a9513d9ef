"""Quality rules whose cutoffs keep false rejections under a stated rate.

A document's badness is the largest of four shares (symbols per word, words in
repeated passages, repeated lines, capital letters), each divided by its usual
limit. For every stratum, labelled documents test a fixed series of cutoffs
from lenient to strict. A cutoff passes when the exact binomial bound says
that at most ``RISK`` of good documents lie above it; the series stops at the
first failure, so it needs no correction of its own, and the error rate is
divided among the strata (Bonferroni). The strictest cutoff that passed holds.
A stratum with too few labels to prove anything rejects nothing by badness.

Null text has no words and fails the base rule of 20 words. Null strata form
one stratum. Labels without a document, and documents without a label, are
fine. Rows with equal ids get the verdict of their own text. An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import mix, range_hashes, read_words, slices, windows
from bitext.sources.shipping import ship_by_value

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
#: The usual limit of each share.
LIMITS = {"symbols": 0.1, "repeats": 0.3, "lines": 0.3, "capitals": 0.4}
#: Cutoffs of badness, from lenient to strict.
CUTOFFS = [10.0, 7.0, 5.0, 3.5, 2.5, 2.0, 1.7, 1.4, 1.2, 1.0]
#: Largest share of good documents that a stratum may lose, and the chance that any stratum loses more.
RISK, ERROR = 0.01, 0.05

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters"]


def _kinds() -> dict[str, np.ndarray]:
    code = np.arange(256)
    return {
        "n_symbols": np.isin(code, list(SYMBOLS)),
        "n_capitals": (code >= 65) & (code <= 90),
        "n_letters": ((code | 32) >= 97) & ((code | 32) <= 122) & (code < 128),
    }


KINDS = _kinds()


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for every text."""
    words = read_words(texts)
    data, bounds, rows = words.data, words.bounds, words.rows

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    out = {
        "n_words": words.per_row(),
        "word_chars": words.per_row(lead[words.end] - lead[words.start]),
        **{name: inside(table[data]) for name, table in KINDS.items()},
    }

    # Lines with a word: their text as a hash, told apart by row.
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    row = np.searchsorted(bounds, start, side="right") - 1
    out["n_lines"] = np.bincount(row, minlength=rows)
    keys = mix(range_hashes(data, start, end) + mix(row.astype(np.uint64)))
    out["n_dup_lines"] = out["n_lines"] - np.bincount(row[np.unique(keys, return_index=True)[1]], minlength=rows)

    # Words covered by a window that occurs again in the row.
    hashes, first = windows(words, WINDOW_WORDS)
    keys = mix(hashes + mix(words.row[first].astype(np.uint64)))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    begin = first[np.isin(keys, again)] if len(again) else first[:0]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + WINDOW_WORDS, -1)
    out["n_repeat_words"] = words.per_row(np.cumsum(cover)[:-1] > 0)
    return out


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace a text column by the struct ``counts`` of what ``count`` finds in it."""
    ship_by_value("bitext")
    others = [c for c in df.columns if c != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            found = count(rows.column(text))
            struct = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], names=COUNTS)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), struct], names=[*others, "counts"])

    counts = "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">"
    schema = df.select(*others, F.lit(None).cast(counts).alias("counts")).schema
    return df.mapInArrow(run, schema)


def base_failed(counts: Column) -> Column:
    """Too short, or mostly repeated passages."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def badness(counts: Column) -> Column:
    def share(part: str, whole: str, limit: str) -> Column:
        return F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0)) / LIMITS[limit]

    return F.greatest(
        share("n_symbols", "n_words", "symbols"),
        share("n_repeat_words", "n_words", "repeats"),
        share("n_dup_lines", "n_lines", "lines"),
        share("n_capitals", "n_letters", "capitals"),
    )


def chance_of_so_few(rejected: int, good: int, rate: float) -> float:
    """P(X <= rejected) for X binomial with ``good`` draws at ``rate``."""
    if rejected >= rate * good:
        return 1.0
    i = np.arange(1, rejected + 1)
    steps = np.log((good - i + 1) / i) + np.log(rate / (1 - rate))
    return float(np.exp(good * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The cutoff of each stratum: stratum, cutoff (null where none is proven).

    ``measured`` has doc_id, stratum and counts; ``labels`` has doc_id and
    quality. Documents that the base rule rejects anyway are no evidence.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    kept = measured.where(~base_failed(F.col("counts"))).join(good, "doc_id", "left_semi")
    above = [F.count_if(badness(F.col("counts")) >= c).alias(f"above{i}") for i, c in enumerate(CUTOFFS)]
    tested = kept.groupBy("stratum").agg(F.count("*").alias("good"), *above)
    tested = tested.withColumn("strata", F.count("*").over(Window.partitionBy()))  # one row per stratum
    columns = [f"above{i}" for i in range(len(CUTOFFS))]

    def strictest(row: pd.Series) -> float | None:
        best = None
        for cutoff, column in zip(CUTOFFS, columns):
            if chance_of_so_few(int(row[column]), int(row["good"]), risk) > error / row["strata"]:
                break
            best = cutoff
        return best

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"stratum": rows["stratum"], "cutoff": [strictest(r) for _, r in rows.iterrows()]})

    ship_by_value("bitext")
    return tested.mapInPandas(run, "stratum string, cutoff double")


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with stratum and counts."""
    bad = F.coalesce(badness(F.col("counts")) >= F.col("_cutoff"), F.lit(False))
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    return (
        measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", base_failed(F.col("counts")))
        .withColumn("kept", ~F.col("base_failed") & ~bad)
        .drop("_stratum", "_cutoff")
    )


def filter_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table, with cutoffs per
    language from the ``labels`` table."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", F.col("lang").alias("stratum"), "text")
    measured = tables.stored(measure(docs), "quality")
    cutoffs = tables.stored(choose_cutoffs(measured, tables.read(spark, sf_dir, "labels")), "cutoffs")
    shown = [F.col(f"counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged(measured, cutoffs).select("doc_id", *shown, "base_failed", "kept")
