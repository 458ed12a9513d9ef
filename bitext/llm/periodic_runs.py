"""Stretches of text that repeat with a period, as broken generators leave them.

A run is a stretch of words in which every word equals the one ``period`` words
further on, that no neighbouring word extends, and that holds ``TIMES`` periods
and ``LEAST`` words. ``period`` is the smallest one that the stretch has.

Periods are searched by octave, P to 2P. A run of such a period is at least 3P
long, so it holds a multiple of P. Each text is therefore cut into overlapping
tiles around the multiples of P. A tile compares the words from its boundary on
with those one period further, forwards and backwards: the values of the
boundary's Z-functions that reach P. Tiles know nothing of each other and report
fragments. Fragments meet by document and period, and those that touch are one run.

Only documents with fragments are shuffled. A tile is a view of its task's
words, so tiles take no room of their own; a task needs some 40 bytes for each
byte of its longest text.

Null text has no words. Repeated rows are judged each. An empty table gives no
rows. Runs of different periods may overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import mix, powers, read_words, slices
from bitext.sources.shipping import ship_by_value

LEAST, TIMES = 24, 3
#: Periods below this share one octave; runs are longer than twice as many words.
SHORT = 8
#: Words that tiles compare at a time.
CELLS = 1 << 22

RUNS = "array<struct<start:long,length:long,period:long>>"


def least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``."""
    found = np.arange(n + 1)
    for i in range(2, int(n**0.5) + 1):
        if found[i] == i:
            multiples = found[i * i :: i]
            multiples[multiples == np.arange(i * i, n + 1, i)] = i
    return found


class Tiles:
    """The tiles of one sequence of words; values in ``ends`` occur once each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power = powers(len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.power[:-1], dtype=np.uint64)])

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` further on."""
        here, there = (self.sums[x + length] - self.sums[x] for x in (at, at + shift))
        return here * self.power[shift] == there

    def primitive(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from ``at`` are no repetition of fewer."""
        keep, rest = np.ones(len(at), bool), period.copy()
        factors = least_factors(int(period.max(initial=1)))
        while (rest > 1).any():
            factor = factors[rest]
            shorter = period // np.maximum(factor, 1)
            keep &= (factor <= 1) | ~self.equal(at, shorter, period - shorter)
            rest //= np.maximum(factor, 1)
        return keep

    def reach(self, at: np.ndarray, period: np.ndarray, most: int, step: int) -> np.ndarray:
        """How many words in a row, up to ``most``, equal those one period on."""
        out = np.zeros(len(at), np.int64)
        ahead = np.arange(most) * step
        for i in range(0, len(at), max(1, CELLS // most)):
            some = slice(i, i + max(1, CELLS // most))
            here, there = (self.words.take(x[some, None] + ahead, mode="clip") for x in (at, at + period))
            same = here == there
            out[some] = np.where(same.all(axis=1), most, same.argmin(axis=1))
        return out

    def fragments(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Period, start and end of stretches that equal those one period on, for
        every octave of periods that ``longest`` words can hold."""
        marks, marked = self.words, 1
        for width, low, high in octaves(longest):
            while marked < width:
                marks = mix(marks[:-marked] * np.uint64(3) + marks[marked:])
                marked *= 2
            ahead = np.concatenate([marks, np.zeros(high, np.uint64)])
            windows = np.lib.stride_tricks.sliding_window_view(ahead, high)[: len(marks) : width, low:]
            at, period = np.nonzero(windows == marks[::width, None])
            at, period = at * width, period + low
            keep = self.primitive(at, period)
            at, period = at[keep], period[keep]
            yield period, at - self.reach(at - 1, period, width, -1), at + self.reach(at, period, 2 * width, 1)


def octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """Distance of the boundaries, and the least and the next octave's period."""
    if longest >= LEAST:
        yield SHORT, 1, SHORT
    width = SHORT
    while TIMES * width <= longest:
        yield width, width, 2 * width
        width *= 2


def fragments_of(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, period, start and end of the fragments in each text."""
    words = read_words(texts)
    count = words.per_row()
    # A value of its own before each text, and one at the end, keeps matches inside a text.
    place = np.arange(len(words.hash)) + words.row + 1
    all_ = mix(np.arange(1, len(words.hash) + words.rows + 2, dtype=np.uint64) << np.uint64(20))
    all_[place] = words.hash
    begin = np.cumsum(count + 1) - count
    found = [np.zeros((3, 0), np.int64), *map(np.stack, Tiles(all_).fragments(int(count.max(initial=0))))]
    period, start, end = np.concatenate(found, axis=1)
    row = np.searchsorted(begin, start, side="right") - 1
    inside = end + period <= begin[row] + count[row]
    row, period, start, end = (x[inside] for x in (row, period, start, end))
    order = np.argsort(row, kind="stable")
    return tuple(x[order] for x in (row, period, start - begin[row], end - begin[row]))


def solved(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with the words of each text joined by single
    spaces, and its fragments."""
    ship_by_value("bitext")
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            row, *parts = fragments_of(rows.column("text"))
            bounds = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())
            fragments = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["period", "start", "end"]))
            text = [b" ".join((t or b"").split()) for t in rows.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(text, pa.binary()).cast(pa.string()), fragments], names=[*others, "text", "fragments"])

    empty = F.lit(None).cast("array<struct<period:long,start:long,end:long>>")
    return docs.select(*others, "text").mapInArrow(run, docs.select(*others, "text", empty.alias("fragments")).schema)


def stitched(fragments: DataFrame) -> DataFrame:
    """The runs of each document from ``fragments`` (key, period, start, end)."""
    before = Window.partitionBy("key", "period").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parts = fragments.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("part", F.sum("apart").over(before))
    runs = parts.groupBy("key", "period", "part").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    long = runs.where(F.col("length") >= F.greatest(F.lit(LEAST), TIMES * F.col("period")))
    return long.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def without_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` (text, runs and others) with texts that keep the first period of each run."""
    ship_by_value("bitext")
    others = [c for c in rows.columns if c != "text"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = text.split(" ")
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                kept.append(" ".join(words[i] for i in np.flatnonzero(keep)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(kept, pa.string())], names=[*others, "text"])

    return rows.select(*others, "text").mapInArrow(cut, rows.select(*others, "text").schema)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with all ``runs`` of each text, by start and then
    period, and the words that remain when each run keeps its first period only,
    joined by single spaces."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    rows = solved(docs.select(others, "text")).withColumn("key", F.monotonically_increasing_id())
    rows = tables.stored(rows, "fragments")
    some = F.size("fragments") > 0
    runs = stitched(rows.where(some).select("key", F.inline("fragments")))
    none = F.array().cast(RUNS)
    found = rows.where(some).join(runs, "key", "left").select("row", "text", F.coalesce("runs", none).alias("runs"))
    done = rows.where(~some).select("row", none.alias("runs"), "text").union(without_repeats(found).select("row", "runs", "text"))
    return done.select("row.*", "runs", "text")


def report_runs(docs: DataFrame) -> DataFrame:
    """The number of runs in each of ``docs`` (doc_id, text), the one with most
    periods, and digests of all runs and of the text without them."""
    rows = collapse_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    best = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return rows.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best")["col2"]).alias("start"),
        F.col("best")["length"].alias("length"),
        (-F.col("best")["col3"]).alias("period"),
        F.floor(1000 * F.col("best")["length"] / -F.col("best")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
