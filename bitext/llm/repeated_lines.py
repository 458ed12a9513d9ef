"""Removal of runs of lines that occurred in an earlier document.

Lines are compared by hash. ``RUN`` lines in a row count as a repeat, and fewer
if they have ``LONG`` words together, as a paragraph often is a single line.
Every such window has a hash of its own, which leads to the window's first place
in the corpus. Windows that have an earlier place are deleted, and together they
cover every repeated run, wherever its single lines stood before. A text of
fewer lines and words is a repeat if all of it stands in a row earlier. The first
occurrence always stays: in its own document, a window repeats it only from
where it ends, so lines that alternate don't take themselves out.

"Earlier" means a smaller id, then a smaller place in the text. Lines without
a word neither match nor break a run, and stay. Rows that are equal in id and
text are one document and keep the same lines. Null text stays null. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import mix, range_hashes, slices, utf8
from bitext.sources.shipping import ship_by_value

#: Lines in a row that count as a repeated run, and words that make fewer lines count as well.
RUN, LONG = 3, 50


def line_hashes(text: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """A hash and the number of words of every line with a word, for each text."""
    data, bounds = utf8(text)
    blank = np.isin(data, [9, 10, 11, 12, 13, 32])
    start = np.sort(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))  # an empty text has one line
    end = np.append(start[1:], len(data))
    row = np.searchsorted(bounds, start, side="right") - 1
    row = np.minimum(row, len(bounds) - 2)
    breaks = np.zeros(len(start), np.int64)
    inner = (end > start) & (end > 0)
    breaks[inner] = data[end[inner] - 1] == 10
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[start[start < end]] = ~blank[start[start < end]]
    counts = np.concatenate([[0], np.cumsum(begins)])
    words = counts[end] - counts[start]
    hashes = range_hashes(data, start, end - breaks)
    row, hashes, words = (x[words > 0] for x in (row, hashes, words))
    return [(hashes[a:b], words[a:b]) for a, b in zip(*(np.searchsorted(row, np.arange(len(bounds) - 1), side=s) for s in ("left", "right")))]


def windows(hashes: np.ndarray, words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of up to ``run`` lines: hash, start, end, and whether the
    window is long enough for a repeat, by its lines or its ``words``. A shorter
    text is one as a whole."""
    marks, starts, ends, long = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    mark, total = np.zeros(len(hashes) + 1, np.uint64), np.concatenate([[0], np.cumsum(words)])
    for width in range(1, min(run, len(hashes)) + 1):
        start = np.arange(len(hashes) - width + 1)
        mark = mix(mark[: len(start)] * np.uint64(3) + hashes[width - 1 :])
        marks.append(mark)
        starts.append(start)
        ends.append(start + width)
        long.append((total[width:] - total[:-width] >= LONG) | (width in (run, len(hashes))))
    return tuple(map(np.concatenate, (marks, starts, ends, long)))


def repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """Later repeats in ``docs`` (key, text), where key sorts documents: key
    and the runs, as bounds among the lines with a word."""
    ship_by_value("bitext")

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = [windows(*lines, run) for lines in line_hashes(rows.column("text"))]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            mark, start, end, long = map(np.concatenate, zip(*found))
            yield pa.record_batch(
                [rows.column("key").take(pa.array(row)), pa.array(mark.view(np.int64)), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(long)],
                names=["key", "mark", "start", "end", "long"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    marks = tables.stored(docs.select("key", "text").mapInArrow(marked, f"key {kind}, mark long, start int, end int, long boolean"), "marks")
    first = marks.groupBy("mark").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"), F.max("long").alias("long"))
    again = (F.col("key") > F.col("first.key")) | (F.col("key") == F.col("first.key")) & (2 * F.col("start") >= F.col("first.start") + F.col("end"))
    later = marks.where("long").join(first.where("n > 1 and long").select("mark", "first"), "mark").where(again)
    return later.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("runs"))


def without(text: str, runs: list[dict]) -> tuple[str, int, int]:
    """A text without the lines in ``runs``, its number of lines, and how many went."""
    gone = {i for r in runs for i in range(r["start"], r["end"])}
    lines, kept, place = text.split("\n"), [], 0
    for line in lines:
        word = bool(line.strip(" \t\n\r\v\f"))
        if not (word and place in gone):
            kept.append(line)
        place += word
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def remove_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``docs`` (key, text and others) with shortened texts, n_lines and n_removed_lines."""
    ship_by_value("bitext")
    runs = repeated_runs(docs, run)
    others = [c for c in docs.columns if c != "text"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            done = [(None, 0, 0) if t is None else without(t, r or []) for t, r in zip(rows.column("text").to_pylist(), rows.column("runs").to_pylist())]
            text, lines, gone = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), pa.array(text, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
                names=[*others, "text", "n_lines", "n_removed_lines"],
            )

    joined = docs.join(runs, "key", "left").select(*others, "text", "runs")
    long = F.lit(None).cast("long")
    return joined.mapInArrow(cut, joined.select(*others, "text", long.alias("n_lines"), long.alias("n_removed_lines")).schema)


def document_key(doc_id: str = "doc_id", text: str = "text") -> F.Column:
    """Sorts documents by id, and tells rows apart that share one."""
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text"))


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without later repeated runs of lines."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", document_key().alias("key"), "text")
    return remove_runs(docs).select("doc_id", "text", "n_lines", "n_removed_lines")
