"""Short codes for embeddings: one of a few codebook entries for each part.

Vectors become integers, and each is cut into ``PARTS`` parts. Every part
position has a codebook, which k-means fits to all vectors. All arithmetic that
decides anything is on integers, so results do not depend on how rows are dealt.

Most parts keep their entry from round to round. For each part the table of a
round keeps its ``b`` closest entries: an upper bound of the distance to the
first, lower bounds, in order, of those to the others, and one outer bound for
all entries beyond (Drake and Hamerly, 2012). When entries move, the bounds give
way by as much. A part whose upper bound stays under all others needs no
distance. If only listed entries can be closer, those are measured; otherwise
all are. ``b`` follows the number of entries that parts had to look at.

Rows whose vector is null or holds a null or a component that is not finite are
dropped, as are vectors of another length than that of the smallest id.
Components beyond ``LARGEST`` fail the job. Repeated rows are coded each. With
fewer rows than entries, codebooks are as small. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.operators.joins import attach
from bitext.sources.shipping import ship_by_value

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps per unit, and the largest component whose distances fit in 64 bits.
SCALE, LARGEST = 4096, 4096
#: Share of parts whose listed entries should suffice.
SETTLED = 0.99


def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A matrix as a column of lists."""
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.reshape(-1), kind))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1, width)


def whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    """``row`` (all other columns) and ``x``, the vector in whole steps."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.filter(pc.is_valid(rows.column("x")))
            values = rows.column("x").flatten()
            sizes = rows.column("x").value_lengths().to_numpy(zero_copy_only=False)
            numbers = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False)
            bad = np.zeros(len(rows), bool)
            bad[np.repeat(np.arange(len(rows)), sizes)[~np.isfinite(numbers)]] = True
            numbers = numbers[np.repeat(~bad, sizes)]
            if np.abs(numbers).max(initial=0) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}")
            bounds = np.concatenate([[0], np.cumsum(sizes[~bad])])
            x = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.floor(numbers * SCALE), pa.int32()))
            yield pa.record_batch([rows.column("row").filter(pa.array(~bad)), x], names=["row", "x"])

    row = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector)).alias("row")
    given = vectors.select(row, F.col(f"`{vector}`").cast("array<double>").alias("x"))
    return given.mapInArrow(run, given.select("row", F.col("x").cast("array<int>").alias("x")).schema)


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances; the last axis holds components."""
    return ((x - entries) ** 2).sum(axis=-1)


def below(squares: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(squares)).astype(np.int64) - 1


def above(squares: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(squares)).astype(np.int64) + 1


def search(x: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``b`` closest entries of each part, and the bounds after a full search."""
    squares = distances(x[:, None], book)
    order = np.argsort(squares, axis=1, kind="stable")  # ties go to the lower entry
    squares = np.take_along_axis(squares, order, 1)
    beyond = below(squares[:, b : b + 1]) if b < len(book) else np.full((len(x), 1), 2**31 - 1)
    return order[:, :b], np.concatenate([above(squares[:, :1]), below(squares[:, 1:b]), beyond], axis=1)


def follow(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bound: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same after the entries ``moved``, and how many entries each part looked at."""
    bound = bound.copy()
    bound[:, 0] += moved[near[:, 0]]
    bound[:, 1:-1] -= moved[near[:, 1:]]
    bound[:, -1] -= moved.max()
    close = bound[:, 1:] <= bound[:, :1]
    looked = np.where(close.any(axis=1), close.shape[1] - close[:, ::-1].argmax(axis=1) + 1, 1)
    every = close[:, -1]
    some = np.flatnonzero((looked > 1) & ~every)
    if len(some):
        squares = distances(x[some, None], book[near[some]])
        order = np.lexsort((near[some], squares))
        squares = np.take_along_axis(squares, order, 1)
        near = near.copy()
        near[some] = np.take_along_axis(near[some], order, 1)
        bound[some, :-1] = np.concatenate([above(squares[:, :1]), below(squares[:, 1:])], axis=1)
    # Fewer entries may be kept than before: the bounds of those left out join the outer one.
    outer = bound[:, b:].min(axis=1, keepdims=True)
    near, bound = near[:, :b].copy(), np.concatenate([bound[:, :b], outer], axis=1)
    near[every], bound[every] = search(x[every], book, b)
    return near, bound, looked


def assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, old: int, b: int) -> DataFrame:
    """Each part's closest entries (``near``) with their bounds, for codebooks
    that ``moved`` since ``rows`` were assigned with ``old`` entries listed."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("x"), books.shape[2]).astype(np.int64)
            if moved is None:
                found = [(*search(x[:, p], book, b), np.full(len(x), len(book))) for p, book in enumerate(books)]
            else:
                near, bound = matrix(batch.column("near"), old), matrix(batch.column("bound"), old + 1)
                found = [follow(x[:, p], book, moved[p], near[:, p], bound[:, p], b) for p, book in enumerate(books)]
            near, bound, looked = (np.concatenate(f, axis=1) for f in zip(*((n, u, k[:, None]) for n, u, k in found)))
            columns = [batch.column("row"), batch.column("x"), lists(near, pa.int16()), lists(bound, pa.int32()), lists(looked, pa.int16())]
            yield pa.record_batch(columns, names=["row", "x", "near", "bound", "looked"])

    made = [F.lit(None).cast(kind).alias(name) for name, kind in (("near", "array<short>"), ("bound", "array<int>"), ("looked", "array<short>"))]
    return rows.mapInArrow(run, rows.select("row", "x", *made).schema)


def totals(rows: DataFrame, shape: tuple[int, int, int], b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sums and numbers of parts for every entry, and how many parts
    looked at how many entries. Tasks add up their own rows first."""
    parts, entries, width = shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((parts, entries, width + 2), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x, near = matrix(batch.column("x"), width), matrix(batch.column("near"), b)
            looked = matrix(batch.column("looked"), parts)[:, 0]
            for p in range(parts):
                np.add.at(held[p, :, :width], near[:, p, 0], x[:, p])
                held[p, :, width] += np.bincount(near[:, p, 0], minlength=entries)
                held[p, :, width + 1] += np.bincount(looked[:, p] - 1, minlength=entries)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(held.reshape(-1)[at])], names=["at", "total"])

    ship_by_value("bitext")
    sums = rows.select("x", "near", "looked").mapInArrow(run, "at int, total long").groupBy("at").agg(F.sum("total").alias("total"))
    out = np.zeros((parts, entries, width + 2), np.int64)
    for r in sums.collect():  # as many as the codebooks have numbers
        out.reshape(-1)[r["at"]] = r["total"]
    return out[..., :width], out[..., width], out[..., width + 1].sum(axis=0)


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code``, one entry number for each part, and ``error``,
    the squared distance to what the code stands for, in place of the vector;
    and the codebooks: part, entry, component."""
    whole = tables.stored(whole_numbers(vectors, vector), "vectors")
    first = whole.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "x").limit(entries).select("x").collect()
    width = len(first[0]["x"]) if first else parts
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    books = np.array([r["x"] for r in first if len(r["x"]) == width], np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    rows = whole.where(F.size("x") == width)
    moved, old, b = None, 0, max(1, books.shape[1] // 2)
    kept = tables.Rounds(vectors.sparkSession, "codes")
    for i in range(rounds + 1):
        rows = kept.next(assign(rows, books, moved, old, b))
        old = b
        if i < rounds:
            sums, count, looked = totals(rows, books.shape, b)
            new = np.where(count[..., None] > 0, sums // np.maximum(count, 1)[..., None], books)
            moved, books = above(distances(new, books)), new
            if i:
                enough = int(np.searchsorted(np.cumsum(looked), SETTLED * looked.sum())) + 1
                b = min(b, max(enough, books.shape[1] // 8, 1))
    return coded(rows, books, old), books


def coded(rows: DataFrame, books: np.ndarray, b: int) -> DataFrame:
    """The code and the exact error of assigned rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, code = matrix(batch.column("x"), books.shape[2]).astype(np.int64), matrix(batch.column("near"), b)[:, :, 0]
            error = sum(distances(x[:, p], book[code[:, p]]) for p, book in enumerate(books))
            yield pa.record_batch([batch.column("row"), lists(code, pa.int16()), pa.array(error, pa.int64())], names=["row", "code", "error"])

    ship_by_value("bitext")
    made = [F.lit(None).cast("array<short>").alias("code"), F.lit(None).cast("long").alias("error")]
    return rows.select("row", "x", "near").mapInArrow(run, rows.select("row", *made).schema).select("row.*", "code", "error")


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code the whole ``embeddings`` table, with the error of each label's rows
    together and a digest of the codebooks."""
    codes, books = compress(tables.read(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = tables.stored(codes, "coded")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return attach(codes, labels, "label", F.col("vec_id")).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
