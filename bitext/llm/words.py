"""Vectorised words, lines and shingles of whole Arrow text columns.

A word is a maximal run of bytes other than ASCII white space. Texts are
handled as one byte array per slice of about a megabyte, so memory does not
depend on the number of rows, and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches again, in runs of about ``limit`` text bytes.
    A longer single text forms a run of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(batch):
            done = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of its rows; null is empty."""
    b = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
    bounds = np.frombuffer(b.buffers()[1], np.int64)[b.offset : b.offset + len(b) + 1]
    data = np.frombuffer(b.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    steps = np.full(max(n, 1), _STEP, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes."""
    sizes = ends - starts
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes > 0)
    if len(full):
        n, begin = sizes[full], starts[full]
        first = np.cumsum(n) - n
        within = np.arange(int(n.sum())) - np.repeat(first, n)
        values = (_FOLDED if fold_case else _BYTE)[data[within + np.repeat(begin, n)]]
        out[full] = np.add.reduceat(values * powers(int(n.max()))[within], first)
    return mix(out + sizes.astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, row numbers and hashes."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.row, weights, minlength=self.rows).astype(np.int64)


def read_words(texts: pa.Array, fold_case: bool = False) -> Words:
    data, bounds = utf8(texts)
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = ~gap[:-1]
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = gap[: len(data) - 1] if len(data) else gap[:0]
    start = np.flatnonzero(word & (before | edge[:-1]))
    end = np.flatnonzero(word & (gap[1:] | edge[1:])) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(data, bounds, start, end, row, range_hashes(data, start, end, fold_case))


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a row, and their first word's number."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    step = powers(k + 1)[1:]
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total += words.hash[j : n + j] * step[j]
    inside = np.flatnonzero(words.row[:n] == words.row[k - 1 :])
    return mix(total[inside]), inside


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``k``-word shingle. A row with fewer words has
    one shingle, its whole word sequence; a row without words has none."""
    hashes, first = windows(words, k)
    rows = words.row[first]
    count = words.per_row()
    short = np.flatnonzero((count > 0) & (count < k))
    if len(short):
        begin = (np.cumsum(count) - count)[short]
        step = powers(k + 1)[1:]
        total = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            there = count[short] > j
            total[there] += words.hash[begin[there] + j] * step[j]
        hashes = np.concatenate([hashes, mix(total ^ count[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    return hashes, rows
