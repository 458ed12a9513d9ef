"""Removal of every passage that occurs more than once, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that starts anywhere
else as well. Sorting all suffixes would multiply the corpus by the length of a
suffix, so only suffixes at anchors are sorted: in each string of ``LENGTH``
bytes the place whose next ``GRAM`` bytes hash lowest. Equal strings have
their anchor at the same place, so no repeat escapes.

1. Anchors are counted by their gram, and those whose gram occurs once end
   there. The others are counted by their whole surroundings, as far as any
   string through the anchor can reach. Equal surroundings are repeats throughout.
2. What is left lies at the borders of repeated passages. For every different
   surrounding of such a gram, the suffix is cut out of its document. Tasks sort
   their suffixes and exchange them as runs in which each suffix holds only
   what it does not share with the one before.
3. Runs are combined by loser trees that keep the length of the known common
   prefix and never compare it again. From these lengths, and the bytes before
   the anchors, follows which strings through an anchor occur again.

A gram with more than ``CROWD`` different surroundings would make one task too
large. Its strings are counted one by one in a plain aggregation instead.

Null text is empty. Texts under ``LENGTH`` bytes stay whole. Of rows with equal
texts none is kept, as each repeats the others; that holds for repeated rows
too. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import mix, slices, utf8
from bitext.sources.shipping import ship_by_value, worker_state
from bitext.sources.workspace import free_shuffles

LENGTH = 200
GRAM = 48
REACH = LENGTH - GRAM  # bytes before an anchor that a string through it can start
#: Different surroundings of one gram that a task sorts.
CROWD = 100_000
#: Suffixes that a task sorts into one exchange of runs, and those that one loser tree combines.
RUN, GROUP = 200_000, 40_000

_STEP = 0xD1342543DE82EF95
_BYTE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


def steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse modulo 2 ** 64."""

    def made(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    size = 1 << max(21, n.bit_length())
    return worker_state(("powers", size), lambda: (made(_STEP), made(pow(_STEP, -1, 2**64))))


class Hashes:
    """Hashes of any byte ranges of a slice of texts, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = steps(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchors(data: np.ndarray, bounds: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``data`` of all anchors, their rows, and the hashes of their grams and surroundings."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    place = np.arange(len(data) - GRAM + 1)
    gram = hashes.of(place, place + GRAM)
    low = np.uint64((1 << 28) - 1)
    best = lowest(gram & ~low | place.astype(np.uint64) & low, REACH + 1)
    inside = np.zeros(len(best) + 1, np.int64)  # strings that lie within one text
    sizes = np.diff(bounds)
    full = sizes >= LENGTH
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, bounds[1:][full] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(inside)[:-1])
    # The kept low bits give the place back relative to the string's start.
    at = np.unique(start + ((best[start] - start.astype(np.uint64)) & low).astype(np.int64))
    row = np.searchsorted(bounds, at, side="right") - 1
    before, after = np.minimum(at - bounds[row], REACH), np.minimum(bounds[row + 1] - at, LENGTH)
    around = mix(hashes.of(at - before, at + after) + (before * 1024 + after).astype(np.uint64))
    return at, row, gram[at].view(np.int64), around.view(np.int64)


def find_anchors(docs: DataFrame) -> DataFrame:
    """id, place, gram and around of every anchor of ``docs`` (id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, bounds = utf8(rows.column("text"))
            at, row, gram, around = anchors(data, bounds, Hashes(data))
            yield pa.record_batch(
                [rows.column("id").take(pa.array(row)), pa.array(at - bounds[row]), pa.array(gram, pa.int64()), pa.array(around, pa.int64())],
                names=["id", "place", "gram", "around"],
            )

    ship_by_value("bitext")
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, place long, gram long, around long")


def common(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def combine_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs: (run, place in it, prefix shared with the one before).

    ``runs`` have strings and what each shares with its forerunner. A loser
    tree keeps for every waiting string its common prefix with the last
    winner. The longer prefix wins unseen; only equal ones are compared, from
    their end on.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    at = [0] * width
    shared = [0] * width
    head: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (width - len(runs))

    def play(i: int, j: int) -> tuple[int, int]:
        a, b = head[i], head[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        same = common(a, b, shared[i])
        first, then = (i, j) if a[same:] <= b[same:] else (j, i)
        shared[then] = same
        return first, then

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    first = winners[1] if width > 1 else 0
    while head[first] is not None:
        yield first, at[first], shared[first]
        strings, prefixes = runs[first]
        at[first] += 1
        if at[first] < len(strings):
            head[first], shared[first] = strings[at[first]], prefixes[at[first]]
        else:
            head[first] = None
        node = (first + width) // 2
        while node:
            first, losers[node] = play(first, losers[node])
            node //= 2


def repeated_offsets(shared: np.ndarray, after: np.ndarray, before: list[bytes]) -> np.ndarray:
    """For sorted suffixes: which strings through each anchor occur again, by
    how many bytes before the anchor they start."""
    count = len(shared)
    sizes = np.array([len(b) for b in before])
    left = np.frombuffer(b"".join(b[::-1].ljust(REACH, b"\0") for b in before), np.uint8).reshape(count, REACH)
    up = steps(REACH + 1)[0]
    found = np.zeros((count, REACH + 1), bool)
    total = np.zeros(count, np.uint64)
    for back in range(REACH + 1):
        rest = LENGTH - back
        valid = np.flatnonzero((sizes >= back) & (after >= rest))
        alike = np.cumsum(shared < rest).astype(np.uint64)  # equal for suffixes that agree on ``rest`` bytes
        keys = mix(total[valid] + mix(alike[valid]))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found[valid[order[1:][same]], back] = True
        found[valid[order[:-1][same]], back] = True
        if back < REACH:
            total = total + _BYTE[left[:, back]] * up[back]
    return found


def as_ranges(found: np.ndarray) -> list[list[dict]]:
    """Runs of true values in each row."""
    out: list[list[dict]] = [[] for _ in found]
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    for (i, a), (_, b) in zip(np.argwhere(edge == 1).tolist(), np.argwhere(edge == -1).tolist()):
        out[i].append({"low": a, "high": b - 1})
    return out


RANGES = "array<struct<low:long,high:long>>"
_RANGES = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
_LONGS, _BINARIES = pa.list_(pa.int64()), pa.list_(pa.binary())


def sorted_runs(cut: DataFrame, groups: int) -> DataFrame:
    """Sort each task's suffixes and split them into front-coded runs by gram."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def passed() -> Iterator[pa.RecordBatch]:
            held.sort(key=lambda x: (x[2] % groups, x[0]))
            at = 0
            while at < len(held):
                group, before = held[at][2] % groups, b""
                shared, rest, start = [], [], at
                while at < len(held) and held[at][2] % groups == group:
                    suffix = held[at][0]
                    same = common(before, suffix, 0)
                    shared.append(same)
                    rest.append(suffix[same:])
                    before = suffix
                    at += 1
                _, left, gram, around = zip(*held[start:at])
                columns = [pa.array([group]), pa.array([shared], _LONGS), pa.array([rest], _BINARIES), pa.array([left], _BINARIES), pa.array([gram], _LONGS), pa.array([around], _LONGS)]
                yield pa.record_batch(columns, names=["group", "shared", "rest", "left", "grams", "arounds"])

        for rows in slices(batches, "text"):
            for text, wanted in zip(rows.column("text").to_pylist(), rows.column("wanted").to_pylist()):
                for w in wanted:
                    p = w["place"]
                    held.append((text[p : p + LENGTH], text[max(0, p - REACH) : p], w["gram"], w["around"]))
            if len(held) > RUN:
                yield from passed()
                held = []
        yield from passed()

    return cut.mapInArrow(run, "group long, shared array<long>, rest array<binary>, left array<binary>, grams array<long>, arounds array<long>")


def merged_runs(runs: DataFrame) -> DataFrame:
    """Combine the runs of each group: gram, around and the repeated offsets."""

    def run(table: pa.Table) -> pa.Table:
        parts = []
        for shared, rest in zip(table["shared"].to_pylist(), table["rest"].to_pylist()):
            strings, before = [], b""
            for n, r in zip(shared, rest):
                before = before[:n] + r
                strings.append(before)
            parts.append((strings, shared))
        order = list(combine_runs(parts))
        after = np.array([len(parts[i][0][j]) for i, j, _ in order])
        left, gram, around = (table[c].to_pylist() for c in ("left", "grams", "arounds"))
        found = repeated_offsets(np.array([s for *_, s in order]), after, [left[i][j] for i, j, _ in order])
        columns = [pa.array([gram[i][j] for i, j, _ in order], pa.int64()), pa.array([around[i][j] for i, j, _ in order], pa.int64()), pa.array(as_ranges(found), _RANGES)]
        return pa.table(columns, names=["gram", "around", "ranges"])

    return runs.groupBy("group").applyInArrow(run, f"gram long, around long, ranges {RANGES}").where("size(ranges) > 0")


def counted_strings(cut: DataFrame) -> DataFrame:
    """The same as ``merged_runs`` for crowded grams, one row per string."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            data, bounds = utf8(rows.column("text"))
            hashes = Hashes(data)
            for begin, end, wanted in zip(bounds[:-1], bounds[1:], rows.column("wanted").to_pylist()):
                for w in wanted:
                    at = begin + w["place"]
                    back = np.arange(max(0, at + LENGTH - end), min(REACH, w["place"]) + 1)
                    string = hashes.of(at - back, at - back + LENGTH).view(np.int64)
                    n = len(back)
                    yield pa.record_batch(
                        [pa.array([w["gram"]] * n, pa.int64()), pa.array([w["around"]] * n, pa.int64()), pa.array(back, pa.int64()), pa.array(string, pa.int64())],
                        names=["gram", "around", "back", "string"],
                    )

    strings = cut.mapInArrow(run, "gram long, around long, back long, string long")
    again = strings.groupBy("gram", "back", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    one = F.struct(F.col("back").alias("low"), F.col("back").alias("high"))
    return strings.join(again, ["gram", "back", "string"]).groupBy("gram", "around").agg(F.collect_list(one).alias("ranges"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """For ``docs`` (id, text as binary): id and its anchors in repeated
    strings, with the offsets at which those strings start before them."""
    free_shuffles(docs.sparkSession)
    anchored = tables.Rounds(docs.sparkSession, "anchors")
    found = anchored.next(find_anchors(docs))
    again = tables.stored(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    found = anchored.next(found.join(again, "gram", "left_semi"))
    free_shuffles(docs.sparkSession)
    around = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("one"))
    around = tables.stored(around, "surroundings")
    free_shuffles(docs.sparkSession)
    grams = around.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    contested = around.join(grams, "gram").select("one.id", F.struct("one.place", "gram", "around").alias("wanted"), (F.col("kinds") > CROWD).alias("crowded"))
    contested = tables.stored(contested, "contested")
    free_shuffles(docs.sparkSession)
    crowded = not contested.where("crowded").isEmpty()

    def cut(which: DataFrame) -> DataFrame:
        wanted = which.groupBy("id").agg(F.collect_set("wanted").alias("wanted"))
        return docs.join(wanted, "id").select("text", "wanted")

    groups = max(1, contested.count() // GROUP, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    offsets = merged_runs(sorted_runs(cut(contested.where("not crowded")), groups))
    if crowded:
        offsets = offsets.union(counted_strings(cut(contested.where("crowded"))))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(REACH).cast("long").alias("high")))
    repeats = around.where("n > 1").select("gram", "around", whole.alias("ranges"))
    single = around.where("n = 1").select("gram", "around")
    repeats = tables.stored(repeats.union(offsets.join(single, ["gram", "around"], "left_semi")), "offsets")
    free_shuffles(docs.sparkSession)
    return found.join(repeats, ["gram", "around"]).groupBy("id").agg(F.collect_list(F.struct("place", "ranges")).alias("found"))


def covered(size: int, found: list[dict]) -> np.ndarray:
    """Which bytes of a text lie in the repeated strings around its anchors."""
    edge = np.zeros(size + 1, np.int64)
    for anchor in found:
        place = anchor["place"]
        for r in anchor["ranges"]:
            start, last = max(0, place - r["high"]), min(place - r["low"], size - LENGTH)
            if start <= last:
                edge[start] += 1
                edge[last + LENGTH] -= 1
    return np.cumsum(edge)[:-1] > 0


def whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone`` without the bytes of characters that would go only in part."""
    start = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, start), np.diff(np.append(start, len(text))))


def remove_passages(docs: DataFrame, characters: bool = False) -> DataFrame:
    """``docs`` (id, text and others) with ``kept`` bytes instead of the text,
    and n_bytes, n_removed and n_spans. With ``characters``, a character that
    a passage cuts through stays whole, so what is kept is valid UTF-8."""
    ship_by_value("bitext")
    others = [c for c in docs.columns if c != "text"]
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    ranges = repeated_ranges(docs.select("id", "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            kept, counts = [], []
            for text, found in zip(rows.column("text").to_pylist(), rows.column("found").to_pylist()):
                if not found:
                    kept.append(text)
                    counts.append((len(text), 0, 0))
                    continue
                gone = covered(len(text), found)
                gone = whole_characters(text, gone) if characters else gone
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), pa.array(kept, pa.binary()), *numbers], names=[*others, "kept", "n_bytes", "n_removed", "n_spans"]
            )

    joined = docs.join(ranges, "id", "left").select(*others, "text", "found")
    long = F.lit(None).cast("long")
    schema = joined.select(*others, F.col("text").alias("kept"), long.alias("n_bytes"), long.alias("n_removed"), long.alias("n_spans")).schema
    return joined.mapInArrow(run, schema)


def row_id(doc_id: str = "doc_id", text: str = "text") -> F.Column:
    """Tells rows apart by id and text."""
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("doc"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take every 200-byte repeat out of the whole ``documents`` table."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", row_id().alias("id"), "text")
    return remove_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
