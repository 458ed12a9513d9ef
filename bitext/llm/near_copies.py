"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Documents with equal sets are one
vertex, so copies cost nothing further. Independent trees send every vertex to
the child node named by one of its minwise tokens: two sets of similarity s
choose the same child with chance s. ``TREES`` trees miss a pair at 0.8 with a
chance of 0.2 ** 8.

1. In every node, all vertices are candidates against the node's smallest
   vertex. Each vertex's most promising candidate is confirmed on the full
   sets. This joins groups of near copies of any size with one comparison per
   member.
2. In nodes that still hold several groups, every vertex outside the largest
   group is compared with all others by sketch, inside the task. Nodes where
   that is too much work branch on further minwise tokens, which scatters
   documents that merely share a passage. What is left at the last level is
   compared as well, so nothing is left out. Members of a large group are dealt
   over several tasks, and only the few outside it go to each.

Only pairs whose sketches and samples may reach the threshold are confirmed,
and only confirmed pairs link. Null text and text without words have an empty
set and are linked with nothing. A text shorter than a shingle is one shingle.
Rows with equal ids are judged each by its text. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import powers, read_words, shingles, slices
from bitext.sources.shipping import ship_by_value

SIMILARITY = 80  # per cent
#: Minima in a sketch, of each of which one byte is kept; the first ``TOKENS`` are kept in full to choose children.
MINIMA, TOKENS = 256, 64
TREES = 8
LEVELS = 6
#: Comparisons by sketch in a node above which it branches, and members of its largest group per task.
WORK, SHARE = 4_000_000, 20_000
#: Edges for each task that spreads labels.
TASK_EDGES = 500_000
#: Sketches below this share of equal minima are taken as unlike. A pair at 0.8 falls below it with a chance of 2e-6, about that of the trees.
PROMISING = 0.679
#: Smallest shingle hashes in a sample, and the share of common ones with the same chance. Smaller sets are whole in it, so that their similarity is exact.
SAMPLE, SAMPLED = 512, 0.716


def sets_of(texts: pa.Array, k: int, fold_case: bool) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words = read_words(texts, fold_case)
    hashes, rows = shingles(words, k)
    order = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(words.rows + 1))
    hashes = hashes[order]
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def sketches(docs: DataFrame, k: int, fold_case: bool) -> DataFrame:
    """doc_id, text_hash, n_shingles, vertex (null for an empty set), tokens and
    sketch for every row of ``docs`` (doc_id, text_hash, text)."""
    ship_by_value("bitext")
    factors = powers(MINIMA + 1)[1:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            sets = sets_of(rows.column("text"), k, fold_case)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sets), MINIMA), "<u4")
            if len(full):
                joined = np.concatenate(sets)
                first = (np.cumsum(sizes) - sizes)[full]
                for i, factor in enumerate(factors):
                    minima[full, i] = np.minimum.reduceat(joined * factor, first) >> np.uint64(32)
            vertex = [
                int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None
                for s in sets
            ]
            yield pa.record_batch(
                [
                    rows.column("doc_id"),
                    rows.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(vertex, pa.int64()),
                    pa.array([m.tobytes() for m in minima[:, :TOKENS]], pa.binary()),
                    pa.array([m.tobytes() for m in minima.astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "vertex", "tokens", "sketch"],
            )

    return docs.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, vertex long, tokens binary, sketch binary")


def samples_of(texts: DataFrame, k: int, fold_case: bool) -> DataFrame:
    """vertex and ``sample``, its smallest shingle hashes, for ``texts`` (vertex, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            lowest = [(s[:SAMPLE] >> np.uint64(32)).astype("<u4").tobytes() for s in sets_of(rows.column("text"), k, fold_case)]
            yield pa.record_batch([rows.column("vertex"), pa.array(lowest, pa.binary())], names=["vertex", "sample"])

    ship_by_value("bitext")
    return texts.select("vertex", "text").mapInArrow(run, "vertex long, sample binary")


class Samples:
    """The samples of a node's members, to compare one with many at a time."""

    def __init__(self, samples: list[bytes]):
        self.size = np.array([len(s) // 4 for s in samples])
        self.hash = np.full((len(samples), SAMPLE), 2**32 - 1, "<u4")
        self.hash[np.arange(SAMPLE) < self.size[:, None]] = np.frombuffer(b"".join(samples), "<u4")
        known, number = np.unique(self.hash, return_inverse=True)
        self.number = number.reshape(self.hash.shape).astype(np.int32)
        self.seen = np.zeros(len(known), bool)
        full = self.size == SAMPLE
        self.last = np.where(full, self.hash[:, -1], 2**32 - 1)

    def may_reach(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of the ``others`` can be similar enough to the set of ``one``.
        Two samples are cut where the shorter-reaching one ends."""
        self.seen[self.number[one, : self.size[one]]] = True
        here = np.arange(SAMPLE) < self.size[others, None]
        common = (self.seen[self.number[others]] & here).sum(axis=1)
        self.seen[self.number[one]] = False
        end = np.minimum(self.last[one], self.last[others])
        either = np.searchsorted(self.hash[one, : self.size[one]], end, side="right") + ((self.hash[others] <= end[:, None]) & here).sum(axis=1) - common
        # One hundredth of slack for hashes that meet in 32 bits.
        cut = (self.size[one] == SAMPLE) | (self.size[others] == SAMPLE)
        return common >= np.where(cut, SAMPLED, SIMILARITY / 100 - 0.01) * either


def promising(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches agree well enough, with their ``likeness``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            left, right = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("ma", "mb"))
            likeness = (left == right).mean(axis=1)
            yield pa.record_batch([rows.column("a"), rows.column("b"), pa.array(likeness)], names=["a", "b", "likeness"])

    ship_by_value("bitext")
    both = pairs.join(vertices.select(F.col("vertex").alias("a"), F.col("sketch").alias("ma")), "a").join(
        vertices.select(F.col("vertex").alias("b"), F.col("sketch").alias("mb")), "b"
    )
    return both.select("a", "b", "ma", "mb").mapInArrow(run, "a long, b long, likeness double").where(F.col("likeness") >= PROMISING)


def compared(groups: DataFrame, sampled: bool) -> DataFrame:
    """Promising pairs (a, b) between different components in each row of
    ``groups``: members with vertex, component, whether they are ``few``, and
    sketch. The few are compared with all; pairs among them only where ``own``.
    Where members are ``sampled``, pairs must pass by their samples too;
    otherwise each of the few gives its most promising pair alone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, members in zip(batch.column("own").to_pylist(), batch.column("members")):
                fields = members.values
                vertex, component = (fields.field(c).to_numpy() for c in ("vertex", "component"))
                few = np.flatnonzero(fields.field("few").to_numpy(zero_copy_only=False))
                sketch = np.frombuffer(b"".join(fields.field("sketch").to_pylist()), np.uint8).reshape(-1, MINIMA)
                samples = Samples(fields.field("sample").to_pylist()) if sampled else None
                order = np.full(len(vertex), len(vertex))
                order[few] = np.arange(len(few)) if own else -1
                step = max(1, (1 << 25) // sketch.size)
                for at in range(0, len(few), step):
                    some = few[at : at + step]
                    agree = (sketch[some, None, :] == sketch[None]).mean(axis=2)
                    like = agree >= PROMISING
                    like &= component[some, None] != component[None]
                    like &= order[None] > np.arange(at, at + len(some))[:, None]
                    if not sampled:
                        top = np.where(like, agree, -1).argmax(axis=1)
                        like &= np.arange(len(vertex)) == top[:, None]
                    i, j = np.nonzero(like)
                    if samples:
                        near = [samples.may_reach(some[a], j[i == a]) for a in np.unique(i)]
                        near = np.concatenate([np.zeros(0, bool), *near])
                        i, j = i[near], j[near]
                    if len(i):
                        yield pa.record_batch([pa.array(vertex[some[i]]), pa.array(vertex[j])], names=["a", "b"])

    ship_by_value("bitext")
    return groups.select("own", "members").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, k: int, fold_case: bool) -> DataFrame:
    """Pairs (a, b) that reach the similarity on their full sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "ta"):
            keep = []
            for x, y in zip(sets_of(rows.column("ta"), k, fold_case), sets_of(rows.column("tb"), k, fold_case)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ship_by_value("bitext")
    both = pairs.join(texts.select(F.col("vertex").alias("a"), F.col("text").alias("ta")), "a").join(
        texts.select(F.col("vertex").alias("b"), F.col("text").alias("tb")), "b"
    )
    return both.select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex of ``edges`` (a, b):
    vertex, component. Labels spread along edges and then jump to their own
    label, so long chains take few steps."""
    both = tables.stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    tasks = 1 + both.count() // TASK_EDGES
    labels = both.groupBy(F.col("a").alias("vertex")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labels = tables.stored(labels.coalesce(tasks), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("vertex", "b"), "b").groupBy(F.col("a").alias("vertex")).agg(F.min("component").alias("heard"))
        near = labels.join(heard, "vertex").select("vertex", F.least("component", "heard").alias("near"), F.col("component").alias("old"))
        far = labels.select(F.col("vertex").alias("near"), F.col("component").alias("far"))
        new = near.join(far, "near").select("vertex", F.least("near", "far").alias("component"), "old")
        new = tables.stored(new.coalesce(tasks), "labels")
        settled = new.where("component <> old").isEmpty()
        labels = new.drop("old")
        if settled:
            return labels


def child(node: Column, coordinate: Column) -> Column:
    """The node to which a vertex goes by one of its tokens."""
    return F.xxhash64(node, coordinate, F.substring("tokens", coordinate * 4 + 1, F.lit(4)))


def in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def mixed_pairs(nodes: DataFrame, groups: DataFrame, vertices: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Promising pairs (a, b) in nodes that hold several groups; large nodes
    branch first. Without ``samples``, only the best pair of each vertex."""
    sketch = vertices.select("vertex", "sketch")
    details = sketch if samples is None else sketch.join(samples, "vertex")
    level = nodes.select("node", "vertex").join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    found = []
    for depth in range(LEVELS):
        sizes = level.groupBy("node", "component").agg(F.count("*").alias("n"))
        largest = sizes.groupBy("node").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max(F.struct("n", "component"))["component"].alias("main"))
        level = tables.stored(level.join(largest.where("n > most"), "node"), "level")
        heavy = F.lit(depth < LEVELS - 1) & ((F.col("n") - F.col("most")) * F.col("n") > WORK)
        few = F.col("component") != F.col("main")
        shares = F.ceil(F.col("most") / SHARE).cast("int")
        to = F.when(few, F.sequence(F.lit(0), shares - 1)).otherwise(F.array(F.pmod(F.xxhash64("vertex"), shares).cast("int")))
        found.append(level.where(~heavy).select("node", "vertex", "component", few.alias("few"), F.explode(to).alias("share")))
        large = level.where(heavy)
        if large.isEmpty():
            break
        turn = F.explode(F.array(F.lit(0), F.lit(1))).alias("turn")
        at = F.pmod(F.xxhash64("node", "turn"), F.lit(TOKENS - TREES)).cast("int") + TREES
        children = large.select("vertex", "component", "node", turn).join(vertices.select("vertex", "tokens"), "vertex")
        level = children.select("vertex", "component", child(F.col("node"), at).alias("node"))
    members = F.collect_list(F.struct("component", "few", *details.columns)).alias("members")
    crowds = reduce(DataFrame.union, found).join(details, "vertex").groupBy("node", "share").agg(members)
    return compared(crowds.withColumn("own", F.col("share") == 0), samples is not None)


def similar_groups(docs: DataFrame, k: int = 5, fold_case: bool = False) -> DataFrame:
    """Groups of linked documents: doc_id, text_hash, n_shingles, component_id
    (the smallest id in the group) and component for every row of ``docs``
    (doc_id, text). Ids may be null or repeated; ``component`` is the group's own
    key, null for a text without words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    rows = tables.stored(sketches(docs, k, fold_case), "sketches")
    vertices = tables.stored(
        rows.where("vertex is not null").groupBy("vertex").agg(F.min(F.struct("doc_id", "text_hash", "tokens", "sketch")).alias("one")).select("vertex", "one.*"),
        "vertices",
    )

    # Trees: one node per tree and minimum; only nodes with company matter.
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    nodes = vertices.select("vertex", "tokens", trees).select("vertex", child(F.lit(0), F.col("tree")).alias("node"))
    shared = nodes.groupBy("node").agg(F.min("vertex").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    nodes = tables.stored(nodes.join(shared, "node"), "nodes")
    stars = nodes.where("vertex <> pivot").select(F.col("vertex").alias("a"), F.col("pivot").alias("b")).distinct()
    stars = tables.stored(promising(stars, vertices), "stars")
    involved = nodes.select("vertex").distinct()
    chosen = vertices.join(involved, "vertex", "left_semi").select("vertex", F.struct("doc_id", "text_hash").alias("row"))
    source = docs.select(F.struct("doc_id", "text_hash").alias("row"), "text")
    texts = tables.stored(source.join(chosen, source["row"].eqNullSafe(chosen["row"])).select("vertex", "text").dropDuplicates(["vertex"]), "texts")

    best = stars.groupBy("a").agg(F.max_by("b", "likeness").alias("b"))
    links = tables.stored(confirmed(best, texts, k, fold_case), "links")
    groups = components(links)

    # What the stars left apart: other stars, and the best pair of each vertex in a mixed node.
    label = groups.select(F.col("vertex").alias("a"), F.col("component").alias("x")), groups.select(F.col("vertex").alias("b"), F.col("component").alias("y"))
    apart = stars.select("a", "b").join(label[0], "a", "left").join(label[1], "b", "left").where("coalesce(x, a) <> coalesce(y, b)").select("a", "b")
    tried = tables.stored(in_order(apart.union(mixed_pairs(nodes, groups, vertices))), "tried")
    links = tables.stored(links.union(confirmed(tried, texts, k, fold_case)), "links")
    groups = components(links)
    # Then every other promising pair between groups that are still apart.
    samples = tables.stored(samples_of(texts, k, fold_case), "samples")
    rest = in_order(mixed_pairs(nodes, groups, vertices, samples)).join(tried, ["a", "b"], "left_anti")
    rest = tables.stored(rest, "rest")
    if not rest.isEmpty():
        groups = components(links.union(confirmed(rest, texts, k, fold_case)))

    members = rows.select("doc_id", "text_hash", "n_shingles", "vertex").join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    lowest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(lowest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near copies in the whole ``documents`` table by 4-word
    shingles without regard to case, and keep the smallest id of each group."""
    groups = similar_groups(tables.read(spark, sf_dir, "documents"), k=4, fold_case=True)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
