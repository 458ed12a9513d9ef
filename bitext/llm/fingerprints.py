"""One-permutation MinHash fingerprints of whole documents.

Every shingle is hashed once. The top bits of the hash choose one of 256 bins
and each bin keeps its smallest hash. A bin that stays empty copies the first
filled bin in its own fixed random order of the others (optimal
densification), so short texts get full fingerprints too. Of each bin only
four bits are stored, packed into a hex string. Unrelated bins agree on four
bits once in 16 times, and ``likeness`` takes that share out again.

Null text counts as empty. A text without words has an empty fingerprint,
which is like another empty one (1) and unlike all others (0). Equal texts have
equal fingerprints. An empty table gives no rows. Columns other than the id
and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.llm import tables
from bitext.llm.words import read_words, shingles, slices
from bitext.sources.shipping import ship_by_value, worker_state

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
NONE = np.uint64(2**64 - 1)


def bin_orders() -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    draw = np.random.default_rng(11)
    return np.stack([draw.permutation(BINS) for _ in range(BINS)])


def sketch(texts: pa.Array, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of every bin, one row per text, and which texts have words."""
    words = read_words(texts)
    hashes, rows = shingles(words, SHINGLE_WORDS)
    low = np.full(words.rows * BINS, NONE)
    np.minimum.at(low, rows * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64(2**56 - 1))
    low = low.reshape(-1, BINS)
    filled = low != NONE
    some = filled.any(axis=1)
    row, at = np.nonzero(~filled & some[:, None])
    out = low.copy()
    for turn in range(BINS):
        if not len(row):
            break
        source = orders[at, turn]
        found = filled[row, source]
        out[row[found], at[found]] = low[row[found], source[found]]
        row, at = row[~found], at[~found]
    return (out & np.uint64(2**BITS - 1)).astype(np.uint8), some


def packed(bits: np.ndarray, some: np.ndarray) -> list[str]:
    pairs = bits[:, ::2] << np.uint8(4) | bits[:, 1::2]
    return [p.tobytes().hex() if s else "" for p, s in zip(pairs, some.tolist())]


def unpacked(prints: list[str]) -> np.ndarray:
    width = BINS // 2
    pairs = np.frombuffer(b"".join(bytes.fromhex(p).ljust(width, b"\0") for p in prints), np.uint8).reshape(-1, width)
    return np.stack([pairs >> 4, pairs & 15], axis=2).reshape(-1, BINS)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Estimated Jaccard likeness of texts from their fingerprints, 0 to 1."""
    agree = (unpacked(a) == unpacked(b)).mean(axis=1)
    chance = 2.0**-BITS
    known = np.array([bool(x) and bool(y) for x, y in zip(a, b)], bool)
    equal = np.array([x == y for x, y in zip(a, b)], bool)
    return np.where(known, np.clip((agree - chance) / (1 - chance), 0, 1), equal.astype(float))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = worker_state("bin orders", bin_orders)
        for rows in slices(batches, text):
            prints = pa.array(packed(*sketch(rows.column(text), orders)), pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, prints], names=[*rows.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.StringType())]))


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, for each new column, the likeness of two fingerprint columns."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            new = [pa.array(likeness(*(rows.column(c).to_pylist() for c in two)), pa.float64()) for two in pairs.values()]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *pairs])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *(T.StructField(name, T.DoubleType()) for name in pairs)]))


def next_in_order(docs: DataFrame, keys: DataFrame, key: str, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>``: each column's value in the row with the next lower
    key; the lowest row gets those of the highest.

    Rows are dealt to ranges of the key. The first row of each range is also
    dealt to the range before, where it ends the order. Only the range
    bounds and first keys, one per range, come to the driver; they are worked out
    from ``keys``, the same rows without dear columns. Equal keys follow
    each other in the order of their columns; null keys come last.
    """
    rank = F.coalesce(F.col(key), F.lit(-(2**63)))
    bounds = keys.select(F.percentile_approx(rank, [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    cuts = sorted(set(bounds or []))
    number = F.lit(0)
    if cuts:
        # How many of the bounds lie below the key.
        number = F.size(F.filter(F.lit(cuts), lambda c: c < rank))
    docs = docs.withColumns({"_rank": rank, "_range": number})
    tops = keys.groupBy(number.alias("range")).agg(F.max(rank).alias("top"))
    first = {r["range"]: r["top"] for r in tops.collect()}
    order = sorted(first, reverse=True)
    ahead = [(first[b], a) for a, b in zip(order, order[1:] + order[:1])]
    if not ahead:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns)).drop("_rank", "_range")
    before = F.create_map(*(F.lit(x) for pair in ahead for x in pair))
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.try_element_at(before, "_rank").alias("range"), F.lit(1).alias("guest"))
    dealt = docs.withColumn(
        "_at", F.explode(F.when(F.try_element_at(before, "_rank").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    order_by = [F.col("_at.guest"), F.col("_rank").desc(), *(F.col(c) for c in columns)]
    window = Window.partitionBy("_at.range").orderBy(*order_by)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
        .where("_at.guest = 0")
        .drop("_rank", "_range", "_at")
    )


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose last third is replaced by
    the start of the next document, and compare it with both."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = next_in_order(with_fingerprint(docs, "text", "fingerprint"), docs.select("doc_id"), "doc_id", ["fingerprint", "text"], parts)
    chars = F.char_length("text")
    third = F.floor(chars / 3).cast("int")
    edited = pairs.select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), chars - third), F.substring("next_text", F.lit(1), third)).alias("edited"),
        "fingerprint",
        "next_fingerprint",
    )
    marked = with_fingerprint(edited, "edited", "edited_fingerprint").withColumn("edited_sha256", F.sha2("edited", 256))
    return with_likeness(
        marked.drop("edited"),
        {"near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "next_fingerprint")},
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
