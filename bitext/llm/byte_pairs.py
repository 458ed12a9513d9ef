"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by the vocabulary's pattern. Each distinct word starts as
single bytes, and the adjacent pair with the lowest rank is merged until no
pair has a rank. Workers remember the ids of words, so the fold runs once per
distinct word and not once per occurrence. Decoding looks up each id's bytes
and concatenates them.

Null text is encoded as empty text: no ids, no bytes. Repeated rows are encoded
each. An empty table gives no rows. Columns other than the id and the text
are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import slices
from bitext.sources.shipping import ship_by_value, worker_state

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern published with the vocabulary, with white space spelled out.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Words whose ids a worker remembers.
KNOWN_WORDS = 600_000


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until none is left.

    Of equal pairs the leftmost goes first. One pass merges every place of
    the lowest pair, so a long run of one character takes few passes.
    """
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    parts = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < none:
        at = pairs.index(low)
        if len(parts) < 64 or pairs.count(low) == 1:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
            continue
        merged = []
        i = 0
        while i < len(parts):
            joined = i < len(pairs) and pairs[i] == low
            merged.append(parts[i] + parts[i + 1] if joined else parts[i])
            i += 1 + joined
        parts = merged
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    return [ranks[p] for p in parts]


class Codec(dict):
    """Ids of stretches of text as little-endian 32-bit numbers, worked out at
    first use.

    The pattern never matches across the start of a run of white space, so a
    text is first cut there, which is cheap, and only new stretches are split
    by the pattern and merged.
    """

    def __init__(self, rank_file: bytes):
        import regex

        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = {i: b for b, i in self.ranks.items()}
        self.stretches = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.words = regex.compile(PATTERN).findall

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        words = self.words(stretch)
        if len(words) > 1:
            ids = b"".join([self[w] for w in words])
        else:
            ids = np.array(fold(stretch.encode(), self.ranks), "<i4").tobytes()
        self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.stretches(text or ""))), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Each document's token ids and the bytes they decode to: doc_id, ids, decoded."""
    ship_by_value("bitext")
    name = hashlib.sha256(rank_file).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state(("byte pairs", name), lambda: Codec(shared.value))
        for rows in slices(batches, "text"):
            ids = [codec.encode(t) for t in rows.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(bounds, np.concatenate(ids))
            yield pa.record_batch(
                [rows.column("doc_id"), lists, pa.array(map(codec.decode, ids), pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return text.mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table, and return digests of
    the ids and of the decoded bytes."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return encode_and_decode(tables.read(spark, sf_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
