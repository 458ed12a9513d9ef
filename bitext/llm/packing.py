"""Cost-balanced packing of documents into fixed-length training sequences.

Training time of a sequence grows with its tokens and with the square of each
document part in it, because attention stays inside a document. Packing by
length alone leaves some sequences far dearer than others. Here every part
has the estimated cost ``n + attention * n * n``; parts go, longest first, to
the cheapest sequence that still has room.

Parts are dealt out evenly over partitions of like size, of which a small table
has few, and each partition packs blocks of bounded size on its own, so no task
holds more than one block. In a block there are just enough sequences for its tokens: when a part fits
nowhere it is cut to fill the emptiest sequence. Padding is therefore less
than one sequence per block.

Null text counts as empty: such a document is its end token alone. Repeated
rows are packed once each. An empty table gives no rows. Columns other than
the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import slices
from bitext.sources.shipping import ship_by_value, worker_state

CAPACITY = 4096
END_ID = 2
#: Tokens that one task packs at a time.
BLOCK_TOKENS = 1 << 22
#: Words whose ids a worker remembers.
KNOWN_WORDS = 600_000

PIECE = "doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where Latin-1 prints it, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: b if b in plain else next(others) for b in range(256)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, worked out at
    first use.

    The tokenizer splits at white space, and between letters and a full stop
    or comma, and never joins across a split. So the ids of a text are those
    of its words in order, and each word is encoded once.
    """

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                # One run of letters: nothing to normalise or split, so the merges alone are needed.
                found = [t.id for t in self.model.tokenize(word.lower().decode("latin-1").translate(self.letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


def tokenize(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, with an end token, into parts of at most
    ``capacity``: doc_id, start, doc_tokens, ids."""
    ship_by_value("bitext")
    name = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    step, end = capacity * 4, np.array([end_id], "<u4").tobytes()

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_state(("word ids", name), lambda: WordIds(shared.value))
        for rows in slices(batches, "text"):
            out: list[tuple] = []
            for key, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = known.encode(text) + end
                out += [(key, at // 4, len(ids) // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
            yield _batch(out, ["doc_id", "start", "doc_tokens"], [])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return text.mapInArrow(parts, PIECE)


def _batch(rows: list[tuple], before: list[str], after: list[str]) -> pa.RecordBatch:
    names = [*before, *after, "ids"]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    kinds = [pa.int64()] * (len(names) - 1) + [pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def assign(sizes: np.ndarray, capacity: int, attention: float) -> list[tuple[int, int, int, int, int]]:
    """Place parts of the given sizes: (part, start in it, length, sequence, offset)."""
    count = math.ceil(int(sizes.sum()) / capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    out = []
    for part in np.argsort(-sizes, kind="stable").tolist():
        left = int(sizes[part])
        while left:
            open_ = np.where(room >= left, cost, np.inf)
            to = int(open_.argmin())
            if open_[to] == np.inf:
                to = int(room.argmax())
            n = min(left, int(room[to]))
            out.append((part, int(sizes[part]) - left, n, to, capacity - int(room[to])))
            room[to] -= n
            cost[to] += n + attention * n * n
            left -= n
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY, attention: float = 1 / CAPACITY, partitions: int | None = None) -> DataFrame:
    """Assign the parts from ``tokenize`` to sequences.

    Returns one row per part or cut of a part, with its ids, its sequence and
    its offset there. Offsets leave no gap.
    """
    ship_by_value("bitext")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        block, tokens = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                block.append(row)
                tokens += len(row[3]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield block
                    block, tokens = [], 0
        if block:
            yield block

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        for block in blocks(batches):
            sizes = np.array([len(ids) // 4 for *_, ids in block])
            out = []
            for part, at, n, sequence, offset in assign(sizes, capacity, attention):
                key, start, doc_tokens, ids = block[part]
                out.append((key, start + at, n, doc_tokens, base + sequence, offset, ids[4 * at : 4 * (at + n)]))
            base += int(np.ceil(sizes.sum() / capacity))
            for at in range(0, len(out), 2000):
                yield _batch(out[at : at + 2000], ["doc_id", "start", "length"], ["doc_tokens", "sequence_id", "offset"])

    # Even dealing keeps every partition alike whatever the ids; sorting makes a repeated task pack alike.
    dealt = pieces.repartition(partitions) if partitions else pieces.hint("rebalance")
    dealt = dealt.sortWithinPartitions(F.xxhash64("doc_id", "start"), "doc_id", "start", "ids")
    return dealt.mapInArrow(packed, PACKED)


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into 4096-token sequences, and name
    each part's ids by their CRC-32."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        json = f.read()
    return pack(tokenize(tables.read(spark, sf_dir, "documents"), json)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
