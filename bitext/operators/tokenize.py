"""Token ids for text columns, fixed-length padding and decoding.

Two tokenizers are supported:

- ``ByteTokenizer``: ids are the UTF-8 bytes of the text (0-255), with
  end-of-sequence id 256 and no pad token. Encoding is a vectorised Arrow
  UDF that views each batch's UTF-8 buffer as a list of ids without a
  per-row loop, decoding is an Arrow UDF too; padding is a built-in expression.
- ``JsonTokenizer``: any tokenizer saved in the ``tokenizers`` JSON format.
  It runs in an Arrow-batched iterator UDF that loads the file once per
  Python worker and encodes a whole batch per call.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.sources.shipping import ship_by_value, worker_state


@dataclass(frozen=True)
class ByteTokenizer:
    """UTF-8 bytes as ids; nothing is added to the text."""

    eos_id: int = 256
    pad_id: int | None = None

    @property
    def padding_id(self) -> int:
        return self.eos_id if self.pad_id is None else self.pad_id


@dataclass(frozen=True)
class JsonTokenizer:
    """A ``tokenizers`` JSON file, readable from every worker."""

    path: str
    eos_token: str | None = None
    pad_token: str | None = None
    add_special_tokens: bool = False

    def load(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    @property
    def padding_id(self) -> int:
        tok = self.load()
        for name in (self.pad_token, self.eos_token):
            if name is not None and tok.token_to_id(name) is not None:
                return int(tok.token_to_id(name))
        raise ValueError("tokenizer has neither a pad nor an end-of-sequence token")


def _worker_tokenizer(spec: JsonTokenizer):
    """Loaded once per worker, and again when the file has changed."""
    file = os.stat(spec.path)
    return worker_state(("tokenizer", spec.path, file.st_size, file.st_mtime_ns), spec.load)


@F.arrow_udf(T.ArrayType(T.ShortType()))
def _utf8_ids(texts: pa.Array) -> pa.Array:
    """A batch of strings as lists of their UTF-8 byte values.

    The binary view shares the string buffer: its offsets become the list
    offsets and its bytes the list values. They are widened to 16 bits only, as
    a worker holds the ids of thousands of texts at once.
    """
    b = pc.cast(texts, pa.large_binary())
    offsets = np.frombuffer(b.buffers()[1], dtype=np.int64)[b.offset : b.offset + len(b) + 1]
    buf = b.buffers()[2]
    data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.empty(0, np.uint8)
    values = pa.array(data[offsets[0] : offsets[-1]].astype(np.int16))
    return pa.LargeListArray.from_arrays(pa.array(offsets - offsets[0]), values, mask=b.is_null())


def _byte_ids(c: Column) -> Column:
    ship_by_value("bitext")
    return _utf8_ids(c).cast("array<bigint>")


def _json_encoder(spec: JsonTokenizer):
    ship_by_value("bitext")
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _worker_tokenizer(spec)
        for texts in batches:
            values = texts.tolist()
            present = [t for t in values if t is not None]
            encoded = iter(tok.encode_batch(present, add_special_tokens=spec.add_special_tokens))
            out = [None if t is None else list(map(int, next(encoded).ids)) for t in values]
            yield pd.Series(out, index=texts.index, dtype=object)

    return encode


def encode(c: Column | str, tokenizer=ByteTokenizer()) -> Column:
    """Token ids of a text column; null gives null and '' gives []."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(tokenizer, ByteTokenizer):
        return _byte_ids(c)
    return _json_encoder(tokenizer)(c)


def token_count(c: Column | str, tokenizer=ByteTokenizer()) -> Column:
    """Number of ids the tokenizer gives for a text (native for bytes)."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(tokenizer, ByteTokenizer):
        return F.octet_length(c).cast("bigint")
    return F.size(encode(c, tokenizer)).cast("bigint")


def pad_truncate(ids: Column | str, max_length: int, pad_id: int) -> Column:
    """Struct of ``ids, mask, n_tokens, truncated``.

    With ``n = min(size, max_length)`` the ids are the first n followed by
    pad ids and the mask is n ones then zeros. The mask comes from the
    length, never from the pad id, which may equal a real id such as EOS.
    A null array gives null fields.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    size = F.size(ids)
    n = F.least(size, F.lit(max_length))
    padded = F.concat(F.slice(ids, 1, n), F.array_repeat(F.lit(pad_id).cast("bigint"), F.lit(max_length) - n))
    mask = F.concat(
        F.array_repeat(F.lit(1).cast("bigint"), n), F.array_repeat(F.lit(0).cast("bigint"), F.lit(max_length) - n)
    )
    null = ids.isNull()
    return F.struct(
        F.when(null, F.lit(None)).otherwise(padded).alias("ids"),
        F.when(null, F.lit(None)).otherwise(mask).alias("mask"),
        F.when(null, F.lit(None)).otherwise(size.cast("bigint")).alias("n_tokens"),
        F.when(null, F.lit(None)).otherwise(size > max_length).alias("truncated"),
    )


def completion_ids(ids: Column | str, prompt_len: Column | str, terminators=(256, 257), special_from: int = 256) -> Column:
    """Generated ids only: after the prompt, up to the first terminator,
    without special ids."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    prompt_len = F.col(prompt_len) if isinstance(prompt_len, str) else prompt_len
    tail = F.slice(ids, prompt_len + 1, F.greatest(F.size(ids) - prompt_len, F.lit(0)))
    hits = F.filter(F.transform(tail, lambda x, i: F.when(x.isin(list(terminators)), i + 1)), lambda p: p.isNotNull())
    stop = F.coalesce(F.array_min(hits), F.size(tail) + 1)
    kept = F.slice(tail, 1, stop - 1)
    return F.filter(kept, lambda x: x < special_from)


@F.arrow_udf(T.StringType())
def _utf8_text(ids: pa.Array) -> pa.Array:
    """Lists of byte values as text, straight from the lists' value buffer."""
    data = ids.flatten().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)).tolist()
    known = ids.is_valid().to_pylist()
    return pa.array(
        [data[a:b].decode("utf-8", "replace") if k else None for a, b, k in zip([0, *ends], ends, known)], pa.string()
    )


def decode_bytes(ids: Column | str) -> Column:
    """UTF-8 text of byte ids; a sequence cut short becomes U+FFFD."""
    ship_by_value("bitext")
    ids = F.col(ids) if isinstance(ids, str) else ids
    return _utf8_text(F.transform(ids, lambda x: x.bitwiseAND(F.lit(255)).cast("smallint")))  # a quarter of the memory


def _json_decoder(spec: JsonTokenizer):
    ship_by_value("bitext")
    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _worker_tokenizer(spec)
        for ids in batches:
            yield pd.Series(
                [None if v is None else tok.decode([int(i) for i in v], skip_special_tokens=True) for v in ids],
                index=ids.index,
                dtype=object,
            )

    return decode


def decode(ids: Column | str, tokenizer=ByteTokenizer()) -> Column:
    ids = F.col(ids) if isinstance(ids, str) else ids
    if isinstance(tokenizer, ByteTokenizer):
        return decode_bytes(ids)
    return _json_decoder(tokenizer)(ids)
