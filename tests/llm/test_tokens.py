"""Packing and byte-pair encoding against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from bitext.llm import byte_pairs, packing

PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [*"abcdefghijklmnopqrstuvwxyzABCEÉéßöİΣσ'.,!?12 \n\t", "  ", "'s", "'LL", "...", "中", "한", "é", "́", " ", "\x1c", "\x85", "²", "\r\n", "th", "tion", "<|endoftext|>", "\U0001f600"]


@pytest.fixture(scope="module")
def word_json(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def rank_file(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("own", pat_str=PUBLISHED, mergeable_ranks=ranks, special_tokens={})


def whole_tokenizer(json):
    tokenizer = Tokenizer.from_str(json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_encoders_equal_their_libraries_on_random_text(word_json, rank_file, library):
    words, codec, whole = packing.WordIds(word_json), byte_pairs.Codec(rank_file), whole_tokenizer(word_json)
    draw = random.Random(1)
    for _ in range(4000):
        text = "".join(draw.choices(PARTS, k=draw.choice([1, 3, 9, 40, 150])))
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    for text in ("a" * 5000, "ab" * 3000, "中文" * 2000):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_caches_may_overflow(monkeypatch, word_json, rank_file, library):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 3)
    text = "one two three. four, five one two six seven. one"
    ids = whole_tokenizer(word_json).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordIds(word_json).encode(text.encode()), "<u4").tolist() == ids
    assert byte_pairs.Codec(rank_file).encode(text).tolist() == library.encode_ordinary(text)


def test_every_id_is_packed_once(spark, folder, corpus, word_json):
    whole = whole_tokenizer(word_json)
    ids = {k: [*whole.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for k, t in corpus.items()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(spark, folder).collect():
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
        documents[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts, size in [*((documents[k], len(v)) for k, v in ids.items()), *((v, None) for v in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= packing.CAPACITY


def test_assignment_fills_sequences_and_balances_cost():
    sizes = np.random.default_rng(2).integers(1, 4097, 800)
    placed = packing.assign(sizes, 4096, 1 / 4096)
    used, cost = defaultdict(int), defaultdict(float)
    for _, _, n, sequence, _ in placed:
        used[sequence] += n
        cost[sequence] += n + n * n / 4096
    assert len(used) == -(-sizes.sum() // 4096) and sum(used.values()) == sizes.sum()
    assert max(used.values()) <= 4096
    assert packing.assign(np.array([10, 10, 5]), 100, 0.1)


def test_encoded_documents_round_trip(spark, folder, corpus, library):
    rows = byte_pairs.encode_documents(spark, folder).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        text = corpus[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark, empty_folder):
    assert packing.pack_documents(spark, empty_folder).count() == 0
    assert byte_pairs.encode_documents(spark, empty_folder).count() == 0
