"""Language identification by rank-order profiles of n-grams.

A language's profile is the ranking of its most frequent n-grams of one to
three letters over all its training texts. A document is ranked likewise and
compared with each profile by out-of-place distance: how far each n-gram's rank
is from its rank there, or the whole profile's length if it is missing there
(Cavnar and Trenkle, 1994). The nearest language wins; equal distances go to
the name that sorts first.

Letters are compared in lower case, and everything else separates words. Null
text and text without a letter are ``und`` with score 0, as is every text when
there is nothing to learn from. Training rows without a language are skipped.
An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.llm import tables
from bitext.llm.words import mix, slices
from bitext.sources.shipping import ship_by_value, worker_state

#: Ranks in a profile.
RANKS = 400
#: Distinct n-grams that a task counts before it passes its counts on.
HELD = 2_000_000
GRAM_BITS = np.uint64(44)
BREAK = 32


def letter_table() -> np.ndarray:
    """Each code point's lower-case letter, or a break for what is no letter."""
    table = np.full(0x110000, BREAK, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def grams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count of every n-gram in every text, by row."""
    joined = "\n" + "".join(f"{t or ''}\n" for t in texts)
    code = letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    row = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])
    row = np.concatenate([[0], row])
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != BREAK) | (code[:-1] != BREAK)
    code, row = code[keep].astype(np.uint64), row[keep].astype(np.uint64)
    letter = code != BREAK
    a, b, c = code[:-2], code[1:-1], code[2:]
    mid = letter[1:-1]  # n-grams lie around a letter, so none spans two words
    pair = b | c << np.uint64(21)
    keys = [b[mid], pair[mid], (a | b << np.uint64(21))[mid & ~letter[:-2]], (a | pair << np.uint64(21))[mid]]
    rows = [row[1:-1][mid], row[1:-1][mid], row[1:-1][mid & ~letter[:-2]], row[1:-1][mid]]
    sizes = np.repeat(np.arange(4, dtype=np.uint64), [len(k) for k in keys])
    sizes[sizes == 2] = 1
    names = mix(np.concatenate(keys) ^ sizes << np.uint64(63 - 1)) >> (np.uint64(64) - GRAM_BITS)
    both = np.sort(np.concatenate(rows) << GRAM_BITS | names)
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    count = np.diff(np.append(at, len(both)))
    return (both[at] >> GRAM_BITS).astype(np.int64), (both[at] & (np.uint64(1) << GRAM_BITS) - np.uint64(1)).astype(np.int64), count


def learn(training: DataFrame, ranks: int = RANKS) -> dict[str, list[int]]:
    """The profile of each language in ``training`` (text, lang): its n-grams
    from the most frequent on. The counts cover all rows; only the profiles,
    ``ranks`` numbers per language, come to the driver."""
    ship_by_value("bitext")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = worker_state("letters", letter_table)
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def passed() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                names, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(names)), pa.array(names), pa.array(n)], names=["lang", "gram", "n"])

        for rows in slices(batches, "text"):
            langs = rows.column("lang").to_pylist()
            row, name, count = grams(rows.column("text").to_pylist(), letters)
            for lang in dict.fromkeys(langs):
                own = np.array([x == lang for x in langs])[row]
                names, at = np.unique(name[own], return_inverse=True)
                held.setdefault(lang, []).append((names, np.bincount(at, count[own], minlength=len(names))))
                size += len(names)
            if size > HELD:
                yield from passed()
                held, size = {}, 0
        yield from passed()

    counts = training.where("lang is not null and text is not null").select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    profiles: dict[str, list[int]] = {}
    for lang, gram in top.where(F.col("rank") <= ranks).orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


def predict(docs: DataFrame, profiles: dict[str, list[int]], ranks: int = RANKS) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``: 1 for a document that
    ranks its n-grams as the language does, 0 for one that shares none."""
    ship_by_value("bitext")
    others = [c for c in docs.columns if c != "text"]
    langs = sorted(profiles)
    known = [(np.argsort(profiles[x]), np.sort(profiles[x])) for x in langs]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = worker_state("letters", letter_table)
        for rows in slices(batches, "text"):
            row, name, count = grams(rows.column("text").to_pylist(), letters)
            order = np.lexsort((name, -count, row))
            row, name = row[order], name[order]
            begin = np.searchsorted(row, np.arange(len(rows)))
            rank = np.arange(len(row)) - begin[row]
            row, name, rank = row[rank < ranks], name[rank < ranks], rank[rank < ranks]
            size = np.bincount(row, minlength=len(rows))
            away = np.full((max(len(langs), 1), len(rows)), np.inf)
            for i, (place, sorted_names) in enumerate(known):
                at = np.minimum(np.searchsorted(sorted_names, name), len(sorted_names) - 1)
                off = np.where(sorted_names[at] == name, np.abs(place[at] - rank), ranks)
                away[i] = np.bincount(row, off, minlength=len(rows))
            best = away.argmin(axis=0)
            found = (size > 0) & (len(langs) > 0)
            score = np.where(found, 1 - away.min(axis=0, initial=np.inf) / (np.maximum(size, 1) * ranks), 0.0)
            said = [langs[b] if f else "und" for b, f in zip(best.tolist(), found.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), pa.array(said, pa.string()), pa.array(np.clip(np.nan_to_num(score, neginf=0.0), 0, 1))],
                names=[*others, "lang_pred", "score"],
            )

    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema.fields[-2:]:
        field.nullable = True
    return docs.mapInArrow(run, schema)


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document. Documents whose id's CRC-32 is 2
    modulo 4 are held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = tables.read(spark, sf_dir, "documents").withColumn("held_out", held_out)
    return predict(docs.select("doc_id", "held_out", "text"), learn(docs.where(~F.col("held_out"))))
