"""Fingerprints, near copies, repeated lines and repeated passages by brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bitext.llm import fingerprints, near_copies, repeated_lines, repeated_passages


def shingle_set(text, k, fold=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if fold else text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def test_fingerprints_estimate_likeness(spark, folder, corpus):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(spark, folder).collect()}
    order = sorted(corpus, reverse=True)
    for here, there in zip(order, order[1:] + order[:1]):
        text, other = corpus[here] or "", corpus[there] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        row = rows[here]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for value, second in ((row["near_edited"], edited), (row["near_next"], other)):
            a, b = shingle_set(text, 5), shingle_set(second, 5)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(value - true) < 0.17  # five standard errors of 256 bins
    assert rows[3]["fingerprint"] == rows[100]["fingerprint"] != rows[4]["fingerprint"]


def groups(texts, k, fold):
    sets = {i: shingle_set(t, k, fold) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("work,share", [(near_copies.WORK, near_copies.SHARE), (4, 2)])
def test_near_copies_equal_brute_force(spark, folder, corpus, monkeypatch, work, share):
    monkeypatch.setattr(near_copies, "WORK", work)
    monkeypatch.setattr(near_copies, "SHARE", share)
    rows = near_copies.link_near_duplicates(spark, folder).collect()
    expected = groups(corpus, 4, True)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_chains_and_large_groups_of_near_copies(spark):
    """A chain of edits links texts that are unlike each other, and more near
    copies than a small node holds form one group."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    made, text = {}, list(words)
    for i in range(30):
        made[i] = " ".join(text)
        text[draw.randrange(len(text))] = f"new{i}"
    for i in range(100, 180):
        copy = [f"v{j}" for j in range(150)]
        copy[i - 100] = f"edit{i}"
        made[i] = " ".join(copy)
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    rows = near_copies.similar_groups(docs, k=5).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == groups(made, 5, False)


def test_screens_miss_as_few_pairs_as_the_trees():
    def missed(n, least):
        return sum(math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(n + 1) if k < least * n)

    trees = (1 - near_copies.SIMILARITY / 100) ** near_copies.TREES
    assert missed(near_copies.MINIMA, near_copies.PROMISING) <= trees
    assert missed(near_copies.SAMPLE, near_copies.SAMPLED) <= trees


def passages(texts, n=repeated_passages.LENGTH):
    count = Counter(t[i : i + n] for t in texts.values() for i in range(len(t) - n + 1))
    out = {}
    for key, t in texts.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - n + 1):
            if count[t[i : i + n]] > 1:
                gone[i : i + n] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[key] = (len(t), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [100_000, 1])
def test_repeated_passages_equal_brute_force(spark, folder, corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows = repeated_passages.remove_repeated_passages(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == passages({k: (t or "").encode() for k, t in corpus.items()})


def test_runs_merge_in_order_with_their_common_prefixes():
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"ab", k=draw.randrange(30))) for _ in range(500)]
    for count in (1, 2, 7):
        runs = [sorted(strings[i::count]) for i in range(count)]
        coded = [(r, [repeated_passages.common(a, b, 0) for a, b in zip([b"", *r], r)]) for r in runs]
        found = list(repeated_passages.combine_runs(coded))
        merged = [runs[i][j] for i, j, _ in found]
        assert merged == sorted(strings)
        assert [s for *_, s in found] == [repeated_passages.common(a, b, 0) for a, b in zip([b"", *merged], merged)]


def test_passages_can_leave_characters_whole(spark):
    middle = "é" * 150
    rows = [(1, "éa" + middle + "b"), (2, "èa" + middle + "c"), (3, "ü")]
    docs = spark.createDataFrame(rows, "id long, text string")
    kept = {r["id"]: r["kept"].decode() for r in repeated_passages.remove_passages(docs, characters=True).collect()}
    assert kept == {1: "éb", 2: "èc", 3: "ü"}


def test_later_runs_of_lines_go(spark):
    lines = [f"line {i} of the first text" for i in range(8)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["own a", *lines[2:6], "own b"])),  # a run of four
        (3, "\n".join(["own c", *lines[2:4], "own d"])),  # too short a run
        (4, "\n".join(lines)),  # a copy
        (5, "\n".join(["x", "", *lines[0:2], "", lines[2], "y", ""])),  # empty lines do not break a run
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = docs.select("doc_id", repeated_lines.document_key().alias("key"), "text").union(
        docs.where("doc_id = 1").select("doc_id", repeated_lines.document_key().alias("key"), "text")
    )
    done = repeated_lines.remove_runs(keyed).collect()
    text = {r["doc_id"]: r["text"] for r in done}
    assert len(done) == 8 and text[1] == rows[0][1] and text[3] == rows[2][1]
    assert (text[2], text[4], text[5], text[6], text[7]) == ("own a\nown b", "", "x\n\n\ny\n", None, "")


def test_any_two_texts_with_a_common_run_share_its_window():
    draw = np.random.default_rng(5)
    for _ in range(300):
        run = draw.integers(1, 2**63, repeated_lines.RUN, dtype=np.uint64)
        a, b = (np.concatenate([draw.integers(1, 2**63, 4, dtype=np.uint64), run, draw.integers(1, 2**63, 3, dtype=np.uint64)]) for _ in range(2))
        marks = [{m: (s, e) for m, s, e, long in zip(*repeated_lines.windows(x, np.ones(len(x), int), repeated_lines.RUN)) if long} for x in (a, b)]
        shared = marks[0].keys() & marks[1].keys()
        assert [marks[0][m] for m in shared] == [(4, 4 + repeated_lines.RUN)]


def test_runs_go_though_each_of_their_lines_stood_alone_before(spark):
    run = ["first common line", "second common line", "third common line"]
    rows = [*enumerate(run), (5, "\n".join(["x", *run, "y"])), (6, "\n".join([*run, "z"])), (7, run[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", repeated_lines.document_key())
    text = {r["doc_id"]: r["text"] for r in repeated_lines.remove_runs(docs).collect()}
    assert text == dict(rows) | {6: "z", 7: ""}


def test_long_passages_of_few_lines_go(spark):
    long, half, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 50), ("b", 25), ("c", 25)))
    short = " ".join(f"d{i}" for i in range(49))
    rows = [(1, f"x\n{long}\ny\n{half}\n{other}\nz\n{short}"), (2, f"own\n{long}\nend"), (3, f"own 3\n{half}\n\n{other}"), (4, f"own 4\n{short}\n{half}\nend 4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", repeated_lines.document_key())
    text = {r["doc_id"]: r["text"] for r in repeated_lines.remove_runs(docs).collect()}
    assert text == dict(rows) | {2: "own\nend", 3: "own 3\n"}


def test_empty_tables(spark, empty_folder):
    for job in (
        fingerprints.fingerprint_documents,
        near_copies.link_near_duplicates,
        repeated_passages.remove_repeated_passages,
        repeated_lines.remove_repeated_lines,
    ):
        assert job(spark, empty_folder).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here now then too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.similar_groups(docs).select("component_id").collect()
    assert len(found) == 4
    keyed = docs.select("doc_id", repeated_passages.row_id().alias("id"), "text")
    assert repeated_passages.remove_passages(keyed).where(F.col("n_removed") == 0).count() == 4


def without_later_runs(texts, run=repeated_lines.RUN, long=repeated_lines.LONG):
    """The same rule over all windows, text by text in the order of ids."""
    lines = {i: [x for x in (t or "").split("\n") if x.strip(" \t\r\v\f")] for i, t in texts.items()}
    first, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        for n in range(1, min(run, len(lines[i])) + 1):
            for at in range(len(lines[i]) - n + 1):
                window = lines[i][at : at + n]
                enough = n in (run, len(lines[i])) or sum(len(re.findall(r"[^\x20\x09-\x0D]+", x)) for x in window) >= long
                there = first.setdefault(tuple(window), (i, at))
                if enough and (there[0] < i or there[1] + n <= at):
                    gone[i] |= set(range(at, at + n))
    out = {}
    for i, t in texts.items():
        place, kept = 0, []
        for line in (t or "").split("\n"):
            word = bool(line.strip(" \t\r\v\f"))
            if not (word and place in gone[i]):
                kept.append(line)
            place += word
        out[i] = None if t is None else "\n".join(kept)
    return out


def test_repeated_lines_equal_brute_force(spark, corpus):
    """Also on lines that alternate, where a run overlaps its own copy."""
    draw = random.Random(6)
    made = corpus | {i: "\n".join(draw.choices("abcd"[: 2 + i % 3], k=draw.randrange(12))) for i in range(300, 360)}
    made |= {400: "p\nq\np\nq\np", 401: "r\ns\nt\nr\ns\nt"}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string").withColumn("key", repeated_lines.document_key())
    found = {r["doc_id"]: r["text"] for r in repeated_lines.remove_runs(docs).collect()}
    assert found == without_later_runs(made)
    assert (found[400], found[401]) == (made[400], "r\ns\nt")
