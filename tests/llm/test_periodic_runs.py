"""Periodic runs against a plain search over all periods."""

import random

from bitext.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Made-up texts of few words, so that runs of all kinds and overlaps arise."""
    draw, out = random.Random(2), {}
    for i in range(60):
        words = [draw.choice("ab"[: 1 + i % 2] + "cdef"[: i % 5]) for _ in range(draw.randrange(90))]
        for _ in range(i % 4):
            unit, at = draw.choices("abcde", k=draw.randrange(1, 40)), draw.randrange(len(words) + 1)
            words[at:at] = (unit * 12)[: draw.randrange(20, 150)]
        out[i] = " ".join(words)
    long = [str(i % 997) for i in range(5000)]
    return out | {70: None, 71: "", 72: " \n ", 73: "x " * 3000, 74: "\t".join(long), 75: "y\n" * 23, 76: "y\n" * 24, 77: out[7], 78: "한 é " * 40}


def test_runs_equal_a_plain_search(spark):
    made = made_texts()
    docs = spark.createDataFrame([(i, t, "r", i) for i, t in [*made.items(), (7, made[7])]], "doc_id long, text string, runs string, `key` long").repartition(3)
    rows = periodic_runs.collapse_runs(docs.drop("runs")).collect()
    assert len(rows) == len(made) + 1
    for r in rows:
        words = (made[r["doc_id"]] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs and r["key"] == r["doc_id"]
        assert r["text"] == collapsed(words, runs)


def test_report_names_the_run_with_most_periods(spark):
    text = "a b c " * 8 + "x " + "d e " * 12 + "y " + "f g " * 12
    docs = spark.createDataFrame([(1, text), (2, "plain text")], "doc_id long, text string")
    one, two = sorted(periodic_runs.report_runs(docs).collect(), key=lambda r: r["doc_id"])
    assert tuple(one)[:6] == (1, 3, 25, 24, 2, 12000)
    assert tuple(two)[:6] == (2, 0, None, None, None, None)
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0
