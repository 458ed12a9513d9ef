"""Edits with moves against a plain search, and samples for review."""

import os
import random
from collections import Counter
from bitext.plans import audits, evaluation
from bitext.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_edits(words, reference):
    runs = {tuple(reference[i : i + n]) for n in range(1, 11) for i in range(len(reference) - n + 1)}
    moves = 0
    while True:
        options = []
        for start in range(len(words)):
            for n in range(1, min(10, len(words) - start) + 1):
                run, rest = words[start : start + n], words[:start] + words[start + n :]
                if tuple(run) in runs:
                    options += [(distance(rest[:p] + run + rest[p:], reference), -n, start, p, rest[:p] + run + rest[p:]) for p in range(len(rest) + 1)]
        if not options or min(options)[0] >= distance(words, reference):
            return moves, moves + distance(words, reference)
        words, moves = min(options)[-1], moves + 1


def test_review_sample_is_random_but_repeatable(spark):
    # Made-up outputs: every third is empty, every fifth changes a number.
    rows = [(i, "a", f"{i} mg", None if i % 3 == 0 else f"{i + (i % 5 == 0)} mg") for i in range(300)]
    outputs = spark.createDataFrame(rows, "item_id long, system string, eng string, translated string")

    def draw(df, seed):
        return sorted(tuple(r) for r in audits.sampled_findings(df, 20, seed).drop("eng", "translated").collect())

    first = draw(outputs, 1)
    assert first == draw(outputs.repartition(7), 1) != draw(outputs, 2)
    weights, sizes = Counter(), {}
    for system, finding, _, group_rows, weight in first:
        weights[finding] += weight
        sizes[finding] = group_rows
    assert sizes["empty"] == 100 and sizes["none"] == 160 and all(abs(weights[f] - n) < 1e-6 for f, n in sizes.items())
    drawn = Counter(item for seed in range(30) for _, finding, item, *_ in draw(outputs, seed) if finding == "empty")
    assert len(drawn) > 90 and max(drawn.values()) < 18


def test_review_sample_ignores_repeated_rows(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = audits.review_sample(spark, base).collect()
    assert got and len(got) == len({(r["system"], r["finding"], r["item_id"]) for r in got})
    tests = {r["item_id"]: r["eng"] for r in read_table(spark, base, "test_rows").collect()}
    assert all(r["eng"] == tests[r["item_id"]] for r in got)


def test_counting_is_spread_over_all_cores(spark):
    """Partitions small in bytes take long here, so Spark must not merge them."""
    row = (1, "a", "x", "x", ["x"], ["x"])
    scored = spark.createDataFrame([row], "item_id long, system string, translated string, reference string, pred_tokens array<string>, ref_tokens array<string>")
    assert "REPARTITION_BY_NUM" in evaluation.edit_rates(scored)._jdf.queryExecution().executedPlan().toString()
