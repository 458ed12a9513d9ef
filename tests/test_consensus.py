"""The output that agrees most with the others, against a plain loop."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from bitext.operators.consensus import consensus
from bitext.plans import evaluation

SCHEMA = "hyp_id long, item_id long, system string, attempt int, translated string"


def chrf(output, reference):
    output, reference = ("".join(c for c in t if not brute.re.match(brute.WS, c)) for t in (output, reference))
    precisions, recalls = [], []
    for n in range(1, 7):
        a, b = (Counter(t[i : i + n] for i in range(len(t) - n + 1)) for t in (output, reference))
        if a and b:
            precisions.append((a & b).total() / a.total())
            recalls.append((a & b).total() / b.total())
    p, r = (sum(x) / len(x) if x else 0 for x in (precisions, recalls))
    return 5 * p * r / (4 * p + r) if p + r else 0


def plain_choice(rows):
    items = defaultdict(dict)
    for hyp_id, item_id, translated in rows:
        if isinstance(translated, str):
            items[item_id][hyp_id] = translated
    chosen = {}
    for item, texts in items.items():
        scores = {i: sum(chrf(t, u) for j, u in texts.items() if j != i) / (len(texts) - 1) if len(texts) > 1 else None for i, t in texts.items()}
        best = min(texts) if len(texts) == 1 else min(i for i in texts if max(scores.values()) - scores[i] < 1e-9)
        chosen[item] = (best, texts[best], len(texts), scores[best])
    return chosen


def as_choice(found):
    return {r["item_id"]: (r["hyp_id"], r["translated"], r["candidates"], r["agreement"]) for r in found.collect()}


def same(got, want):
    assert got == {k: (*v[:3], None if v[3] is None else pytest.approx(v[3])) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_choice_equals_a_plain_loop(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = pd.read_parquet(os.path.join(base, "hypotheses.parquet"), columns=["hyp_id", "item_id", "translated"])
    want = plain_choice(rows.itertuples(index=False))
    assert want
    same(as_choice(evaluation.consensus_outputs(spark, base)), want)


def test_items_with_many_outputs_are_compared_in_blocks(spark):
    # Made-up outputs: one item with many texts, copies and empty ones.
    texts = [" ".join(f"w{(i * s) % 17}" for s in range(1, 2 + i % 5)) for i in range(60)] + ["", " ", "w1 w2", "w1  w2", "a", None]
    rows = [(i, 1, "base", i, t) for i, t in enumerate(texts)] + [(100, 2, "base", 1, "alone"), (101, 3, "base", 1, ""), (102, 3, "tuned", 1, " "), (103, 4, "base", 1, None)]
    outputs = spark.createDataFrame(rows + rows[:9], SCHEMA)
    want = plain_choice((h, i, t) for h, i, _, _, t in rows)
    assert want[2][3] is None and want[3][3] == 0 and 4 not in want
    for block in (7, 1000):
        same(as_choice(consensus(outputs, block)), want)


def test_no_outputs(spark):
    assert consensus(spark.createDataFrame([], SCHEMA)).count() == 0
