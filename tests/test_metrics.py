"""BLEU and METEOR on the worked cases, and against plain-Python loops
written from the formulas on random rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bitext.functions import lower_tokens, tokenize_13a
from bitext.operators.bleu import corpus_score, segment_stats
from bitext.operators.meteor import segment_scores
from bitext.plans import evaluation

CASES = [
    (1, "the cat sat on the mat", "the cat sat on the mat", (6, 5, 4, 3), (6, 1), 0.997685),
    (2, "the the the the the the the", "the cat is on the mat", (2, 0, 0, 0), (2, 2), 0.163934),
    (3, "the cat sat on", "the cat sat on the mat", (4, 3, 2, 1), (4, 2), 0.646552),
    (4, "on the mat sat the cat", "the cat sat on the mat", (6, 3, 1, 0), (6, 6), 0.5),
    (5, "좌측 폐에 3 mm 결절이 보인다.", "좌측 폐에 3 mm 결절이 있다.", (6, 4, 3, 2), (6, 2), 0.841270),
    (6, "", "a b", (0, 0, 0, 0), (0, 0), 0.0),
]
KEYS = ["item_id", "system"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, p, r) for i, p, r, *_ in CASES]
    df = spark.createDataFrame(rows, "item_id long, p string, r string").withColumn("system", F.lit("s"))
    return df.select(*KEYS, tokenize_13a("p").alias("pred_tokens"), tokenize_13a("r").alias("ref_tokens"))


def test_bleu_row_statistics(scored):
    stats = {r["item_id"]: r for r in segment_stats(scored, KEYS).collect()}
    for i, _, _, matches, _, _ in CASES:
        assert tuple(stats[i][f"match_{n}"] for n in range(1, 5)) == matches


def test_corpus_bleu_is_not_a_mean(scored):
    row = corpus_score(segment_stats(scored, KEYS)).collect()[0]
    assert row["bleu"] == pytest.approx(0.503661, abs=1e-6)
    assert (row["translation_length"], row["reference_length"], row["pairs"]) == (30, 33, 6)


def test_meteor_cases(scored):
    lowered = scored.select(*KEYS, lower_tokens(F.col("pred_tokens")).alias("pred_tokens"),
                            lower_tokens(F.col("ref_tokens")).alias("ref_tokens"))
    rows = {r["item_id"]: r for r in segment_scores(lowered, KEYS).collect()}
    for i, _, _, _, (m, chunks), score in CASES:
        assert (rows[i]["matches"], rows[i]["chunks"]) == (m, chunks)
        assert rows[i]["score"] == pytest.approx(score, abs=1e-6)
    mean = sum(r["score"] for r in rows.values()) / len(rows)
    assert mean == pytest.approx(0.524907, abs=1e-6)


# ---------------------------------------------------------------- loops from the formulas


def loop_bleu_stats(p, r):
    out = []
    for n in range(1, 5):
        cp = Counter(tuple(p[i:i + n]) for i in range(len(p) - n + 1))
        cr = Counter(tuple(r[i:i + n]) for i in range(len(r) - n + 1))
        out.append(sum(min(c, cr[g]) for g, c in cp.items()))
    return tuple(out)


def loop_meteor(p, r, stem, syn):
    matched_p, matched_r, pairs = set(), set(), []
    stages = [
        lambda a, b: a == b,
        lambda a, b: stem.get(a, a) == stem.get(b, b),
        lambda a, b: (a, b) in syn or (b, a) in syn,
    ]
    for ok in stages:
        for i in range(len(p) - 1, -1, -1):
            if i in matched_p:
                continue
            for j in range(len(r) - 1, -1, -1):
                if j not in matched_r and ok(p[i], r[j]):
                    matched_p.add(i)
                    matched_r.add(j)
                    pairs.append((i, j))
                    break
    m = len(pairs)
    if m == 0:
        return 0, 0, 0.0
    pairs.sort()
    chunks = 1 + sum(1 for a, b in zip(pairs, pairs[1:]) if not (b[0] == a[0] + 1 and b[1] == a[1] + 1))
    prec, rec = m / len(p), m / len(r)
    f = prec * rec / (0.9 * prec + 0.1 * rec)
    return m, chunks, f * (1 - 0.5 * (chunks / m) ** 3)


def test_metrics_equal_plain_loops(spark):
    rng = random.Random(7)
    vocab = ["a", "b", "c", "d", "e", "f", "run", "runs", "ran", "big", "large", "huge"]
    stem = {"runs": "run", "ran": "run"}
    syn = {("big", "large"), ("large", "huge")}
    rows = []
    for i in range(300):
        p = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        r = [rng.choice(vocab) for _ in range(rng.randint(1, 12))]
        rows.append((i, p, r))
    df = spark.createDataFrame(rows, "item_id long, pred_tokens array<string>, ref_tokens array<string>").withColumn(
        "system", F.lit("s")
    ).repartition(5)
    stems = spark.createDataFrame(list(stem.items()), "word string, stem string")
    syns = spark.createDataFrame(sorted(syn), "word string, synonym string")
    bleu = {r["item_id"]: r for r in segment_stats(df, KEYS).collect()}
    met = {r["item_id"]: r for r in segment_scores(df, KEYS, stems, syns).collect()}
    for i, p, r in rows:
        assert tuple(bleu[i][f"match_{n}"] for n in range(1, 5)) == loop_bleu_stats(p, r)
        m, chunks, score = loop_meteor(p, r, stem, syn)
        assert (met[i]["matches"], met[i]["chunks"]) == (m, chunks), (p, r)
        assert met[i]["score"] == pytest.approx(score, abs=1e-9)
        assert not math.isnan(met[i]["score"])


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_matches_are_counted_within_each_row(scored):
    """A row for every n-gram would make the sort many times the size of the texts."""
    plan = plan_of(segment_stats(scored, KEYS, max_n=6))
    assert "Generate" not in plan and "Aggregate" not in plan


def test_words_are_aligned_within_each_row(spark, scored):
    lexicons = spark.createDataFrame([("a", "b")], "word string, stem string"), spark.createDataFrame([("a", "b")], "word string, synonym string")
    plan = plan_of(segment_scores(scored, KEYS, *lexicons))
    assert "Window" not in plan and "Expand" not in plan


@pytest.mark.parametrize("job", ["corpus_meteor", "system_leaderboard", "scores_by_length_bucket", "compare_systems", "segment_score_deltas", "worst_segments_top_k"])
def test_texts_are_tokenised_once(spark, data_root, job):
    scores = getattr(evaluation, job)(spark, f"{data_root}/sf0.001")
    scores.collect()
    ran = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("AS pred_tokens#") == 1
