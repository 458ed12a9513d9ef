"""Jobs without reference SQL, checked against plain-Python versions of
their rules on the odd tables (nulls, repeats and repeated keys)."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import brute
from bitext.plans import audits, evaluation, profile, training
from bitext.streaming import jobs as streaming


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def tables(sf):
    names = ("hypotheses", "test_rows", "stem_lexicon", "synonym_lexicon")
    return {t: pd.read_parquet(os.path.join(sf, f"{t}.parquet")) for t in names}


@pytest.fixture(scope="module")
def scored(tables):
    j = brute.current(tables["hypotheses"]).merge(tables["test_rows"], on="item_id")
    return j[j.kor.notna()]


def test_number_audits(spark, sf, tables):
    j = brute.current(tables["hypotheses"]).merge(tables["test_rows"], on="item_id")
    j = j[j.eng.notna()]
    want = {(r.item_id, r.system): (brute.number_tokens(r.eng), brute.number_tokens(r.translated)) for r in j.itertuples()}
    got = {(r.item_id, r.system): (r.source_numbers, r.output_numbers) for r in audits.number_unit_audit(spark, sf).collect()}
    assert got == want
    per_unit = Counter()
    for (_, system), (a, b) in want.items():
        for (unit, col), v in brute.multiset_changes(a, b).items():
            per_unit[(system, unit, col)] += v
    got = Counter()
    for r in audits.number_changes_by_unit(spark, sf).collect():
        for col in ("source_tokens", "kept", "lost", "added"):
            got[(r.system, r.unit, col)] += r[col]
    assert +got == +per_unit


def test_added_bigrams(spark, sf, scored):
    excess = Counter()
    for r in scored.itertuples():
        p = [x.lower() for x in brute.t13a(brute.text(r.translated) or "")]
        q = [x.lower() for x in brute.t13a(brute.norm(r.kor))]
        cp = Counter(" ".join(p[i:i + 2]) for i in range(len(p) - 1))
        cq = Counter(" ".join(q[i:i + 2]) for i in range(len(q) - 1))
        for g, c in cp.items():
            if c > cq[g]:
                excess[(r.system, g)] += c - cq[g]
    per_system = {}
    for (s, g), v in excess.items():
        per_system.setdefault(s, []).append((-v, g))
    want = {(s, k + 1, g, -v) for s, rows in per_system.items() for k, (v, g) in enumerate(sorted(rows)[:20])}
    got = {(r.system, r.rank, r.ngram, r.excess) for r in audits.added_ngram_top_k(spark, sf).collect()}
    assert got == want


def test_register_and_summary(spark, sf, tables):
    cur = brute.current(tables["hypotheses"]).copy()
    cur["reg"] = cur.translated.map(brute.register)
    base = cur[cur.system == "base"].set_index("item_id").reg
    tuned = cur[cur.system == "tuned"].set_index("item_id").reg
    both = base.index.intersection(tuned.index)
    want = Counter(zip(base[both], tuned[both]))
    got = {(r.base_register, r.candidate_register): r["items"] for r in audits.register_shift_matrix(spark, sf).collect()}
    assert got == dict(want)

    known = cur.merge(tables["test_rows"][["item_id", "eng"]], on="item_id", how="left", indicator="joined")
    summary = {}
    for r in known.itertuples():
        d = summary.setdefault(r.system, Counter())
        d["outputs"] += 1
        if r.joined == "both" and brute.text(r.eng) is not None and brute.number_tokens(r.eng) != brute.number_tokens(r.translated):
            d["number_changed"] += 1
        d["extra_text"] += brute.flagged(r.translated)
        d[r.reg] += 1
        d["empty"] += not brute.content_lines(r.translated)
    got = {r.system: r for r in audits.audit_summary_by_system(spark, sf).collect()}
    for s, d in summary.items():
        for col in ("outputs", "number_changed", "extra_text", "polite", "plain", "empty"):
            assert got[s][col] == d[col], (s, col)


def test_meteor_and_comparisons(spark, sf, tables, scored):
    stem, syn = brute.lexicons(tables["stem_lexicon"], tables["synonym_lexicon"])
    want = {}
    for r in scored.itertuples():
        p = [x.lower() for x in brute.t13a(brute.text(r.translated) or "")]
        q = [x.lower() for x in brute.t13a(brute.norm(r.kor))]
        want[(r.item_id, r.system)] = brute.meteor(p, q, stem, syn)
    got = {(r.item_id, r.system): (r.matches, r.chunks, r.score) for r in evaluation.meteor_segment_scores(spark, sf).collect()}
    assert got.keys() == want.keys()
    for k, (m, c, s) in want.items():
        assert got[k][:2] == (m, c) and got[k][2] == pytest.approx(s, abs=1e-9)

    stats = {(r.item_id, r.system): r for r in evaluation.bleu_segment_stats(spark, sf).collect()}
    items = sorted({i for (i, s) in stats if (i, "base") in stats and (i, "tuned") in stats})
    cmp = {r.metric: r for r in evaluation.compare_systems(spark, sf).collect()}
    assert cmp["bleu"].base_points == pytest.approx(100 * brute.corpus_bleu([stats[(i, "base")] for i in items]), abs=1e-9)
    assert cmp["bleu"].candidate_points == pytest.approx(100 * brute.corpus_bleu([stats[(i, "tuned")] for i in items]), abs=1e-9)
    assert cmp["meteor"].base_points == pytest.approx(100 * np.mean([want[(i, "base")][2] for i in items]), abs=1e-9)
    assert cmp["bleu"].pairs == len(items)

    deltas = {r.item_id: r.delta for r in evaluation.segment_score_deltas(spark, sf).collect()}
    assert deltas.keys() == set(items)
    worst = {}
    for (i, s), v in want.items():
        worst.setdefault(s, []).append((v[2], i))
    expect = {(s, k + 1, i) for s, rows in worst.items() for k, (_, i) in enumerate(sorted(rows)[:20])}
    assert {(r.system, r.rank, r.item_id) for r in evaluation.worst_segments_top_k(spark, sf).collect()} == expect


def test_bootstrap_within_tolerance(spark, sf):
    stats = {(r.item_id, r.system): r for r in evaluation.bleu_segment_stats(spark, sf).collect()}
    items = sorted({i for (i, s) in stats if (i, "base") in stats and (i, "tuned") in stats})
    cols = ["pred_len", "ref_len"] + [f"match_{n}" for n in range(1, 5)] + [f"total_{n}" for n in range(1, 5)]
    B = np.array([[stats[(i, "base")][c] for c in cols] for i in items], dtype=float)
    T = np.array([[stats[(i, "tuned")][c] for c in cols] for i in items], dtype=float)

    def bleu(S):
        c, r, m, t = S[:, 0], S[:, 1], S[:, 2:6], S[:, 6:10]
        with np.errstate(divide="ignore", invalid="ignore"):
            lp = np.log(m / t).mean(axis=1)
            bp = np.where(c > r, 1.0, np.exp(1 - r / c))
        return np.where((m.min(axis=1) == 0) | (c == 0), 0.0, bp * np.exp(lp))

    W = np.random.default_rng(0).multinomial(len(items), np.full(len(items), 1 / len(items)), size=20000).astype(float)
    D = bleu(W @ T) - bleu(W @ B)
    got = evaluation.bootstrap_bleu_interval(spark, sf).collect()[0]
    assert got["items"] == len(items)
    assert abs(got["lower"] - np.percentile(D, 2.5)) <= 0.005
    assert abs(got["upper"] - np.percentile(D, 97.5)) <= 0.005
    assert abs(got["win_share"] - (D > 0).mean()) <= 0.03


def test_hourly_stream_counts(spark, sf, tables, tmp_path):
    h = tables["hypotheses"].drop_duplicates("hyp_id").copy()
    h["w"] = h.generated_at.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    h["fl"] = h.translated.map(brute.flagged)
    h["po"] = h.translated.map(lambda s: brute.register(s) == "polite")
    g = h.groupby(["system", "w"]).agg(n=("hyp_id", "size"), f=("fl", "sum"), p=("po", "sum")).reset_index()
    want = {(r.system, r.w.to_pydatetime()): (r.n, r.f, r.p) for r in g.itertuples()}
    got = streaming.stream_audit_counts_hourly(spark, sf, out_dir=str(tmp_path / "h")).collect()
    assert {(r.system, r.window_start): (r.outputs, r.flagged, r.polite) for r in got} == want


def test_quantiles_and_vocabulary(spark, sf):
    ex = training.training_examples(training.prepared(spark, sf)).select("split", "n_tokens").toPandas()
    for r in training.token_length_quantiles(spark, sf).collect():
        v = ex[ex.split == r.split].n_tokens
        n = len(v)
        assert (v < r.n_tokens).sum() - 0.01 * n <= r.q * n <= (v <= r.n_tokens).sum() + 0.01 * n
    pairs = training.prepared(spark, sf).toPandas()
    for r in profile.approx_vocab_size(spark, sf).collect():
        col = "input" if r.side == "en" else "output"
        toks = [x.lower() for s in pairs[pairs.split == r.split][col] if isinstance(s, str) for x in brute.t13a(s)]
        assert r.tokens == len(toks)
        assert abs(r.distinct_tokens - len(set(toks))) <= 0.05 * len(set(toks))


def test_attempt_consistency(spark, sf, tables):
    stem, syn = brute.lexicons(tables["stem_lexicon"], tables["synonym_lexicon"])
    h = tables["hypotheses"].merge(tables["test_rows"], on="item_id")
    want = {}
    for (i, s), g in h.groupby(["item_id", "system"]):
        if g.attempt.nunique() < 2:
            continue
        ordered = g.sort_values(["generated_at", "hyp_id"])
        first = ordered[ordered.attempt == g.attempt.min()].iloc[-1]
        last = ordered[ordered.attempt == g.attempt.max()].iloc[-1]
        d = want.setdefault(s, {"n": 0, "changed": 0, "deltas": []})
        d["n"] += 1
        d["changed"] += brute.text(first.translated) != brute.text(last.translated)
        if brute.text(first.kor) is not None:
            ref = [x.lower() for x in brute.t13a(brute.norm(first.kor))]
            scores = [
                brute.meteor([x.lower() for x in brute.t13a(brute.text(t) or "")], ref, stem, syn)[2]
                for t in (first.translated, last.translated)
            ]
            d["deltas"].append(abs(scores[1] - scores[0]))
    got = {r.system: r for r in evaluation.attempt_consistency(spark, sf).collect()}
    assert got.keys() == want.keys()
    for s, d in want.items():
        assert (got[s].retried_items, got[s].changed) == (d["n"], d["changed"])
        assert got[s].mean_abs_delta == pytest.approx(np.mean(d["deltas"]), abs=1e-9)


def test_length_buckets_and_leaderboard(spark, sf):
    stats = {(r.item_id, r.system): r for r in evaluation.bleu_segment_stats(spark, sf).collect()}
    scores = {(r.item_id, r.system): r.score for r in evaluation.meteor_segment_scores(spark, sf).collect()}

    def bucket(n):
        return "01-10" if n <= 10 else "11-20" if n <= 20 else "21-40" if n <= 40 else "41+"

    groups = {}
    for key, r in stats.items():
        groups.setdefault((key[1], bucket(r.ref_len)), []).append(key)
    got = {(r.system, r.bucket): r for r in evaluation.scores_by_length_bucket(spark, sf).collect()}
    assert got.keys() == groups.keys()
    for g, keys in groups.items():
        assert got[g].pairs == len(keys)
        assert got[g].bleu == pytest.approx(brute.corpus_bleu([stats[k] for k in keys]), abs=1e-9)
        assert got[g].meteor == pytest.approx(np.mean([scores[k] for k in keys]), abs=1e-9)

    per_system = {}
    for (i, s), r in stats.items():
        per_system.setdefault(s, []).append((i, s))
    want = sorted(
        ((-brute.corpus_bleu([stats[k] for k in keys]), -np.mean([scores[k] for k in keys]), s) for s, keys in per_system.items())
    )
    board = sorted(evaluation.system_leaderboard(spark, sf).collect(), key=lambda r: r["rank"])
    assert [r.system for r in board] == [s for _, _, s in want]
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))
    for r, (b, m, _) in zip(board, want):
        assert r.bleu_points == pytest.approx(-100 * b, abs=1e-7) and r.meteor_points == pytest.approx(-100 * m, abs=1e-7)
