"""Mined word translations and the term audit against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bitext.functions.text import normalize_text
from bitext.functions.tokens13a import tokenize_13a
from bitext.operators.upsert import upsert_hypotheses
from bitext.plans import terms
from bitext.plans.prepare import current_pairs
from bitext.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_word_translations_equal_plain_counting(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pairs = current_pairs(read_table(spark, base, "corpus_rows"), read_table(spark, base, "test_rows")).where("split <> 'test'")
    stems = dict(map(tuple, read_table(spark, base, "stem_lexicon").collect()))
    rows, single, shared = pairs.select(tokenize_13a("input"), tokenize_13a("output")).collect(), Counter(), Counter()
    for en, ko in rows:
        if en is None or ko is None:
            continue
        sides = [{stems.get(w.lower(), w.lower()) for w in words if re.fullmatch(p, w.lower())} for words, p in ((en, "[a-z]+"), (ko, "[가-힣]+"))]
        single.update((i, w) for i in (0, 1) for w in sides[i])
        shared.update((e, k) for e in sides[0] for k in sides[1])
    ranked = defaultdict(list)
    for (e, k), n in shared.items():
        if n >= 5:
            ranked[e].append((-2 * n / (single[0, e] + single[1, k]), k, n))
    expected = {(e, i + 1): (k, n, pytest.approx(-s)) for e, found in ranked.items() for i, (s, k, n) in enumerate(sorted(found)[:5])}
    got = {(r["en_word"], r["rank"]): (r["ko_word"], r["shared"], r["score"]) for r in terms.mine_term_translations(spark, base).collect()}
    assert expected and got == expected


def standing(text, term, after):
    """Places of a term by testing every position."""

    def sign(i):
        return 0 <= i < len(text) and (text[i].isalpha() or text[i].isdecimal())

    return [(i, i + len(term)) for i in range(len(text)) if text.startswith(term, i) and not sign(i - 1) and not (after and sign(i + len(term)))]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_term_audit_equals_a_test_of_every_term(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    clean = [F.lower(normalize_text(c)) for c in ("en_term", "ko_term")]
    glossary = defaultdict(set)
    for en, ko in read_table(spark, base, "glossary").select(*clean).collect():
        if en and ko:
            glossary[en].add(ko)
    texts = upsert_hypotheses(read_table(spark, base, "hypotheses")).join(read_table(spark, base, "test_rows"), "item_id")
    items, total, missed = Counter(), Counter(), Counter()
    for system, eng, out in texts.select("system", F.lower(normalize_text("eng")), F.lower(normalize_text("translated"))).collect():
        for en, kos in glossary.items():
            if eng is None or out is None or en not in eng or not standing(eng, en, True):
                continue
            places = {k: standing(out, k, False) for k in kos}
            used = [k for k in kos if any(not any(c <= a and b <= d and d - c > b - a for p in places.values() for c, d in p) for a, b in places[k])]
            total[system, en] += 1
            missed[system, en] += not used
            items.update((system, en, k) for k in used)
    ways = Counter((s, e) for s, e, _ in items)
    expected = {(s, e, k): (n, total[s, e], missed[s, e]) for (s, e, k), n in items.items() if ways[s, e] > 1}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in terms.term_consistency_audit(spark, base).collect()}
    assert expected and got == expected


def test_terms_without_letters_and_terms_inside_others(spark):
    outputs = [("a", "Lung  nodule (+) seen", "폐 결절 (양성)"), ("a", "a lung nodule, (+)", "폐결절이 +"), ("a", "lungs", "폐"), ("a", "lung nodule", "그폐")]
    glossary = [("lung nodule", "폐"), ("lung nodule ", "폐 결절"), ("Lung nodule", "폐결절"), ("(+)", "+"), ("(+)", "(양성)"), ("lung", None), ("", "x")]
    found = terms.term_renderings(spark.createDataFrame(outputs, "system string, eng string, translated string"), spark.createDataFrame(glossary, "en_term string, ko_term string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "(+)", "(양성)", 1, 2, 0),
        ("a", "(+)", "+", 1, 2, 0),
        ("a", "lung nodule", "폐 결절", 1, 3, 1),
        ("a", "lung nodule", "폐결절", 1, 3, 1),
    ]
