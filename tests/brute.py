"""Plain-Python versions of the rules, written from their definitions, for
checking the Spark jobs row by row on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd

WS = "[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0  -     　]"
NON_WS = "[^" + WS[1:]
UNITS = sorted(["%", "°C", "bpm", "cm", "kg", "mL", "mg", "mg/dL", "mm", "mmHg"], key=lambda u: (-len(u), u))
NUMBER = re.compile(r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)(?: ?(" + "|".join(map(re.escape, UNITS)) + "))?")


def text(v):
    return v if isinstance(v, str) else None


def t13a(s: str) -> list[str]:
    s = s.replace("<skipped>", "").replace("-\n", "").replace("\n", " ")
    for a, b in (("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        s = s.replace(a, b)
    s = " " + s + " "
    s = re.sub(r"([\x20-\x26\x28-\x2B\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r" \1 ", s)
    s = re.sub(r"([^0-9])([.,])", r"\1 \2 ", s)
    s = re.sub(r"([.,])([^0-9])", r" \1 \2", s)
    s = re.sub(r"([0-9])(-)", r"\1 \2 ", s)
    return [x for x in re.split(WS + "+", s) if x]


def norm(s):
    s = text(s)
    return None if s is None else re.sub(WS + "+", " ", s.replace("“", '"').replace("”", '"')).strip(" ")


def content_lines(s) -> list[str]:
    s = text(s)
    return [] if s is None else [l for l in re.split(r"\r\n|\r|\n", s) if re.search(NON_WS, l)]


def register(s) -> str:
    lines = content_lines(s)
    if not lines:
        return "other"
    core = re.sub("(?:" + WS + "|[.!?\"'“”‘’])+\\Z", "", lines[0])
    if core.endswith("니다") or core.endswith("요"):
        return "polite"
    return "plain" if core.endswith("다") else "other"


def flagged(s) -> bool:
    return len(content_lines(s)) > 1 or (text(s) is not None and "translation note" in s.lower())


def number_tokens(s) -> list[str]:
    s = text(s)
    if s is None:
        return []
    return sorted(m.group(1).replace(",", "") + (" " + m.group(2) if m.group(2) else "") for m in NUMBER.finditer(s))


def current(hyps: pd.DataFrame) -> pd.DataFrame:
    return hyps.sort_values(["attempt", "generated_at", "hyp_id"]).groupby(["item_id", "system"]).tail(1)


def meteor(p, r, stem, syn):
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


def lexicons(stems: pd.DataFrame, synonyms: pd.DataFrame):
    stem: dict[str, str] = {}
    for w, s in zip(stems.word, stems.stem):
        w, s = w.lower(), s.lower()
        stem[w] = min(stem.get(w, s), s)
    syn = {(a.lower(), b.lower()) for a, b in zip(synonyms.word, synonyms.synonym)}
    return stem, syn


def corpus_bleu(rows) -> float:
    c = sum(r["pred_len"] for r in rows)
    ref = sum(r["ref_len"] for r in rows)
    m = [sum(r[f"match_{n}"] for r in rows) for n in range(1, 5)]
    t = [sum(r[f"total_{n}"] for r in rows) for n in range(1, 5)]
    if c == 0 or min(m) == 0:
        return 0.0
    bp = 1.0 if c > ref else math.exp(1 - ref / c)
    return bp * math.exp(sum(math.log(a / b) for a, b in zip(m, t)) / 4)


def multiset_changes(a: list[str], b: list[str]) -> Counter:
    ca, cb = Counter(a), Counter(b)
    out = Counter()
    for t in set(ca) | set(cb):
        unit = t.split(" ", 1)[1] if " " in t else ""
        k = min(ca[t], cb[t])
        out[(unit, "source_tokens")] += ca[t]
        out[(unit, "kept")] += k
        out[(unit, "lost")] += ca[t] - k
        out[(unit, "added")] += cb[t] - k
    return out
