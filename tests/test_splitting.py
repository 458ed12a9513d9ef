"""The division by document: whole groups, the right share, and repeatable."""

import os
import random
from collections import Counter

import pytest

from bitext.operators.components import connected
from bitext.plans import prepare, splitting

SCHEMA = "sn string, doc_id long, input string"


def plain_roots(links):
    """Least node of each group, by following links one by one."""
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def check(rows, share):
    """No document or input on both sides, and no group left over that would fit."""
    for c in ("doc_id", "input"):
        sides = {}
        assert all(sides.setdefault(r[c], r["split"]) == r["split"] for r in rows)
    inputs = {}
    links = [(r["doc_id"], inputs.setdefault(r["input"], r["doc_id"])) for r in rows]
    roots = plain_roots(links)
    held = sum(r["split"] == "validation" for r in rows)
    sizes = Counter(roots[r["doc_id"]] for r in rows if r["split"] == "train")
    assert held <= share * len(rows) + 1e-6 and held + min(sizes.values()) > share * len(rows) - 1e-6


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_pairs_are_divided(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    rows = splitting.split_by_document(spark, base, str(tmp_path / "pairs")).collect()
    check(rows, 1 / 9)
    current = prepare.cleanse(prepare.prepare_current_corpus(spark, base, str(tmp_path / "current")).where("split <> 'test'"))
    assert rows and sorted((r["sn"], r["input"], r["output"]) for r in rows) == sorted((r["sn"], r["input"], r["output"]) for r in current.collect())


def test_chains_of_documents_stay_together(spark):
    draw = random.Random(5)
    rows = [(str(i), draw.randrange(300), f"s{draw.randrange(2000)}") for i in range(900)]
    rows += [(f"c{i}", 1000 + i // 2, f"chain{(i + 1) // 2}") for i in range(60)]

    def made(rows, parts, seed):
        return sorted(splitting.divide(spark.createDataFrame(rows, SCHEMA).repartition(parts), 0.25, seed).select("sn", "doc_id", "input", "split").collect())

    first = made(rows, 3, 1)
    assert len(first) == len(rows)
    check(first, 0.25)
    assert first == made(rows[::-1], 5, 1)


def test_groups_equal_following_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(220)] + [(500 + i, 501 + i) for i in range(70)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "node long, to long")).collect()}
    assert found == {n: r for n, r in plain_roots(links).items() if n != r}


def test_no_pairs(spark):
    assert splitting.divide(spark.createDataFrame([], SCHEMA)).count() == 0
