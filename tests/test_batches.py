"""Batches by length: whole, little padding, random order, and repeatable."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from bitext.plans import batches, training

SCHEMA = "split string, sn string, length int"


def check(rows, size):
    """Every promise on batches, for rows with split, batch, length and padded_length."""
    splits = defaultdict(lambda: defaultdict(list))
    for r in rows:
        splits[r["split"]][r["batch"]].append(r)
    for held in splits.values():
        assert sorted(held) == list(range(len(held)))
        assert sorted(map(len, held.values()))[1:] == [size] * (len(held) - 1)
        assert all(len(b) <= size and {r["padded_length"] for r in b} == {max(r["length"] for r in b)} for b in held.values())
        everything = [r for b in held.values() for r in b]
        assert sum(r["padded_length"] - r["length"] for r in everything) <= max(1000, 0.01 * sum(r["length"] for r in everything))
    return splits


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_examples_in_batches(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    rows = batches.length_grouped_batches(spark, base, str(tmp_path / "batches")).collect()
    check(rows, 8)
    examples = training.refresh_training_set(spark, base, str(tmp_path / "examples")).collect()
    assert examples and sorted((r["split"], r["sn"], r["prompt"]) for r in rows) == sorted((r["split"], r["sn"], r["prompt"]) for r in examples)
    assert all(r["length"] == min(128, len(brute.t13a(r["prompt"]))) for r in rows)


def test_order_follows_the_seed_alone(spark):
    rows = [(("train", "validation")[i % 5 == 0], str(i), 1 + i * i % 128) for i in range(4001)]

    def made(rows, parts, seed):
        return batches.group_by_length(spark.createDataFrame(rows, SCHEMA).repartition(parts), 8, seed).collect()

    first = made(rows, 3, 1)
    splits = check(first, 8)
    assert sorted(first) == sorted(made(rows[::-1], 7, 1)) != sorted(made(rows, 3, 2))
    lengths = [splits["train"][b][0]["padded_length"] for b in sorted(splits["train"])]
    middle = sum(lengths) / len(lengths)
    half = lengths[: len(lengths) // 2]
    assert abs(sum(half) / len(half) - middle) < 15  # sorted batches would differ by 32


def test_no_examples(spark):
    assert batches.group_by_length(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_are_counted_once_for_each_example(spark, data_root, tmp_path):
    counted = spark.sparkContext.accumulator(0)

    def count_tokens(column):
        def run(text):
            counted.add(1)
            return len(text)

        return F.udf(run, "int")(column)

    found = batches.length_grouped_batches(spark, os.path.join(data_root, "odd"), str(tmp_path / "batches"), count_tokens)
    assert found.count() == counted.value > 0
