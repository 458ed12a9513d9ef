"""Rows without a domain: judged right on held-out labels, and odd ones."""

import os

import pytest
from pyspark.sql import functions as F

from bitext.operators.upsert import upsert_corpus
from bitext.plans import recovery
from bitext.sources.tables import read_table

SCHEMA = "sn string, domain string, en string, ko string"


def test_hidden_labels_are_found_again(spark, data_root):
    rows = upsert_corpus(read_table(spark, os.path.join(data_root, "sf0.01"), "corpus_rows")).select("sn", "domain", "en", "ko")
    hidden = rows.where("domain is not null and pmod(xxhash64(sn, 'held out'), 10) = 0").select("sn", F.col("domain").contains("의학").alias("truth"))
    masked = rows.join(hidden, "sn", "left").withColumn("domain", F.when(F.col("truth").isNull(), F.col("domain"))).drop("truth")
    judged = [(r["truth"], r["medical"]) for r in recovery.medical_chances(masked).join(hidden, "sn").where("medical is not null").collect()]
    medical = [found for truth, found in judged if truth]
    assert len(judged) >= 500 and medical
    assert sum(t == m for t, m in judged) / len(judged) >= 0.95 and sum(medical) / len(medical) >= 0.9


@pytest.mark.parametrize("folder", ["odd"])
def test_every_row_without_a_domain_is_returned(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = upsert_corpus(read_table(spark, base, "corpus_rows")).where("domain is null").select("sn", "en", "ko").collect()
    got = recovery.recover_medical_pairs(spark, base).collect()
    assert got and sorted((r["sn"], r["input"] or "", r["output"] or "") for r in got) == sorted((r["sn"], r["en"] or "", r["ko"] or "") for r in want)


def test_rows_without_letters_and_single_kinds(spark):
    # Made-up rows.
    unknown = [("a", None, "the heart", None), ("b", None, None, None), ("c", None, "12 %", "3")]

    def chances(labelled):
        return {r["sn"]: r["probability"] for r in recovery.medical_chances(spark.createDataFrame(labelled + unknown, SCHEMA)).collect()}

    none = chances([])
    assert none == {"a": None, "b": None, "c": None}
    for domain, chance in (("의학", 1), ("law", 0)):
        assert chances([("1", domain, "the heart", "심장"), ("2", domain, "a court", "법원")]) == {"a": pytest.approx(chance), "b": None, "c": None}
    both = chances([("1", "기초의학", "the heart", "심장"), ("2", "law", "a court", "법원")])
    assert both["a"] > 0.5 and both["b"] is None


def test_training_and_judging_read_the_rows_once(spark):
    # Made-up rows.
    rows = [(str(i), ("의학", "law", None)[i % 3], ("the heart", "a court", "the heart")[i % 3], "본문") for i in range(30)]
    read = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = recovery.medical_chances(spark.createDataFrame(rows, SCHEMA).mapInPandas(run, SCHEMA)).collect()
    assert len(found) == 10 and all(r["medical"] for r in found)
    assert read.value == len(rows)
