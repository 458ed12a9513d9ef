"""Monitoring of incoming and prepared corpus data: profiles, delivery
reports, leakage between splits and vocabulary sizing.

Every aggregate here combines on the map side (counts, sums, min/max,
HyperLogLog sketches), so a hot key or a huge split is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.text import code_points
from bitext.functions.tokens13a import lower_tokens, tokenize_13a
from bitext.operators.corpus import MEDICAL
from bitext.plans.common import SQL_PREPARED_PAIRS
from bitext.plans.prepare import prepared
from bitext.sources.tables import read_table


def profile(corpus: DataFrame) -> DataFrame:
    """Per split and domain label as stored (null is one group)."""
    return corpus.groupBy("split", "domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sn").alias("distinct_sn"),
        F.count_if(F.col("en").isNull()).alias("en_null"),
        F.count_if(F.col("ko").isNull()).alias("ko_null"),
        F.count_if(F.col("en") == "").alias("en_empty"),
        F.count_if(F.col("ko") == "").alias("ko_empty"),
        F.avg(code_points("en")).alias("mean_en_chars"),
        F.avg(code_points("ko")).alias("mean_ko_chars"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )


def deliveries(corpus: DataFrame, label: str = MEDICAL) -> DataFrame:
    """Per delivery file: rows, distinct rows, sn, re-deliveries and more.

    A row is re-delivered when its sn has an earlier version anywhere in the
    corpus; the earliest delivery per sn comes from a partial aggregate that
    is joined back, never from a window over a whole sn group.
    """
    first_seen = corpus.groupBy("sn").agg(F.min("delivered_at").alias("_first"))
    rows = corpus.join(first_seen, "sn", "left")
    version = F.struct("sn", "delivered_at")  # rows equal in both are copies
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(version).alias("distinct_rows"),
        F.countDistinct("sn").alias("distinct_sn"),
        F.count_if(F.col("delivered_at") > F.col("_first")).alias("redelivered"),
        F.count_if(F.coalesce(F.col("domain").contains(label), F.lit(False))).alias("medical"),
        F.count_if(F.col("en").isNull() | F.col("ko").isNull()).alias("null_side"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )


def pair_overlap(pairs: DataFrame, left: str = "train", right: str = "validation") -> DataFrame:
    """Exact (input, output) pairs present in both splits.

    First reduce to one row per (pair, sn) with split flags, then per pair;
    both steps are partial aggregates, so a pair repeated a million times
    costs one row per task.
    """
    rows = pairs.where(F.col("split").isin(left, right) & F.col("input").isNotNull() & F.col("output").isNotNull())
    in_left, in_right = F.col("split") == left, F.col("split") == right
    per_sn = rows.groupBy("input", "output", "sn").agg(
        F.count_if(in_left).alias("l"), F.count_if(in_right).alias("r")
    )
    return (
        per_sn.groupBy("input", "output")
        .agg(
            F.sum("l").alias(f"{left}_rows"),
            F.sum("r").alias(f"{right}_rows"),
            F.max(F.col("sn").isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)).alias("shared_sn"),
        )
        .where((F.col(f"{left}_rows") > 0) & (F.col(f"{right}_rows") > 0))
    )


def source_overlap(pairs: DataFrame) -> DataFrame:
    """Test items whose normalised source occurs in train or validation.

    The corpus side is reduced to one row per (split, input) before it meets
    the test items, so a popular sentence never multiplies the join.
    """
    usable = F.col("input").isNotNull() & (F.col("input") != "")
    corpus = pairs.where(F.col("split").isin("train", "validation") & usable)
    tests = pairs.where((F.col("split") == "test") & usable).select("item_id", "input", "output")
    corpus = corpus.join(tests.select("input"), "input", "left_semi")
    per_input = corpus.groupBy("split", "input").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("sn").alias("distinct_sn")
    )
    same = corpus.where(F.col("output").isNotNull()).select("split", "input", "output").distinct().withColumn("_same", F.lit(True))
    joined = tests.join(per_input, "input").join(same, ["split", "input", "output"], "left")
    return joined.select(
        "item_id", "split", "matches", "distinct_sn", F.coalesce(F.col("_same"), F.lit(False)).alias("same_pair")
    )


def vocabulary(pairs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct and exact total 13a tokens per split and side."""
    sides = F.array(
        F.struct(F.lit("en").alias("side"), lower_tokens(tokenize_13a("input")).alias("tokens")),
        F.struct(F.lit("ko").alias("side"), lower_tokens(tokenize_13a("output")).alias("tokens")),
    )
    per_side = pairs.select("split", F.inline(sides))
    tokens = per_side.select("split", "side", F.explode("tokens").alias("token"))
    counted = tokens.groupBy("split", "side").agg(
        F.approx_count_distinct("token", relative_sd).cast("double").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("tokens"),
    )
    # Every split and side appears, even one with no tokens at all.
    keys = per_side.select("split", "side").distinct()
    return keys.join(counted, ["split", "side"], "left").select(
        "split",
        "side",
        F.coalesce("distinct_tokens", F.lit(0.0)).alias("distinct_tokens"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
    )


def corpus_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(read_table(spark, source_dir, "corpus_rows"))


def delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries(read_table(spark, source_dir, "corpus_rows"))


def split_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return pair_overlap(prepared(spark, source_dir)).select(
        "input", "output", "train_rows", "validation_rows", "shared_sn"
    )


def train_test_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_overlap(prepared(spark, source_dir))


def approx_vocab_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return vocabulary(prepared(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

PROFILE_SQL = """
SELECT split, domain, count(*) AS rows, count(DISTINCT sn) AS distinct_sn,
  count(*) FILTER (WHERE en IS NULL) AS en_null, count(*) FILTER (WHERE ko IS NULL) AS ko_null,
  count(*) FILTER (WHERE en = '') AS en_empty, count(*) FILTER (WHERE ko = '') AS ko_empty,
  avg(length(en)) AS mean_en_chars, avg(length(ko)) AS mean_ko_chars,
  min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM corpus_rows GROUP BY split, domain"""

DELIVERIES_SQL = """
WITH first_seen AS (SELECT sn, min(delivered_at) AS first FROM corpus_rows GROUP BY sn)
SELECT c.file_name, count(*) AS rows,
  count(DISTINCT struct_pack(sn := c.sn, split := c.split, domain := c.domain, doc_id := c.doc_id,
                             en := c.en, ko := c.ko, delivered_at := c.delivered_at, file_name := c.file_name)) AS distinct_rows,
  count(DISTINCT c.sn) AS distinct_sn,
  count(*) FILTER (WHERE c.delivered_at > f.first) AS redelivered,
  count(*) FILTER (WHERE contains(c.domain, '의학')) AS medical,
  count(*) FILTER (WHERE c.en IS NULL OR c.ko IS NULL) AS null_side,
  min(c.delivered_at) AS first_delivered, max(c.delivered_at) AS last_delivered
FROM corpus_rows c LEFT JOIN first_seen f ON c.sn = f.sn
GROUP BY c.file_name"""

PAIR_OVERLAP_SQL = f"""
WITH p AS (SELECT * FROM ({SQL_PREPARED_PAIRS})
           WHERE split IN ('train', 'validation') AND input IS NOT NULL AND output IS NOT NULL),
s AS (SELECT input, output, sn, count(*) FILTER (WHERE split = 'train') AS l,
             count(*) FILTER (WHERE split = 'validation') AS r
      FROM p GROUP BY input, output, sn)
SELECT input, output, sum(l) AS train_rows, sum(r) AS validation_rows,
  bool_or(sn IS NOT NULL AND l > 0 AND r > 0) AS shared_sn
FROM s GROUP BY input, output HAVING sum(l) > 0 AND sum(r) > 0"""

SOURCE_OVERLAP_SQL = f"""
WITH p AS ({SQL_PREPARED_PAIRS}),
c AS (SELECT * FROM p WHERE split IN ('train', 'validation') AND input IS NOT NULL AND input <> ''),
t AS (SELECT item_id, input, output FROM p WHERE split = 'test' AND input IS NOT NULL AND input <> '')
SELECT t.item_id, c.split, count(*) AS matches, count(DISTINCT c.sn) AS distinct_sn,
  bool_or(coalesce(c.output = t.output, false)) AS same_pair
FROM t JOIN c ON t.input = c.input GROUP BY t.item_id, c.split"""
