"""Corpus preparation: from raw deliveries and the test set to normalised
input/output pairs, partitioned by split.

The whole preparation is one narrow plan: scan, filter, project, union and a
partitioned write, with no shuffle and no Python worker. The domain filter
is a ``contains`` that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import json
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.functions.text import code_points, normalize_text, strip_quotes
from bitext.operators.corpus import MEDICAL, domain_filter, normalize_columns, pair_projection, valid_pair
from bitext.operators.upsert import upsert_corpus
from bitext.plans.common import SQL_PREPARED_PAIRS, log, output_dir, read_partitioned, sql_normalize, write_partitioned
from bitext.sources import store
from bitext.sources.csv_io import PANDAS_NA_MARKERS, read_csv, write_csv
from bitext.sources.tables import CORPUS_ROWS, PAIRS, read_table

PAIR_COLUMNS = ["split", "sn", "item_id", "input", "output"]

DOMAIN_PAIRS = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("sn", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)
TEST_PAIRS = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)


# ---------------------------------------------------------------- frames


def domain_pairs(corpus: DataFrame, label: str = MEDICAL, quote_mode: str = "none") -> DataFrame:
    """Medical rows as ``split, sn, delivered_at, input, output``.

    Repeats and re-deliveries all stay; nothing is cleaned.
    """
    return domain_filter(corpus, label).select(
        "split", "sn", "delivered_at", *pair_projection("en", "ko", quote_mode)
    )


def test_pairs(tests: DataFrame, quote_mode: str = "none") -> DataFrame:
    """The test set as pairs, bound by column name (the source stores kor first)."""
    return tests.select(F.lit("test").alias("split"), "item_id", *pair_projection("eng", "kor", quote_mode))


def as_pairs(domain: DataFrame, test: DataFrame) -> DataFrame:
    """Union the two kinds of pairs into the common ``PAIRS`` layout."""
    a = domain.select("split", "sn", F.lit(None).cast("bigint").alias("item_id"), "input", "output")
    b = test.select("split", F.lit(None).cast("string").alias("sn"), "item_id", "input", "output")
    return a.unionByName(b)


def prepared_pairs(
    corpus: DataFrame,
    tests: DataFrame,
    label: str = MEDICAL,
    quote_mode: str = "none",
    fill: str | None = None,
) -> DataFrame:
    """Medical train/validation pairs plus the whole test set, normalised.

    ``fill='nan'`` writes missing text as the string ``nan`` first, which is
    what files saved through pandas contain.
    """
    pairs = as_pairs(domain_pairs(corpus, label, quote_mode), test_pairs(tests, quote_mode))
    return normalize_columns(pairs, fill=fill)


def current_pairs(corpus: DataFrame, tests: DataFrame, label: str = MEDICAL) -> DataFrame:
    """Like ``prepared_pairs`` but from the latest version of each sn."""
    return prepared_pairs(upsert_corpus(corpus), tests, label)


def cleanse(pairs: DataFrame, min_exclusive: int = 10) -> DataFrame:
    """Drop pairs with a missing side or a side of ``min_exclusive`` code
    points or fewer. No deduplication and no upper bound."""
    return pairs.where(valid_pair(min_exclusive))


def cleansing_counts(pairs: DataFrame, min_exclusive: int = 10) -> DataFrame:
    """Per split: rows in, rows removed for a null side, for shortness, rows out."""
    null_side = F.col("input").isNull() | F.col("output").isNull()
    short = ~null_side & ((code_points("input") <= min_exclusive) | (code_points("output") <= min_exclusive))
    return (
        pairs.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(null_side).alias("null_side"),
            F.count_if(short).alias("too_short"),
        )
        .withColumn("rows_out", F.col("rows_in") - F.col("null_side") - F.col("too_short"))
    )


def quarantine_reasons(corpus: DataFrame, min_exclusive: int = 10, markers=PANDAS_NA_MARKERS) -> DataFrame:
    """Every raw row with normalised sides and the first rule it breaks."""
    en, ko = normalize_text("en"), normalize_text("ko")
    df = corpus.select("sn", "delivered_at", "split", "domain", en.alias("en_norm"), ko.alias("ko_norm"))
    markers = list(markers)
    reason = (
        F.when(F.col("en_norm").isNull() | F.col("ko_norm").isNull(), F.lit("null_side"))
        .when((F.col("en_norm") == "") | (F.col("ko_norm") == ""), F.lit("empty"))
        .when(F.col("en_norm").isin(markers) | F.col("ko_norm").isin(markers), F.lit("missing_marker"))
        .when(
            (code_points("en_norm") <= min_exclusive) | (code_points("ko_norm") <= min_exclusive),
            F.lit("too_short"),
        )
    )
    return df.withColumn("reason", reason)


def quote_variants(corpus: DataFrame, modes=("none", "enclosing", "all")) -> DataFrame:
    """Each row once per quote mode, from a single scan."""
    df = corpus.select("sn", "delivered_at", "en", "ko").withColumn("mode", F.explode(F.array(*[F.lit(m) for m in modes])))

    def pick(c: str):
        out = None
        for m in modes:
            branch = strip_quotes(F.col(c), m)
            out = F.when(F.col("mode") == m, branch) if out is None else out.when(F.col("mode") == m, branch)
        return out

    return df.select("sn", "delivered_at", "mode", pick("en").alias("en"), pick("ko").alias("ko"))


# ---------------------------------------------------------------- jobs


def _corpus(spark, source_dir):
    return read_table(spark, source_dir, "corpus_rows")


def _tests(spark, source_dir):
    return read_table(spark, source_dir, "test_rows")


def prepare_domain_corpus(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write medical train and validation pairs, one folder per split."""
    path = output_dir(spark, "prepare_domain_corpus", source_dir, out_dir)
    write_partitioned(domain_pairs(_corpus(spark, source_dir)), path)
    return read_partitioned(spark, path, DOMAIN_PAIRS, DOMAIN_PAIRS.fieldNames())


def prepare_test_corpus(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the test split as input (English) and output (Korean) pairs."""
    path = output_dir(spark, "prepare_test_corpus", source_dir, out_dir)
    write_partitioned(test_pairs(_tests(spark, source_dir)), path)
    return read_partitioned(spark, path, TEST_PAIRS, TEST_PAIRS.fieldNames())


def _write_pairs(spark, pairs: DataFrame, path: str) -> DataFrame:
    write_partitioned(pairs, path)
    return read_partitioned(spark, path, PAIRS, PAIR_COLUMNS)


def normalize_splits(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    domain_dir: str | None = None,
    test_dir: str | None = None,
    fill: str | None = None,
) -> DataFrame:
    """Normalise train, validation and test pairs and write them together.

    With ``domain_dir`` and ``test_dir`` it reads the staged outputs of the
    two preparation jobs; otherwise it derives them in the same plan.
    """
    if domain_dir and test_dir:
        domain = read_partitioned(spark, domain_dir, DOMAIN_PAIRS, DOMAIN_PAIRS.fieldNames())
        test = read_partitioned(spark, test_dir, TEST_PAIRS, TEST_PAIRS.fieldNames())
    else:
        domain = domain_pairs(_corpus(spark, source_dir))
        test = test_pairs(_tests(spark, source_dir))
    pairs = normalize_columns(as_pairs(domain, test), fill=fill)
    job = "normalize_splits" if fill is None else "normalize_splits_filled"
    return _write_pairs(spark, pairs, output_dir(spark, job, source_dir, out_dir))


def normalize_splits_nan_fill(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised pairs with missing text written as ``nan``, as pandas saves it."""
    return normalize_splits(spark, source_dir, out_dir, fill="nan")


def prepare_corpus(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end preparation in one plan, written partitioned by split."""
    pairs = prepared_pairs(_corpus(spark, source_dir), _tests(spark, source_dir))
    return _write_pairs(spark, pairs, output_dir(spark, "prepare_corpus", source_dir, out_dir))


def prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared pairs as a lazy frame, for jobs that build on them."""
    return prepared_pairs(_corpus(spark, source_dir), _tests(spark, source_dir))


def cleanse_pairs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pairs that survive cleansing and report the count per split.

    The counts come from the written files' footers; they are logged and saved
    beside the output as JSON.
    """
    path = output_dir(spark, "cleanse_pairs", source_dir, out_dir)
    write_partitioned(cleanse(prepared(spark, source_dir)), path)
    written = read_partitioned(spark, path, PAIRS, PAIR_COLUMNS)
    counts = {r["split"]: r["count"] for r in written.groupBy("split").count().collect()}
    log.info("cleanse_pairs surviving rows: %s", counts)
    spark.createDataFrame([(json.dumps(counts),)], "report string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path + "_report")
    )
    return written


def cleansing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing_counts(prepared(spark, source_dir)).select("split", "rows_in", "null_side", "too_short", "rows_out")


QUARANTINE = T.StructType(
    [
        T.StructField("sn", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("split", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("en_norm", T.StringType()),
        T.StructField("ko_norm", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_invalid_pairs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every raw row; valid rows go to ``clean`` and rejected rows,
    with their reason, to ``quarantine``. Both come from one scan: the
    checked rows are written once, partitioned by outcome, and read back."""
    base = output_dir(spark, "quarantine_invalid_pairs", source_dir, out_dir)
    checked = quarantine_reasons(_corpus(spark, source_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(base)
    schema = T.StructType(QUARANTINE.fields + [T.StructField("outcome", T.StringType())])
    out = spark.read.schema(schema).parquet(base)
    counts = {r["reason"]: r["n"] for r in out.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("quarantine_invalid_pairs rows per reason: %s", counts)
    return out.select(*QUARANTINE.fieldNames())


def upsert_corpus_deliveries(
    spark: SparkSession, source_dir: str, snapshot_dir: str | None = None, deliveries: DataFrame | None = None
) -> DataFrame:
    """Merge deliveries into the snapshot table and return the snapshot.

    A delivery writes only its own rows; replaying one gives an identical
    snapshot.
    """
    table = output_dir(spark, "corpus_snapshot", source_dir, snapshot_dir)
    new_rows = deliveries if deliveries is not None else _corpus(spark, source_dir)
    store.append_changes(new_rows, table, CORPUS_ROWS, upsert_corpus)
    return upsert_corpus(store.read_batches(spark, table, CORPUS_ROWS))


def prepare_current_corpus(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs from the latest version of each sn, plus the whole test set."""
    pairs = current_pairs(_corpus(spark, source_dir), _tests(spark, source_dir))
    return _write_pairs(spark, pairs, output_dir(spark, "prepare_current_corpus", source_dir, out_dir))


CSV_PAIRS = T.StructType([T.StructField("input", T.StringType()), T.StructField("output", T.StringType())])


def export_splits_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write prepared pairs as header CSV (``input,output``), one folder per
    split under one folder, and read them back by header name.

    Each split is written in parallel as part files that all carry the
    header; pandas reads each part unchanged. An empty string and a null
    both come back as null, since an empty field means missing.
    """
    path = output_dir(spark, "export_splits_csv", source_dir, out_dir)
    write_csv(prepared(spark, source_dir).select("split", "input", "output"), path, partition_by=["split"])
    back = None
    for name in store.list_children(spark, path):
        if not name.startswith("split="):
            continue
        split = unquote(name.removeprefix("split="))
        value = F.lit(None if split == "__HIVE_DEFAULT_PARTITION__" else split).cast("string")
        part = read_csv(spark, [os.path.join(path, name)], CSV_PAIRS).select(value.alias("split"), "input", "output")
        back = part if back is None else back.unionByName(part)
    return back if back is not None else spark.createDataFrame([], "split string, input string, output string")


def strip_quotes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_variants(_corpus(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

DOMAIN_PAIRS_SQL = """
SELECT split, sn, delivered_at, en AS input, ko AS output
FROM corpus_rows WHERE contains(domain, '의학')"""

TEST_PAIRS_SQL = "SELECT 'test' AS split, item_id, eng AS input, kor AS output FROM test_rows"

PREPARED_PAIRS_SQL = SQL_PREPARED_PAIRS

PREPARED_PAIRS_NAN_FILLED_SQL = f"""
SELECT split, sn, item_id,
  {sql_normalize("coalesce(input, 'nan')")} AS input, {sql_normalize("coalesce(output, 'nan')")} AS output
FROM (
  SELECT split, sn, CAST(NULL AS BIGINT) AS item_id, en AS input, ko AS output
  FROM corpus_rows WHERE contains(domain, '의학')
  UNION ALL
  SELECT 'test', CAST(NULL AS VARCHAR), item_id, eng, kor FROM test_rows
)"""

CLEANSED_PAIRS_SQL = f"""
SELECT * FROM ({SQL_PREPARED_PAIRS})
WHERE input IS NOT NULL AND output IS NOT NULL AND length(input) > 10 AND length(output) > 10"""

CLEANSING_COUNTS_SQL = f"""
SELECT split, count(*) AS rows_in,
  count(*) FILTER (WHERE input IS NULL OR output IS NULL) AS null_side,
  count(*) FILTER (WHERE input IS NOT NULL AND output IS NOT NULL
                   AND (length(input) <= 10 OR length(output) <= 10)) AS too_short,
  count(*) FILTER (WHERE input IS NOT NULL AND output IS NOT NULL
                   AND length(input) > 10 AND length(output) > 10) AS rows_out
FROM ({SQL_PREPARED_PAIRS}) GROUP BY split"""

_MARKERS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in PANDAS_NA_MARKERS)

QUARANTINE_REASONS_SQL = f"""
SELECT sn, delivered_at, split, domain, en_norm, ko_norm,
  CASE WHEN en_norm IS NULL OR ko_norm IS NULL THEN 'null_side'
       WHEN en_norm = '' OR ko_norm = '' THEN 'empty'
       WHEN en_norm IN ({_MARKERS_SQL}) OR ko_norm IN ({_MARKERS_SQL}) THEN 'missing_marker'
       WHEN length(en_norm) <= 10 OR length(ko_norm) <= 10 THEN 'too_short' END AS reason
FROM (SELECT *, {sql_normalize('en')} AS en_norm, {sql_normalize('ko')} AS ko_norm FROM corpus_rows)"""

LATEST_DELIVERIES_SQL = """
SELECT sn, split, domain, doc_id, en, ko, delivered_at, file_name FROM corpus_rows
QUALIFY row_number() OVER (PARTITION BY sn ORDER BY delivered_at DESC) = 1"""

CURRENT_PAIRS_SQL = f"""
SELECT split, sn, item_id, {sql_normalize('input')} AS input, {sql_normalize('output')} AS output
FROM (
  SELECT split, sn, CAST(NULL AS BIGINT) AS item_id, en AS input, ko AS output
  FROM ({LATEST_DELIVERIES_SQL}) WHERE contains(domain, '의학')
  UNION ALL
  SELECT 'test', CAST(NULL AS VARCHAR), item_id, eng, kor FROM test_rows
)"""

EXPORTED_PAIRS_SQL = f"""
SELECT split, nullif(input, '') AS input, nullif(output, '') AS output FROM ({SQL_PREPARED_PAIRS})"""

QUOTE_VARIANTS_SQL = """
SELECT sn, delivered_at, 'none' AS mode, en, ko FROM corpus_rows
UNION ALL
SELECT sn, delivered_at, 'enclosing', regexp_replace(en, '^"+|"+$', '', 'g'), regexp_replace(ko, '^"+|"+$', '', 'g') FROM corpus_rows
UNION ALL
SELECT sn, delivered_at, 'all', replace(en, '"', ''), replace(ko, '"', '') FROM corpus_rows"""
