"""Fine-tuning inputs: tagged prompts, token ids, fixed-length examples, and
reports that help choose the length limit.

The plan is narrow (scan, project, encode, pad, write): no shuffle. Encoding is
one Arrow-batched Python stage; all else is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.functions.prompts import DEFAULT_TAGS, PromptTags, training_prompt
from bitext.operators.tokenize import ByteTokenizer, encode, pad_truncate, token_count
from bitext.plans.common import SQL_PREPARED_PAIRS, output_dir, read_partitioned, write_partitioned
from bitext.plans.prepare import current_pairs, prepared
from bitext.sources import store
from bitext.sources.tables import read_table

MAX_LENGTH = 128

EXAMPLES = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("sn", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("input_ids", T.ArrayType(T.LongType())),
        T.StructField("attention_mask", T.ArrayType(T.LongType())),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)


# ---------------------------------------------------------------- frames


def with_prompts(pairs: DataFrame, tags: PromptTags = DEFAULT_TAGS) -> DataFrame:
    return pairs.withColumn("prompt", training_prompt("input", "output", tags))


def token_ids(pairs: DataFrame, tokenizer=ByteTokenizer()) -> DataFrame:
    """``input_ids``/``output_ids`` and their sizes for every pair."""
    return pairs.select(
        "split",
        "sn",
        "item_id",
        encode("input", tokenizer).alias("input_ids"),
        encode("output", tokenizer).alias("output_ids"),
    ).withColumns(
        {"n_input": F.size("input_ids").cast("bigint"), "n_output": F.size("output_ids").cast("bigint")}
    ).withColumns(
        {
            "n_input": F.when(F.col("input_ids").isNull(), None).otherwise(F.col("n_input")),
            "n_output": F.when(F.col("output_ids").isNull(), None).otherwise(F.col("n_output")),
        }
    )


def padded(ids: DataFrame, column: str, max_length: int, pad_id: int) -> DataFrame:
    p = pad_truncate(column, max_length, pad_id)
    return ids.withColumn("_p", p).select(
        "*", F.col("_p.ids").alias("ids"), F.col("_p.mask").alias("mask"),
        F.col("_p.n_tokens").alias("n_tokens"), F.col("_p.truncated").alias("truncated"),
    ).drop("_p")


def encode_prompts(rows: DataFrame, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH) -> DataFrame:
    """Encode ``split, sn, prompt`` rows into fixed-length examples.

    The pad id falls back to the end-of-sequence id when the tokenizer has
    no pad token.
    """
    ids = rows.select("split", "sn", "prompt", encode("prompt", tokenizer).alias("_ids"))
    p = pad_truncate("_ids", max_length, tokenizer.padding_id)
    return ids.select(
        "split",
        "sn",
        "prompt",
        p["ids"].alias("input_ids"),
        p["mask"].alias("attention_mask"),
        p["n_tokens"].alias("n_tokens"),
        p["truncated"].alias("truncated"),
    )


def prompt_rows(pairs: DataFrame, tags: PromptTags = DEFAULT_TAGS) -> DataFrame:
    """Train and validation rows with a non-null prompt; repeats kept."""
    rows = with_prompts(pairs.where(F.col("split").isin("train", "validation")), tags)
    return rows.where(F.col("prompt").isNotNull())


def training_examples(
    pairs: DataFrame,
    tokenizer=ByteTokenizer(),
    max_length: int = MAX_LENGTH,
    tags: PromptTags = DEFAULT_TAGS,
) -> DataFrame:
    """Train and validation pairs as fixed-length examples."""
    return encode_prompts(prompt_rows(pairs, tags).select("split", "sn", "prompt"), tokenizer, max_length)


def truncation(pairs: DataFrame, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH, tags: PromptTags = DEFAULT_TAGS) -> DataFrame:
    """Per split: how often the limit cuts the prompt, cuts into the target,
    or leaves none of it."""
    rows = prompt_rows(pairs, tags)
    head = f"{tags.begin}\n{tags.direction}\n{tags.source_open} "
    upto_target = F.concat(F.lit(head), F.col("input"), F.lit(f" {tags.source_close}\n{tags.target_open} "))
    upto_target_end = F.concat(upto_target, F.col("output"), F.lit(f" {tags.target_close}"))
    measured = rows.select(
        "split",
        token_count("prompt", tokenizer).alias("n"),
        token_count(upto_target_end, tokenizer).alias("n_end"),
        token_count(upto_target, tokenizer).alias("n_start"),
    )
    return measured.groupBy("split").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col("n") > max_length).alias("truncated"),
        F.count_if(F.col("n_end") > max_length).alias("target_cut"),
        F.count_if(F.col("n_start") >= max_length).alias("target_lost"),
        F.avg("n").cast("double").alias("mean_tokens"),
        F.max("n").cast("bigint").alias("max_tokens"),
    )


def length_quantiles(examples: DataFrame, quantiles=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of token counts per split (values that occur;
    rank error at most N / accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_split = examples.groupBy("split").agg(F.percentile_approx("n_tokens", qs, accuracy).alias("_v"))
    return per_split.select(
        "split", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("n_tokens")))
    ).select("split", F.col("q").cast("double"), F.col("n_tokens").cast("bigint"))


def refresh(stored: DataFrame, pairs: DataFrame, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH, tags: PromptTags = DEFAULT_TAGS) -> DataFrame:
    """New training table from the stored one and the current pairs.

    One stored row per sn is kept if its split, prompt and length are what is
    asked for; only new or changed sn are encoded; sn that no longer qualify
    vanish. Use a new table for another tokenizer.
    """
    wanted = prompt_rows(pairs, tags).select("split", "sn", "prompt")
    asked = wanted.select("sn", "split", F.xxhash64("prompt").alias("_prompt"))
    usable = stored.where(F.size("input_ids") == max_length).withColumn("_prompt", F.xxhash64("prompt"))
    kept = usable.join(asked, ["sn", "split", "_prompt"], "left_semi").drop("_prompt").dropDuplicates(["sn"])
    changed = wanted.join(kept.select("sn"), "sn", "left_anti")
    encoded = encode_prompts(changed, tokenizer, max_length)
    return kept.unionByName(encoded)


# ---------------------------------------------------------------- jobs


def training_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_prompts(prepared(spark, source_dir)).select("split", "sn", "item_id", "input", "output", "prompt")


def tokenize_pairs(spark: SparkSession, source_dir: str, tokenizer=ByteTokenizer()) -> DataFrame:
    return token_ids(prepared(spark, source_dir), tokenizer)


def pad_truncate_job(spark: SparkSession, source_dir: str, max_length: int = MAX_LENGTH, pad_id: int = 256) -> DataFrame:
    ids = token_ids(prepared(spark, source_dir)).select("split", "sn", "item_id", "input_ids")
    return padded(ids, "input_ids", max_length, pad_id).select("split", "sn", "item_id", "ids", "mask", "n_tokens", "truncated")


def build_training_set(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH
) -> DataFrame:
    """Write training examples per split and return them."""
    path = output_dir(spark, "training_set", source_dir, out_dir)
    write_partitioned(training_examples(prepared(spark, source_dir), tokenizer, max_length), path)
    return read_partitioned(spark, path, EXAMPLES, EXAMPLES.fieldNames())


def build_training_set_from_pairs(
    pairs: DataFrame, out_dir: str, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH, tags: PromptTags = DEFAULT_TAGS
) -> DataFrame:
    """Write training examples per split from any table of prepared pairs.

    The text is taken as it stands. Rows with a null side are dropped, every
    other row gives one example, and all columns but the two sides are kept.
    """
    missing = {"split", "input", "output"} - set(pairs.columns)
    if missing:
        raise ValueError(f"the pairs lack column(s) {sorted(missing)}")
    others = [c for c in pairs.columns if c not in ("input", "output")]
    rows = pairs.where("input is not null and output is not null").select(*others, training_prompt("input", "output", tags).alias("prompt"))
    examples = rows.withColumn("_p", pad_truncate(encode("prompt", tokenizer), max_length, tokenizer.padding_id)).select(
        *others,
        "prompt",
        F.col("_p.ids").alias("input_ids"),
        F.col("_p.mask").alias("attention_mask"),
        F.col("_p.n_tokens").alias("n_tokens"),
        F.col("_p.truncated").alias("truncated"),
    )
    write_partitioned(examples, out_dir)
    return read_partitioned(pairs.sparkSession, out_dir, examples.schema, examples.columns)


def truncation_report(spark: SparkSession, source_dir: str, tokenizer=ByteTokenizer()) -> DataFrame:
    return truncation(prepared(spark, source_dir), tokenizer)


def token_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = prompt_rows(prepared(spark, source_dir))
    return length_quantiles(rows.select("split", token_count("prompt").alias("n_tokens")))


def refresh_training_set(
    spark: SparkSession, source_dir: str, table_dir: str | None = None, tokenizer=ByteTokenizer(), max_length: int = MAX_LENGTH
) -> DataFrame:
    """Merge the training table with the current corpus by sn and write the
    next version. Only new or changed sn are re-encoded."""
    table = output_dir(spark, "training_table", source_dir, table_dir)
    stored = store.read_current(spark, table, EXAMPLES)
    pairs = current_pairs(read_table(spark, source_dir, "corpus_rows"), read_table(spark, source_dir, "test_rows"))
    store.write_next(refresh(stored, pairs, tokenizer, max_length), table)
    return store.read_current(spark, table, EXAMPLES)


# ---------------------------------------------------------------- reference SQL

_NL = "chr(10)"

TRAINING_PROMPTS_SQL = f"""
SELECT split, sn, item_id, input, output,
  '<med_translation>' || {_NL} || '<en_to_ko>' || {_NL} || '<source_text> ' || input || ' </source_text>' || {_NL}
  || '<target_text> ' || output || ' </target_text>' || {_NL} || '<end_translation>' AS prompt
FROM ({SQL_PREPARED_PAIRS})"""

TRUNCATION_SQL = f"""
WITH p AS (
  SELECT split, strlen(prompt) AS n,
    strlen('<med_translation>' || {_NL} || '<en_to_ko>' || {_NL} || '<source_text> ' || input || ' </source_text>'
           || {_NL} || '<target_text> ' || output || ' </target_text>') AS n_end,
    strlen('<med_translation>' || {_NL} || '<en_to_ko>' || {_NL} || '<source_text> ' || input || ' </source_text>'
           || {_NL} || '<target_text> ') AS n_start
  FROM ({TRAINING_PROMPTS_SQL}) WHERE split IN ('train', 'validation') AND prompt IS NOT NULL)
SELECT split, count(*) AS examples, count(*) FILTER (WHERE n > 128) AS truncated,
  count(*) FILTER (WHERE n_end > 128) AS target_cut, count(*) FILTER (WHERE n_start >= 128) AS target_lost,
  avg(n) AS mean_tokens, max(n)::BIGINT AS max_tokens
FROM p GROUP BY split"""
