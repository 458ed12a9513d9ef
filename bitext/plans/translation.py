"""Translation jobs: chat prompts for clinical notes, batch translation
with restart, translating the test set into the outputs table, and the
translate-then-score chain.

Work is committed in batches. They start with about ``COMMIT_ROWS`` replies and
grow while the model answers them in less than ``COMMIT_SECONDS``, so a fast model
is not held up by commits. Distinct keys are assigned to a batch by hash; each
batch's replies are written as their own Parquet folder and count once Spark's
committer has marked it done.
A restarted run reads the committed batches, translates only keys that
have none, and ignores folders a stopped run left half written. The final
table joins every input row (repeats included) to its key's reply, so
repeated rows share one model call.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.functions.prompts import DEFAULT_INSTRUCTIONS, DEFAULT_TEMPLATE, ChatTemplate, chat_messages, chat_render
from bitext.functions.text import WS_CLASS, code_points, is_blank, normalize_text
from bitext.operators.inference import DEFAULT_CONFIG, GenerationConfig, generate, row_seed, trim_ws
from bitext.operators.joins import attach
from bitext.operators.tokenize import ByteTokenizer, completion_ids, decode
from bitext.operators.upsert import upsert_hypotheses
from bitext.plans.audits import audit_faults
from bitext.plans.common import log, output_dir, sql_blank
from bitext.plans.evaluation import evaluation, joined_outputs
from bitext.sources import store
from bitext.sources.tables import HYPOTHESES, NOTES, read_table
from bitext.sources.workspace import fresh_dir

REPLIES = T.StructType([T.StructField("note_id", T.LongType()), T.StructField("translated", T.StringType())])
NOTE_OUTPUT = T.StructType(NOTES.fields + [T.StructField("translated", T.StringType())])
SENTENCE_REPLIES = T.StructType([T.StructField("sentence", T.StringType()), T.StructField("translated", T.StringType())])
#: Replies in the first batch: a few minutes' work for a hundred model replicas.
COMMIT_ROWS = 2000
#: Work that a stopped run can lose, about.
COMMIT_SECONDS = 120
#: Folders and files over which the rows still to translate are dealt.
STAGED_FILES = 256


# ---------------------------------------------------------------- frames


def note_prompts(notes: DataFrame, instructions: str = DEFAULT_INSTRUCTIONS, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Messages and rendered prompt per note; the text is used raw."""
    msgs = chat_messages("text", instructions)
    return notes.withColumn("messages", msgs).withColumn("prompt", chat_render("messages", template))


def workload(notes: DataFrame) -> DataFrame:
    """Per category: rows, notes, blank notes, distinct texts, characters.

    Rows are first reduced to one per (category, note_id), so a note
    repeated many times counts its characters once.
    """
    per_note = notes.groupBy("category", "note_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("text").alias("text")
    )
    blank = is_blank("text")
    return per_note.groupBy("category").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("notes"),
        F.count_if(blank).alias("blank"),
        F.countDistinct(F.when(~blank, F.col("text"))).alias("distinct_texts"),
        F.coalesce(F.sum(F.when(~blank, code_points("text"))), F.lit(0)).cast("bigint").alias("total_chars"),
        F.max(F.when(~blank, code_points("text"))).cast("bigint").alias("max_chars"),
    )


def completions(df: DataFrame, ids: str = "ids", prompt_len: str = "prompt_len", tokenizer=ByteTokenizer(),
                terminators=(256, 257), special_from: int = 256) -> DataFrame:
    """Reply text of generated id sequences: drop the prompt ids, stop at
    the first terminator, skip special ids, decode and trim."""
    kept = completion_ids(ids, prompt_len, terminators, special_from)
    return df.withColumn("reply", trim_ws(decode(kept, tokenizer)))


# ---------------------------------------------------------------- batched translation


def _batch_count(rows: DataFrame, commit_rows: int) -> int:
    return max(1, math.ceil(rows.count() / commit_rows))


def next_size(size: int, seconds: float) -> int:
    """The size of the next batch after one of ``size`` took ``seconds``: at most
    four times as large, and such that it takes about ``COMMIT_SECONDS``."""
    return max(1, min(4 * size, int(size * COMMIT_SECONDS / max(seconds, 1e-3))))


def translate_notes_into(
    notes: DataFrame,
    replies_table: str,
    factory,
    seed: int = 0,
    batches: int | None = None,
    batch_size: int = 16,
    partitions: int | None = None,
    config: GenerationConfig = DEFAULT_CONFIG,
    instructions: str = DEFAULT_INSTRUCTIONS,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    stop_after: int | None = None,
    key: str = "note_id",
    seed_key: Column | str | None = None,
    commit_rows: int | None = None,
) -> int:
    """Translate the ``text`` of every ``key`` without a committed reply, one
    batch at a time.

    Returns the number of batches committed by this call. ``commit_rows`` or their
    number, ``batches``, fixes their size; otherwise it follows the model's speed.
    ``stop_after`` ends the run after that many batches, as an operator would stop
    a job.
    """
    spark = notes.sparkSession
    replies_schema = T.StructType([notes.schema[key], REPLIES["translated"]])
    done = store.read_batches(spark, replies_table, replies_schema).select(key)
    todo = notes.where(F.col("text").isNotNull()).dropDuplicates([key]).join(done, key, "left_anti")
    grows = batches is None and commit_rows is None
    batches = batches or _batch_count(todo, commit_rows or COMMIT_ROWS)
    batch = F.pmod(F.xxhash64(key), F.lit(batches)).cast("int")
    todo = note_prompts(todo, instructions, template).select(
        key, "prompt", row_seed(seed, seed_key if seed_key is not None else key).alias("seed"), batch.alias("batch")
    )
    # The notes still to translate are written once, in folders of successive
    # batches, so each batch job reads only its own folders.
    run = uuid.uuid4().hex[:12]
    staged = f"{replies_table}_todo/run={run}"
    per_folder = math.ceil(batches / STAGED_FILES)
    files = F.pmod(F.hash(key), F.lit(max(1, STAGED_FILES * per_folder // batches)))
    todo = todo.withColumn("folder", F.floor(F.col("batch") / per_folder).cast("int"))
    todo.repartition("folder", files).write.partitionBy("folder").parquet(staged)
    todo = spark.read.schema(todo.schema).parquet(staged)
    committed = first = 0
    size = 1
    while first < batches and (stop_after is None or committed < stop_after):
        began, last = time.monotonic(), min(first + size, batches) - 1
        folders = F.col("folder").between(first // per_folder, last // per_folder)
        part = todo.where(folders & F.col("batch").between(first, last)).drop("folder")
        replies = generate(part, key, "prompt", "seed", factory, config, batch_size, partitions)
        out = replies.select(key, trim_ws("reply").alias("translated"))
        out.write.mode("errorifexists").parquet(store.batch_path(replies_table, f"{first:05d}-{run}"))
        committed, first = committed + 1, last + 1
        if grows:
            size = next_size(size, time.monotonic() - began)
    store.remove_own(spark, staged)
    log.info("translation committed %d batches into %s", committed, replies_table)
    return committed


def attach_replies(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Every note row with its key's reply (null text stays untranslated)."""
    one = replies.groupBy("note_id").agg(F.max("translated").alias("translated"))
    out = notes.join(one, "note_id", "left")
    return out.select(*NOTES.fieldNames(), F.when(F.col("text").isNull(), F.lit(None)).otherwise(F.col("translated")).alias("translated"))


def translate_notes(
    spark: SparkSession,
    source_dir: str,
    factory,
    out_dir: str | None = None,
    **kwargs,
) -> DataFrame:
    """Translate all notes (resuming any earlier run into ``out_dir``) and
    write the final table: every note row with ``translated``. Settings are
    those of ``translate_notes_into``."""
    base = out_dir or output_dir(spark, "note_translation", source_dir)
    notes = read_table(spark, source_dir, "notes")
    translate_notes_into(notes, f"{base}/replies", factory, **kwargs)
    final = attach_replies(notes, store.read_batches(spark, f"{base}/replies", REPLIES))
    final.write.mode("overwrite").parquet(f"{base}/final")
    return spark.read.schema(NOTE_OUTPUT).parquet(f"{base}/final")


def resume_note_translation(spark: SparkSession, source_dir: str, factory, out_dir: str, **kwargs) -> DataFrame:
    """Restart a stopped translation into ``out_dir``; committed replies are
    kept and never regenerated."""
    return translate_notes(spark, source_dir, factory, out_dir=out_dir, **kwargs)


# ---------------------------------------------------------------- sentence by sentence

# White space between sentences: a whole run at either end of the text, after a
# full stop, exclamation or question mark, or with a line break in it.
SENTENCE_BREAK = rf"\A{WS_CLASS}+|{WS_CLASS}+\z|(?<=[.!?]){WS_CLASS}+|(?<!{WS_CLASS}){WS_CLASS}*[\n\r]{WS_CLASS}*"


def _parts(text: Column) -> Column:
    return F.filter(F.split(text, SENTENCE_BREAK, -1), lambda s: s != "")


def sentences(text: Column | str) -> Column:
    """The sentences of a text in order, each with the ``gap`` before it, which
    is empty for the first."""
    text = F.col(text) if isinstance(text, str) else text
    gaps = F.regexp_extract_all(text, F.lit(SENTENCE_BREAK), 0)
    first = F.when(text.rlike(f"\\A{WS_CLASS}"), 2).otherwise(1)

    def paired(found: Column) -> Column:
        inner = F.concat(F.array(F.lit("")), F.slice(found["gaps"], found["first"], F.size(found["gaps"])))
        some = F.slice(inner, 1, F.size(found["parts"]))
        return F.zip_with(some, found["parts"], lambda gap, s: F.struct(gap.alias("gap"), s.alias("sentence")))

    # Through a lambda's variable, so that each text is searched once and not for every sentence.
    return F.transform(F.array(F.struct(_parts(text).alias("parts"), gaps.alias("gaps"), first.alias("first"))), paired)[0]


def sentence_translations(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Every note row with the ``replies`` to its sentences in place of them, and
    the number of sentences."""
    found = notes.dropDuplicates(["note_id"]).select("note_id", F.posexplode(sentences("text"))).select("note_id", "pos", "col.*")
    done = attach(found, replies, "sentence", F.struct("note_id", "pos"))
    parts = F.sort_array(F.collect_list(F.struct("pos", F.concat("gap", F.coalesce("translated", F.lit(""))).alias("part"))))
    whole = done.groupBy("note_id").agg(F.array_join(parts["part"], "").alias("translated"), F.count("*").cast("int").alias("sentences"))
    empty = F.when(F.col("text").isNotNull(), F.lit(""))
    return notes.join(whole, "note_id", "left").select(
        *NOTES.fieldNames(), F.coalesce("translated", empty).alias("translated"), F.coalesce("sentences", F.lit(0)).alias("sentences")
    )


def translate_notes_by_sentence(spark: SparkSession, source_dir: str, factory, out_dir: str | None = None, **kwargs) -> DataFrame:
    """Translate notes for a model that expects single sentences.

    Each distinct sentence is translated once, however many notes have it, and
    each note is put together again with its own line breaks. Replies are
    committed in batches; a run into the same ``out_dir`` goes on with what an
    earlier one left."""
    base = out_dir or output_dir(spark, "sentence_translation", source_dir)
    notes = read_table(spark, source_dir, "notes")
    found = notes.select(F.explode(_parts(F.col("text"))).alias("sentence")).distinct()
    path = fresh_dir(spark, "sentences")
    found.write.parquet(path)
    distinct = spark.read.schema(found.schema).parquet(path)
    translate_notes_into(distinct.withColumn("text", F.col("sentence")), f"{base}/replies", factory, key="sentence", **kwargs)
    replies = store.read_batches(spark, f"{base}/replies", SENTENCE_REPLIES).groupBy("sentence").agg(F.max("translated").alias("translated"))
    done = sentence_translations(notes, replies)
    done.write.mode("overwrite").parquet(f"{base}/final")
    return spark.read.schema(done.schema).parquet(f"{base}/final")


# ---------------------------------------------------------------- test set


def translate_test_rows(
    tests: DataFrame,
    hypotheses: DataFrame,
    system: str,
    factory,
    replies_table: str,
    **kwargs,
) -> DataFrame:
    """One new output row per test item in the outputs layout.

    The source is the normalised English; a null source gets null without a
    model call. Replies are committed in batches to ``replies_table``, as those
    of notes are, and committed ones are not asked for again. ``hyp_id`` continues after the largest id in ``hypotheses``
    and ``attempt`` after the item's highest attempt for this system.
    """
    src = tests.select(F.col("item_id").alias("note_id"), normalize_text("eng").alias("text"))
    seed_key = F.concat_ws("|", F.lit(system), F.col("note_id").cast("string"))
    translate_notes_into(src, replies_table, factory, seed_key=seed_key, **kwargs)
    replies = store.read_batches(tests.sparkSession, replies_table, REPLIES).withColumnRenamed("note_id", "item_id")
    bounds = hypotheses.agg(F.max("hyp_id").alias("_max_hyp"))
    first_item = tests.agg(F.min("item_id").alias("_min_item"))
    prior = hypotheses.where(F.col("system") == system).groupBy("item_id").agg(F.max("attempt").alias("_prev"))
    rows = (
        tests.select("item_id")
        .join(replies, "item_id", "left")
        .join(prior, "item_id", "left")
        .crossJoin(bounds)
        .crossJoin(first_item)
    )
    return rows.select(
        (F.coalesce(F.col("_max_hyp"), F.lit(0)) + F.col("item_id") - F.col("_min_item") + 1).cast("bigint").alias("hyp_id"),
        "item_id",
        F.lit(system).alias("system"),
        (F.coalesce(F.col("_prev"), F.lit(0)) + 1).cast("int").alias("attempt"),
        "translated",
        F.current_timestamp().alias("generated_at"),
    )


def outputs_table(spark: SparkSession, source_dir: str, outputs_dir: str) -> DataFrame:
    """The given outputs plus every batch this library appended."""
    base = read_table(spark, source_dir, "hypotheses")
    return base.unionByName(store.read_batches(spark, outputs_dir, HYPOTHESES))


def translate_test_set(
    spark: SparkSession, source_dir: str, system: str, factory, outputs_dir: str | None = None, **kwargs
) -> DataFrame:
    """Translate every test item and append the rows to the outputs table.

    Earlier attempts are never overwritten: each run adds a batch folder. A run
    that was stopped goes on where it was when called again with the same
    ``outputs_dir``. Returns the rows this run appended.
    """
    outputs_dir = outputs_dir or fresh_dir(spark, "outputs")
    tests = read_table(spark, source_dir, "test_rows")
    label = hashlib.sha1(system.encode("utf-8")).hexdigest()[:12]
    run = next(n for n in (f"{label}-{i:05d}" for i in itertools.count()) if not store.has_batch(spark, outputs_dir, n))
    outputs = outputs_table(spark, source_dir, outputs_dir)
    new = translate_test_rows(tests, outputs, system, factory, f"{outputs_dir}_replies/{run}", **kwargs)
    path = store.batch_path(outputs_dir, run)
    new.write.mode("errorifexists").parquet(path)
    return spark.read.schema(HYPOTHESES).parquet(path)


def translate_and_score(
    spark: SparkSession, source_dir: str, system: str, factory, outputs_dir: str | None = None, **kwargs
) -> DataFrame:
    """Translate the test set under ``system``, save the outputs, then score
    the saved outputs with corpus BLEU and METEOR."""
    outputs_dir = outputs_dir or fresh_dir(spark, "outputs")
    translate_test_set(spark, source_dir, system, factory, outputs_dir, **kwargs)
    outputs = outputs_table(spark, source_dir, outputs_dir).where(F.col("system") == system)
    tests = read_table(spark, source_dir, "test_rows")
    stems = read_table(spark, source_dir, "stem_lexicon")
    syns = read_table(spark, source_dir, "synonym_lexicon")
    return evaluation(joined_outputs(upsert_hypotheses(outputs), tests), stems, syns)


def failed_outputs(outputs: DataFrame, tests: DataFrame) -> DataFrame:
    """Current outputs of items with a source that fail an audit, with ``reasons``."""
    sources = tests.where(F.col("eng").isNotNull()).select("item_id", "eng")
    return upsert_hypotheses(outputs).join(sources, "item_id").withColumn("reasons", audit_faults("eng", "translated")).where(F.size("reasons") > 0)


def retranslate_failed_outputs(
    spark: SparkSession, source_dir: str, models: Mapping[str, object], outputs_dir: str | None = None, **kwargs
) -> DataFrame:
    """Ask again for every current output that is empty, adds text or changes
    numbers, and append the new attempts to the outputs table.

    ``models`` has a model factory for each system; systems without one are left
    alone. Outputs that pass are not asked for again. A stopped run goes on where
    it was when called again with the same ``outputs_dir``. Returns the appended
    rows with the ``reasons`` of the old ones, and whether the new ones pass."""
    outputs_dir = outputs_dir or fresh_dir(spark, "outputs")
    run = next(n for n in (f"retry-{i:05d}" for i in itertools.count()) if not store.has_batch(spark, outputs_dir, n))
    outputs, tests = outputs_table(spark, source_dir, outputs_dir), read_table(spark, source_dir, "test_rows")
    staging = f"{outputs_dir}_replies/{run}"
    failed = failed_outputs(outputs, tests).where(F.col("system").isin(list(models)))
    replies = None
    for system, factory in models.items():
        asked = failed.where(F.col("system") == system).select("item_id", normalize_text("eng").alias("text"))
        table = f"{staging}/{hashlib.sha1(system.encode('utf-8')).hexdigest()[:12]}"
        seed_key = F.concat_ws("|", F.lit(system), F.col("item_id").cast("string"), F.lit(run))
        translate_notes_into(asked, table, factory, key="item_id", seed_key=seed_key, **kwargs)
        found = store.read_batches(spark, table, T.StructType([HYPOTHESES["item_id"], REPLIES["translated"]]))
        found = found.select("item_id", F.lit(system).alias("system"), F.col("translated").alias("reply"))
        replies = found if replies is None else replies.unionByName(found)
    # Ids go on after the largest one in use, one for each item and system.
    order = F.array_position(F.array(*map(F.lit, models)), F.col("system"))
    number = (F.col("item_id") - F.col("first_item")) * len(models) + order
    bounds = outputs.agg(F.coalesce(F.max("hyp_id"), F.lit(0)).alias("last_id")).crossJoin(tests.agg(F.min("item_id").alias("first_item")))
    new = failed.join(replies, ["item_id", "system"], "left").crossJoin(bounds).select(
        (F.col("last_id") + number).cast("bigint").alias("hyp_id"),
        "item_id",
        "system",
        (F.col("attempt") + 1).cast("int").alias("attempt"),
        F.col("reply").alias("translated"),
        F.current_timestamp().alias("generated_at"),
        "reasons",
        (F.size(audit_faults("eng", "reply")) == 0).alias("resolved"),
    )
    path = store.batch_path(outputs_dir, run)
    new.write.mode("errorifexists").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


# ---------------------------------------------------------------- any table


def translate_table(
    table: DataFrame,
    factory,
    out_dir: str,
    text: str = "text",
    seed: int = 0,
    batch_size: int = 16,
    partitions: int | None = None,
    config: GenerationConfig = DEFAULT_CONFIG,
    commit_rows: int = COMMIT_ROWS,
    stop_after: int | None = None,
) -> DataFrame:
    """Translate a text column of any table, write the table with the new
    column ``translated`` and return it. All other columns stay as they are;
    null text stays untranslated, and no key is needed.

    The rows are written to ``out_dir`` first and then translated in batches of
    about ``commit_rows``. A run that was stopped goes on with the rows it wrote when
    called again with the same ``out_dir``, so use a new folder for other rows."""
    if text not in table.columns:
        raise ValueError(f"the table has no column {text!r}")
    others = [F.col(f"`{c}`") for c in table.columns if c != "translated"]
    prompt = chat_render(chat_messages(F.col(f"`{text}`")))
    spark, staged, finished = table.sparkSession, f"{out_dir}/rows", f"{out_dir}/translated"
    rows = table.select(F.struct(*others).alias("row"), prompt.alias("prompt"), row_seed(seed, F.col(f"`{text}`")).alias("seed"))
    rows = rows.withColumn("batch", F.lit(0))
    if store.current_version(spark, staged) is None:
        batch = F.pmod(F.monotonically_increasing_id(), F.lit(_batch_count(table, commit_rows))).cast("int")
        store.write_next(rows.withColumn("batch", batch), staged, ["batch"])
    rows = store.read_current(spark, staged, rows.schema)
    done = T.StructType([*rows.schema["row"].dataType.fields, REPLIES["translated"]])
    open_ = [b for b in range((rows.agg(F.max("batch")).first()[0] or 0) + 1) if not store.has_batch(spark, finished, f"{b:06d}")]
    for b in open_[:stop_after]:
        replies = generate(rows.where(F.col("batch") == b), None, "prompt", "seed", factory, config, batch_size, partitions)
        replies.select("row.*", trim_ws("reply").alias("translated")).write.parquet(store.batch_path(finished, f"{b:06d}"))
    return store.read_batches(spark, finished, done)


# ---------------------------------------------------------------- jobs without a model


def note_chat_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    return note_prompts(read_table(spark, source_dir, "notes")).select("note_id", "category", "messages", "prompt")


def inference_workload_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload(read_table(spark, source_dir, "notes"))


# ---------------------------------------------------------------- reference SQL

WORKLOAD_SQL = f"""
WITH n AS (SELECT category, note_id, count(*) AS r, any_value(text) AS text FROM notes GROUP BY category, note_id)
SELECT category, sum(r)::BIGINT AS rows, count(*) AS notes,
  count(*) FILTER (WHERE {sql_blank('text')}) AS blank,
  count(DISTINCT text) FILTER (WHERE NOT {sql_blank('text')}) AS distinct_texts,
  coalesce(sum(length(text)) FILTER (WHERE NOT {sql_blank('text')}), 0)::BIGINT AS total_chars,
  max(length(text)) FILTER (WHERE NOT {sql_blank('text')})::BIGINT AS max_chars
FROM n GROUP BY category"""
