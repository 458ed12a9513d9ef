"""Structured Streaming versions of the incremental jobs.

Each stream reads a table with its declared schema, in file order, and
appends every micro-batch to a table of changes inside ``foreachBatch``.
Each appended batch is named for its checkpoint and its number there, so a
restarted query adds a replayed batch once, while a query with a new
checkpoint adds its own batches to the same table. Readers settle which row of
a key is current, so the final tables do not depend on batch boundaries.
Checkpoints live under the shared folder unless the caller names one.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.functions.register import register_label
from bitext.operators.inference import DEFAULT_CONFIG, GenerationConfig, generate, row_seed, trim_ws
from bitext.operators.upsert import upsert_corpus, upsert_hypotheses
from bitext.plans.audits import content_lines, has_marker
from bitext.plans.evaluation import evaluation, joined_outputs
from bitext.plans.translation import NOTE_OUTPUT, REPLIES, note_prompts
from bitext.sources import store
from bitext.sources.tables import CORPUS_ROWS, HYPOTHESES, read_stream, read_table
from bitext.sources.workspace import fresh_dir


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch by the id that its checkpoint keeps for life."""
    kept = spark.read.text(os.path.join(checkpoint, "metadata")).first()[0]
    return f"{json.loads(kept)['id']}-{batch_id:08d}"


def _merge_batches(table: str, schema: T.StructType, merge, checkpoint: str):
    """foreachBatch body: add the batch to ``table`` once."""

    def body(batch: DataFrame, batch_id: int) -> None:
        store.append_changes(batch, table, schema, merge, _batch_name(batch.sparkSession, checkpoint, batch_id))

    return body


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_ingest_corpus(
    spark: SparkSession,
    source_dir: str,
    snapshot_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Stream deliveries into the current snapshot by sn; a back-dated row
    never replaces a newer version."""
    base = snapshot_dir or fresh_dir(spark, "stream_corpus")
    table = os.path.join(base, "snapshot")
    stream = read_stream(spark, source_dir, "corpus_rows", max_files_per_trigger)
    checkpoint = checkpoint_dir or os.path.join(base, "_checkpoint")
    _run(stream.writeStream.foreachBatch(_merge_batches(table, CORPUS_ROWS, upsert_corpus, checkpoint)), checkpoint)
    return upsert_corpus(store.read_batches(spark, table, CORPUS_ROWS))


def stream_score_hypotheses(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the current output per (item, system) from the outputs stream
    and score the systems over it. The per-item state is the
    current-outputs table; a lower attempt arriving late never wins."""
    base = state_dir or fresh_dir(spark, "stream_scores")
    table = os.path.join(base, "current_outputs")
    stream = read_stream(spark, source_dir, "hypotheses", max_files_per_trigger)
    checkpoint = checkpoint_dir or os.path.join(base, "_checkpoint")
    _run(stream.writeStream.foreachBatch(_merge_batches(table, HYPOTHESES, upsert_hypotheses, checkpoint)), checkpoint)
    current = upsert_hypotheses(store.read_batches(spark, table, HYPOTHESES))
    tests = read_table(spark, source_dir, "test_rows")
    stems = read_table(spark, source_dir, "stem_lexicon")
    syns = read_table(spark, source_dir, "synonym_lexicon")
    return evaluation(joined_outputs(current, tests), stems, syns)


WRITTEN = T.StructType(
    [
        T.StructField("hyp_id", T.LongType()),
        T.StructField("system", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("flagged", T.BooleanType()),
        T.StructField("polite", T.BooleanType()),
    ]
)


def stream_audit_counts_hourly(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Hourly written outputs, flagged extra text and polite outputs per
    system, by generation time.

    The stream keeps no state of its own: each batch adds one short row per
    output to a table keyed by hyp_id, where repeated writes collapse and late
    rows reach their hour, and the counts are taken from there.
    """
    base = out_dir or fresh_dir(spark, "stream_hourly")
    table = os.path.join(base, "written")
    flagged = (content_lines("translated") > 1) | has_marker("translated")
    written = read_stream(spark, source_dir, "hypotheses", max_files_per_trigger).select(
        "hyp_id",
        "system",
        F.date_trunc("hour", "generated_at").alias("window_start"),
        F.coalesce(flagged, F.lit(False)).alias("flagged"),
        F.coalesce(register_label("translated") == "polite", F.lit(False)).alias("polite"),
    )

    def once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["hyp_id"])

    checkpoint = checkpoint_dir or os.path.join(base, "_checkpoint")
    _run(written.writeStream.foreachBatch(_merge_batches(table, WRITTEN, once, checkpoint)), checkpoint)
    return once(store.read_batches(spark, table, WRITTEN)).groupBy("system", "window_start").agg(
        F.count(F.lit(1)).alias("outputs"), F.count_if("flagged").alias("flagged"), F.count_if("polite").alias("polite")
    )


def with_replies(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """``notes`` with the reply stored for each, if there is one.

    The replies of a small batch would fit a broadcast, but over a long stream all of
    them would pass through the driver, so they are joined by a shuffle."""
    wanted = replies.join(notes.select("note_id"), "note_id", "left_semi")
    one = wanted.groupBy("note_id").agg(F.max("translated").alias("translated"))
    return notes.join(one.hint("merge"), "note_id", "left")


def stream_translate_notes(
    spark: SparkSession,
    source_dir: str,
    factory,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    seed: int = 0,
    batch_size: int = 16,
    partitions: int | None = None,
    config: GenerationConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Translate notes as they arrive, each note_id once.

    Per micro-batch: note_ids with no committed reply are translated and
    their replies committed first; then the batch's rows, joined to all
    replies, are appended as that batch's output. A replayed batch finds
    its replies and output committed and does nothing; a repeat of a note
    arriving later reuses the stored reply without a model call.
    """
    base = out_dir or fresh_dir(spark, "stream_notes")
    replies_table, output_table = os.path.join(base, "replies"), os.path.join(base, "output")
    stream = read_stream(spark, source_dir, "notes", max_files_per_trigger)
    checkpoint = checkpoint_dir or os.path.join(base, "_checkpoint")

    def body(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        name = _batch_name(s, checkpoint, batch_id)
        if store.has_batch(s, output_table, name):
            return
        if not store.has_batch(s, replies_table, name):
            # Only this batch's ids are sent around, not those of all replies so far.
            known = store.read_batches(s, replies_table, REPLIES).select("note_id").join(batch.select("note_id"), "note_id", "left_semi")
            todo = batch.where(F.col("text").isNotNull()).dropDuplicates(["note_id"]).join(known, "note_id", "left_anti")
            todo = note_prompts(todo).select("note_id", "prompt", row_seed(seed, "note_id").alias("seed"))
            replies = generate(todo, "note_id", "prompt", "seed", factory, config, batch_size, partitions)
            replies.select("note_id", trim_ws("reply").alias("translated")).write.parquet(store.batch_path(replies_table, name))
        rows = with_replies(batch, store.read_batches(s, replies_table, REPLIES)).select(
            *[f.name for f in NOTE_OUTPUT.fields if f.name != "translated"],
            F.when(F.col("text").isNull(), F.lit(None)).otherwise(F.col("translated")).alias("translated"),
        )
        rows.write.parquet(store.batch_path(output_table, name))

    _run(stream.writeStream.foreachBatch(body), checkpoint)
    return store.read_batches(spark, output_table, NOTE_OUTPUT)
