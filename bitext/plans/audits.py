"""Output audits: changed numbers and units, added notes or lines, Korean
register, and the n-grams a system adds beyond the reference.

All audits judge the current output per (item_id, system). The per-row
checks are built-in expressions (regex extraction, array sort and compare),
and the per-system figures are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.functions.numbers import DEFAULT_UNITS, number_tokens
from bitext.functions.register import LINE_BREAK, register_label
from bitext.functions.text import NON_WS_CLASS, code_points, is_blank, normalize_text
from bitext.functions.tokens13a import lower_tokens
from bitext.operators.bleu import ngrams
from bitext.operators.topk import top_k_per_group
from bitext.operators.upsert import upsert_hypotheses
from bitext.plans.common import SQL_NON_WS, SQL_WS, output_dir
from bitext.plans.evaluation import CURRENT_OUTPUTS_SQL, joined_outputs, scored_set
from bitext.sources.tables import read_table

MARKER = "translation note"
#: Outputs that people check by hand for each system and finding.
REVIEWED = 50


# ---------------------------------------------------------------- columns


def content_lines(c) -> F.Column:
    """Lines (split at CR LF, CR or LF) holding a non-whitespace character."""
    col = F.col(c) if isinstance(c, str) else c
    lines = F.split(col, LINE_BREAK, -1)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(F.filter(lines, lambda line: line.rlike(NON_WS_CLASS))))


def has_marker(c, marker: str = MARKER) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col).contains(marker.lower()), F.lit(False))


# ---------------------------------------------------------------- frames


def number_audit(joined: DataFrame, units=DEFAULT_UNITS) -> DataFrame:
    """Per current output with an English source: sorted number tokens of
    source and output, and whether they are equal."""
    rows = joined.where(F.col("eng").isNotNull())
    src, out = number_tokens("eng", units), number_tokens("translated", units)
    return rows.select(
        "item_id", "system", src.alias("source_numbers"), out.alias("output_numbers")
    ).withColumn("preserved", F.col("source_numbers") == F.col("output_numbers"))


def extra_text(current: DataFrame) -> DataFrame:
    lines = content_lines("translated").cast("int")
    marker = has_marker("translated")
    return current.select(
        "item_id", "system", lines.alias("lines"), marker.alias("has_marker"), ((lines > 1) | marker).alias("flagged")
    )


def audit_faults(eng: str, translated: str) -> F.Column:
    """Which of ``empty``, ``extra_text`` and ``number_changed`` an output shows."""
    extra = (content_lines(translated) > 1) | has_marker(translated)
    found = {"empty": is_blank(translated), "extra_text": extra, "number_changed": number_tokens(eng) != number_tokens(translated)}
    return F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in found.items())))


def sampled_findings(outputs: DataFrame, rows: int = REVIEWED, seed: int = 0) -> DataFrame:
    """``rows`` random outputs for each system and finding, or all if there are
    fewer; ``outputs`` has item_id, system, eng and translated.

    Each output draws a number from the seed and its own keys, and the lowest
    numbers of a group are the sample. So it doesn't depend on how rows are
    partitioned, and tasks reduce their share of a large group on their own."""
    faults = audit_faults("eng", "translated")
    findings = F.when(F.size(faults) > 0, faults).otherwise(F.array(F.lit("none")))
    found = outputs.select("system", F.explode(findings).alias("finding"), "item_id", "eng", "translated")
    sizes = found.groupBy("system", "finding").agg(F.count("*").alias("group_rows"))
    number = F.sha2(F.to_json(F.struct(F.lit(seed).alias("seed"), "system", "finding", "item_id")), 256)
    drawn = top_k_per_group(found.withColumn("number", number), ["system", "finding"], [F.col("number"), F.col("item_id")], rows, salt_columns=["item_id"])
    weight = F.col("group_rows") / F.least("group_rows", F.lit(rows))
    return drawn.join(sizes, ["system", "finding"]).select("system", "finding", "item_id", "eng", "translated", "group_rows", weight.alias("weight"))


def register_counts(current: DataFrame) -> DataFrame:
    counts = current.groupBy("system", register_label("translated").alias("register")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per (system, register): the window sorts at most three rows a system.
    total = F.sum("rows").over(Window.partitionBy("system"))
    return counts.withColumn("share", F.col("rows") / total)


def audit_summary(current: DataFrame, tests: DataFrame, units=DEFAULT_UNITS) -> DataFrame:
    """One pass over current outputs with the source attached where known."""
    src = tests.select("item_id", "eng", F.lit(True).alias("_known"))
    rows = current.join(src, "item_id", "left")
    checked = F.coalesce(F.col("_known"), F.lit(False)) & F.col("eng").isNotNull()
    changed = checked & (number_tokens("eng", units) != number_tokens("translated", units))
    label = register_label("translated")
    lines = content_lines("translated")
    extra = (lines > 1) | has_marker("translated")
    out = rows.groupBy("system").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count_if(changed).alias("number_changed"),
        F.count_if(extra).alias("extra_text"),
        F.count_if(label == "polite").alias("polite"),
        F.count_if(label == "plain").alias("plain"),
        F.count_if(is_blank("translated")).alias("empty"),
    )
    return out.select(
        "system",
        *[F.col(c).cast("bigint") for c in ("outputs", "number_changed", "extra_text", "polite", "plain", "empty")],
        (F.col("number_changed") / F.col("outputs")).alias("number_changed_rate"),
        (F.col("extra_text") / F.col("outputs")).alias("extra_text_rate"),
        (F.col("polite") / F.col("outputs")).alias("polite_rate"),
    )


def added_bigrams(scored: DataFrame, k: int = 20) -> DataFrame:
    """Per system, the k bigrams most often added beyond the reference.

    Per row and bigram the excess is max(count in output - count in
    reference, 0); it is summed per system. The top k are ranked by excess,
    then by the bigram's code-point order, with a salted two-phase top-k.
    """
    pred = lower_tokens(F.col("pred_tokens"))
    ref = lower_tokens(F.col("ref_tokens"))
    grams = F.concat(
        F.transform(ngrams(pred, 2), lambda g: F.struct(F.lit(True).alias("p"), g.alias("gram"))),
        F.transform(ngrams(ref, 2), lambda g: F.struct(F.lit(False).alias("p"), g.alias("gram"))),
    )
    rows = scored.select("item_id", "system", F.inline(grams))
    per_row = rows.groupBy("item_id", "system", "gram").agg(
        (F.count_if(F.col("p")) - F.count_if(~F.col("p"))).alias("d")
    ).where(F.col("d") > 0)
    per_system = per_row.groupBy("system", "gram").agg(F.sum("d").alias("excess"))
    top = top_k_per_group(
        per_system, ["system"], [F.col("excess").desc(), F.col("gram").asc()], k, salt_columns=["gram"]
    )
    return top.select("system", F.col("rank").cast("int"), F.col("gram").alias("ngram"), F.col("excess").cast("bigint"))


def register_shift(current: DataFrame, base: str = "base", candidate: str = "tuned") -> DataFrame:
    labels = current.where(F.col("system").isin(base, candidate)).select(
        "item_id", "system", register_label("translated").alias("register")
    )
    per_item = labels.groupBy("item_id").agg(
        F.max(F.when(F.col("system") == base, F.col("register"))).alias("base_register"),
        F.max(F.when(F.col("system") == candidate, F.col("register"))).alias("candidate_register"),
    ).where(F.col("base_register").isNotNull() & F.col("candidate_register").isNotNull())
    cells = per_item.groupBy("base_register", "candidate_register").agg(F.count(F.lit(1)).alias("items"))
    # At most nine cells, so the global window is over nine rows.
    return cells.withColumn("share", F.col("items") / F.sum("items").over(Window.partitionBy()))


def number_changes(audit: DataFrame) -> DataFrame:
    """Per system and unit: source number tokens kept, lost or added."""
    sides = F.concat(
        F.transform("source_numbers", lambda t: F.struct(F.lit(True).alias("src"), t.alias("tok"))),
        F.transform("output_numbers", lambda t: F.struct(F.lit(False).alias("src"), t.alias("tok"))),
    )
    rows = audit.select("item_id", "system", F.inline(sides))
    per_tok = rows.groupBy("item_id", "system", "tok").agg(
        F.count_if(F.col("src")).alias("s"), F.count_if(~F.col("src")).alias("o")
    )
    unit = F.when(F.col("tok").contains(" "), F.substr(F.col("tok"), F.instr("tok", " ") + 1)).otherwise(F.lit(""))
    kept = F.least("s", "o")
    out = per_tok.groupBy("system", unit.alias("unit")).agg(
        F.sum("s").alias("source_tokens"),
        F.sum(kept).alias("kept"),
        F.sum(F.col("s") - kept).alias("lost"),
        F.sum(F.col("o") - kept).alias("added"),
    )
    return out.select("system", "unit", *[F.col(c).cast("bigint") for c in ("source_tokens", "kept", "lost", "added")])


# ---------------------------------------------------------------- jobs


def _current(spark, source_dir):
    return upsert_hypotheses(read_table(spark, source_dir, "hypotheses"))


def _tests(spark, source_dir):
    return read_table(spark, source_dir, "test_rows")


def _audit(spark, source_dir):
    tests = _tests(spark, source_dir)
    return number_audit(_current(spark, source_dir).join(tests.select("item_id", "eng"), "item_id"))


def number_unit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir)


def extra_text_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return extra_text(_current(spark, source_dir))


def register_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return register_counts(_current(spark, source_dir)).select("system", "register", "rows", "share")


def audit_summary_by_system(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_summary(_current(spark, source_dir), _tests(spark, source_dir))


def added_ngram_top_k(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    scored = scored_set(joined_outputs(_current(spark, source_dir), _tests(spark, source_dir)))
    return added_bigrams(scored, k)


def register_shift_matrix(spark: SparkSession, source_dir: str, base: str = "base", candidate: str = "tuned") -> DataFrame:
    return register_shift(_current(spark, source_dir), base, candidate)


def number_changes_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_changes(_audit(spark, source_dir)).where(
        (F.col("source_tokens") > 0) | (F.col("kept") > 0) | (F.col("lost") > 0) | (F.col("added") > 0)
    )


TOO_SHORT, TOO_LONG = 0.25, 1.0


def reply_lengths(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """note_id, category and ratio (reply length to note length, null without a
    reply) of every note with text."""
    one_note = notes.where(~is_blank("text")).dropDuplicates(["note_id"])
    one_reply = replies.dropDuplicates(["note_id"]).select("note_id", code_points(normalize_text("translated")).alias("reply"))
    ratio = F.col("reply") / code_points(normalize_text("text"))
    return one_note.join(one_reply, "note_id", "left").select("note_id", "category", ratio.alias("ratio"))


def note_reply_length_audit(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, too_short: float = TOO_SHORT, too_long: float = TOO_LONG
) -> DataFrame:
    """Write the replies that are much shorter or longer than their note, and
    count them per category."""
    lengths = reply_lengths(read_table(spark, source_dir, "notes"), read_table(spark, source_dir, "note_replies"))
    short, long = F.col("ratio") < too_short, F.col("ratio") > too_long
    path = output_dir(spark, "note_reply_length_audit", source_dir, out_dir)
    lengths.where(short | long).select("note_id", "ratio", F.when(short, "short").otherwise("long").alias("fault")).write.mode("overwrite").parquet(path)
    return lengths.groupBy("category").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count_if(F.col("ratio").isNull()).alias("unanswered"),
        F.count_if(short).alias("too_short"),
        F.count_if(long).alias("too_long"),
        F.avg("ratio").alias("mean_ratio"),
    )


def review_sample(spark: SparkSession, source_dir: str, rows: int = REVIEWED, seed: int = 0) -> DataFrame:
    """Current outputs for people to check by hand, with weights that give
    estimates for all outputs of the group."""
    current = upsert_hypotheses(read_table(spark, source_dir, "hypotheses"))
    sources = read_table(spark, source_dir, "test_rows").where(F.col("eng").isNotNull()).select("item_id", "eng")
    return sampled_findings(current.join(sources, "item_id"), rows, seed)


# ---------------------------------------------------------------- reference SQL

_LINES_SQL = f"list_filter(string_split_regex(translated, '\\r\\n|\\r|\\n'), lambda l: regexp_matches(l, '{SQL_NON_WS}'))"

_REGISTER_SQL = f"""CASE
  WHEN {_LINES_SQL}[1] IS NULL THEN 'other'
  WHEN ends_with(regexp_replace({_LINES_SQL}[1], '(?:{SQL_WS}|[.!?"''“”‘’])+$', ''), '니다')
    OR ends_with(regexp_replace({_LINES_SQL}[1], '(?:{SQL_WS}|[.!?"''“”‘’])+$', ''), '요') THEN 'polite'
  WHEN ends_with(regexp_replace({_LINES_SQL}[1], '(?:{SQL_WS}|[.!?"''“”‘’])+$', ''), '다') THEN 'plain'
  ELSE 'other' END"""

EXTRA_TEXT_SQL = f"""
SELECT item_id, system, CAST(coalesce(len({_LINES_SQL}), 0) AS INTEGER) AS lines,
  coalesce(contains(lower(translated), 'translation note'), false) AS has_marker,
  coalesce(len({_LINES_SQL}), 0) > 1 OR coalesce(contains(lower(translated), 'translation note'), false) AS flagged
FROM ({CURRENT_OUTPUTS_SQL})"""

REGISTER_COUNTS_SQL = f"""
SELECT system, register, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY system) AS share
FROM (SELECT system, {_REGISTER_SQL} AS register FROM ({CURRENT_OUTPUTS_SQL}))
GROUP BY system, register"""
