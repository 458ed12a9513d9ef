"""Scoring translations: the scored set, BLEU and METEOR per row and per
system, system comparisons, bootstrap intervals and coverage.

The scored set is the current output per (item_id, system) joined to the
test item; rows naming unknown items drop and rows with a null reference
are counted, not scored. Every per-row statistic is keyed by
(item_id, system) and computed where the row is; the per-system aggregates
at the end combine on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.functions.text import WS_CLASS, is_blank, normalize_text
from bitext.functions.tokens13a import lower_tokens, tokenize_13a
from bitext.operators.bleu import MAX_N, corpus_score, finish_corpus_score, segment_stats
from bitext.operators.consensus import consensus
from bitext.operators.edits import word_edits
from bitext.operators.meteor import segment_scores
from bitext.operators.topk import top_k_per_group
from bitext.operators.upsert import upsert_hypotheses
from bitext.plans.common import SQL_NON_WS, output_dir, sql_blank, sql_normalize
from bitext.sources import store
from bitext.sources.tables import HYPOTHESES, read_table

KEYS = ["item_id", "system"]


# ---------------------------------------------------------------- frames


def references(tests: DataFrame) -> DataFrame:
    """item_id -> normalised Korean reference (null stays null)."""
    return tests.select("item_id", normalize_text("kor").alias("reference"))


def joined_outputs(current: DataFrame, tests: DataFrame) -> DataFrame:
    """Current outputs that name a known test item, with the reference."""
    return current.join(references(tests), "item_id")


def scored_set(joined: DataFrame) -> DataFrame:
    """Rows with a reference, tokenised: prediction (null read as '') and
    reference as 13a tokens, case kept."""
    return joined.where(F.col("reference").isNotNull()).select(
        *KEYS,
        "translated",
        "reference",
        tokenize_13a(F.coalesce(F.col("translated"), F.lit(""))).alias("pred_tokens"),
        tokenize_13a("reference").alias("ref_tokens"),
    )


def tokenised_once(scored: DataFrame, keys=KEYS) -> DataFrame:
    """The tokens of a scored set behind an exchange, which all metrics read.

    Without it every metric tokenises the texts anew. The exchange deals rows by
    the keys as one struct, as METEOR groups them. Spark would leave out one by the
    plain keys where the outputs are dealt by them already."""
    return scored.select(*keys, "pred_tokens", "ref_tokens").repartition(F.struct(*keys))


def lowered(scored: DataFrame) -> DataFrame:
    return scored.withColumn("pred_tokens", lower_tokens(F.col("pred_tokens"))).withColumn(
        "ref_tokens", lower_tokens(F.col("ref_tokens"))
    )


def bleu_stats(scored: DataFrame, keys=KEYS) -> DataFrame:
    return segment_stats(scored, keys)


def meteor_scores(scored: DataFrame, stems: DataFrame | None, synonyms: DataFrame | None, keys=KEYS) -> DataFrame:
    return segment_scores(lowered(scored), keys, stems, synonyms)


def null_reference_counts(joined: DataFrame) -> DataFrame:
    return joined.groupBy("system").agg(
        F.count(F.lit(1)).alias("_joined"), F.count_if(F.col("reference").isNull()).alias("null_references")
    )


def meteor_by_system(scores: DataFrame, group_by=("system",)) -> DataFrame:
    return scores.groupBy(*group_by).agg(F.avg("score").alias("meteor"), F.count(F.lit(1)).alias("pairs"))


def beside(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join scores with what else is known of the same groups; nulls are equal.

    Plain keys would make Spark filter nulls out of the rows behind one side, which
    could then no longer share the exchange of ``tokenised_once``."""
    group = F.struct(*keys).alias("_group")
    return left.select("*", group).join(right.select(group, *(c for c in right.columns if c not in keys)), "_group", how).drop("_group")


def evaluation(joined: DataFrame, stems: DataFrame | None, synonyms: DataFrame | None) -> DataFrame:
    """Per system: corpus BLEU, mean METEOR, scored pairs, null references."""
    scored = tokenised_once(scored_set(joined))
    bleu = corpus_score(bleu_stats(scored)).select("system", "bleu")
    meteor = meteor_by_system(meteor_scores(scored, stems, synonyms))
    nulls = null_reference_counts(joined)
    out = beside(beside(nulls, meteor, ["system"], "left"), bleu, ["system"], "left")
    return out.select(
        "system",
        F.coalesce("bleu", F.lit(0.0)).alias("bleu"),
        F.col("meteor"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.col("null_references").cast("bigint").alias("null_references"),
    )


def both_systems(rows: DataFrame, base: str, candidate: str) -> DataFrame:
    """Rows of items that have a row for both systems, with ``_both``."""
    two = rows.where(F.col("system").isin(base, candidate))
    per_item = Window.partitionBy("item_id")
    return two.withColumn("_n", F.count(F.lit(1)).over(per_item))


def comparison(stats: DataFrame, meteor: DataFrame, base: str = "base", candidate: str = "tuned") -> DataFrame:
    """BLEU and METEOR points of two systems over the items both have."""
    s = both_systems(stats, base, candidate)
    shared = s.where(F.col("_n") == 2)
    bleu = corpus_score(shared).select("system", (F.col("bleu") * 100).alias("points"))
    counts = s.groupBy().agg(
        F.count_if((F.col("_n") == 2) & (F.col("system") == base)).alias("pairs"),
        F.count_if((F.col("_n") == 1) & (F.col("system") == base)).alias("base_only"),
        F.count_if((F.col("_n") == 1) & (F.col("system") == candidate)).alias("candidate_only"),
    )
    m = both_systems(meteor, base, candidate).where(F.col("_n") == 2)
    met = m.groupBy("system").agg((F.avg("score") * 100).alias("points"))

    def pivot(df, metric):
        return df.groupBy().agg(
            F.max(F.when(F.col("system") == base, F.col("points"))).alias("base_points"),
            F.max(F.when(F.col("system") == candidate, F.col("points"))).alias("candidate_points"),
        ).select(F.lit(metric).alias("metric"), "base_points", "candidate_points")

    rows = pivot(bleu, "bleu").unionByName(pivot(met, "meteor")).crossJoin(counts)
    return rows.select(
        "metric",
        F.col("base_points").cast("double"),
        F.col("candidate_points").cast("double"),
        (F.col("candidate_points") - F.col("base_points")).cast("double").alias("change_points"),
        F.col("pairs").cast("bigint"),
        F.col("base_only").cast("bigint"),
        F.col("candidate_only").cast("bigint"),
    )


def length_bucket(ref_len) -> F.Column:
    return (
        F.when(ref_len <= 10, F.lit("01-10"))
        .when(ref_len <= 20, F.lit("11-20"))
        .when(ref_len <= 40, F.lit("21-40"))
        .otherwise(F.lit("41+"))
    )


def by_length_bucket(stats: DataFrame, meteor: DataFrame) -> DataFrame:
    bleu = corpus_score(stats.withColumn("bucket", length_bucket(F.col("ref_len"))), ["system", "bucket"])
    met = meteor.withColumn("bucket", length_bucket(F.col("ref_len"))).groupBy("system", "bucket").agg(
        F.avg("score").alias("meteor")
    )
    return beside(bleu, met, ["system", "bucket"], "inner").select("system", "bucket", "pairs", "bleu", "meteor")


def worst_segments(meteor: DataFrame, scored: DataFrame, k: int = 20) -> DataFrame:
    """Per system the k lowest METEOR rows (ties to the lower item_id)."""
    worst = top_k_per_group(
        meteor.select("item_id", "system", "score"), ["system"], [F.col("score").asc(), F.col("item_id").asc()], k,
        salt_columns=["item_id"],
    )
    text = scored.select("item_id", "system", "translated", "reference")
    return beside(worst, text, KEYS, "inner").select(
        "system", F.col("rank").cast("int"), "item_id", "score", "translated", "reference"
    )


def score_deltas(meteor: DataFrame, base: str = "base", candidate: str = "tuned") -> DataFrame:
    per_item = meteor.where(F.col("system").isin(base, candidate)).groupBy("item_id").agg(
        F.max(F.when(F.col("system") == base, F.col("score"))).alias("base_score"),
        F.max(F.when(F.col("system") == candidate, F.col("score"))).alias("candidate_score"),
    )
    both = per_item.where(F.col("base_score").isNotNull() & F.col("candidate_score").isNotNull())
    return both.withColumn("delta", F.col("candidate_score") - F.col("base_score"))


# Cumulative Poisson(1) probabilities P(X <= k) for k = 0..15, from
# exp(-1) * sum(1/j!); a weight is the number of these a uniform exceeds.
def _poisson_cdf(kmax: int = 15) -> list[float]:
    import math

    out, acc = [], 0.0
    for k in range(kmax + 1):
        acc += math.exp(-1.0) / math.factorial(k)
        out.append(acc)
    return out


def poisson_weight(seed: int, resample: F.Column, item: F.Column) -> F.Column:
    """A Poisson(1) draw fixed by (seed, resample, item)."""
    u = (F.xxhash64(F.lit(seed), resample, item).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    w = F.lit(0)
    for p in _poisson_cdf():
        w = w + F.when(u > F.lit(p), 1).otherwise(0)
    return w


def bootstrap_bleu(stats: DataFrame, base: str = "base", candidate: str = "tuned", resamples: int = 1000, seed: int = 12345) -> DataFrame:
    """Paired bootstrap of the corpus BLEU difference (candidate - base).

    Resampling uses the Poisson bootstrap: in each resample every item gets
    an independent Poisson(1) weight, fixed by a hash of (seed, resample,
    item). It approximates drawing n items with replacement without any
    global numbering of items, so it runs as one explode and one partial
    aggregate per resample, however many items there are.
    """
    s = both_systems(stats, base, candidate).where(F.col("_n") == 2)
    cols = ["pred_len", "ref_len"] + [f"match_{n}" for n in range(1, MAX_N + 1)] + [f"total_{n}" for n in range(1, MAX_N + 1)]
    per_item = s.groupBy("item_id").agg(
        *[F.sum(F.when(F.col("system") == sysname, F.col(c))).alias(f"{tag}_{c}") for tag, sysname in (("b", base), ("c", candidate)) for c in cols]
    )
    full = per_item.groupBy().agg(F.count(F.lit(1)).alias("items"), *[F.sum(f"{t}_{c}").alias(f"{t}_{c}") for t in ("b", "c") for c in cols])
    draws = per_item.select("*", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    draws = draws.withColumn("_w", poisson_weight(seed, F.col("resample"), F.col("item_id")))
    sums = draws.groupBy("resample").agg(*[F.sum(F.col("_w") * F.col(f"{t}_{c}")).alias(f"{t}_{c}") for t in ("b", "c") for c in cols])

    def bleu_of(df: DataFrame, tag: str, keep: list[str]) -> DataFrame:
        renamed = df.select(
            *keep,
            F.col(f"{tag}_pred_len").alias("c"),
            F.col(f"{tag}_ref_len").alias("r"),
            F.lit(0).alias("pairs"),
            *[F.col(f"{tag}_match_{n}").alias(f"m{n}") for n in range(1, MAX_N + 1)],
            *[F.col(f"{tag}_total_{n}").alias(f"t{n}") for n in range(1, MAX_N + 1)],
        )
        return finish_corpus_score(renamed, keep).select(*keep, F.col("bleu").alias(f"{tag}_bleu"))

    deltas = bleu_of(sums, "b", ["resample"]).join(bleu_of(sums, "c", ["resample"]), "resample").select(
        (F.col("c_bleu") - F.col("b_bleu")).alias("d")
    )
    interval = deltas.groupBy().agg(
        F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("_p"),
        F.avg(F.when(F.col("d") > 0, 1.0).otherwise(0.0)).alias("win_share"),
    )
    point = bleu_of(full, "b", ["items"]).join(bleu_of(full, "c", ["items"]), "items").select(
        "items", (F.col("c_bleu") - F.col("b_bleu")).alias("delta")
    )
    return point.crossJoin(interval).select(
        F.col("items").cast("bigint"),
        "delta",
        F.col("_p")[0].alias("lower"),
        F.col("_p")[1].alias("upper"),
        "win_share",
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Dense rank of systems by BLEU, then METEOR, then name.

    The input has one row per system, so the single ordered window sorts a
    handful of rows.
    """
    order = Window.orderBy(F.col("bleu").desc(), F.col("meteor").desc_nulls_last(), F.col("system").asc())
    return scores.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "system",
        (F.col("bleu") * 100).alias("bleu_points"),
        (F.col("meteor") * 100).alias("meteor_points"),
        "pairs",
    )


def coverage(hyps: DataFrame, tests: DataFrame) -> DataFrame:
    """Per system: covered, missing, empty, retried items and orphan rows."""
    known = tests.select("item_id", F.lit(True).alias("_known")).distinct()
    flagged = hyps.join(known, "item_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    orphans = flagged.groupBy("system").agg(F.count_if(~F.col("_known")).alias("orphan_rows"))
    current = upsert_hypotheses(flagged.where(F.col("_known")).drop("_known"))
    per_system = current.groupBy("system").agg(
        F.count(F.lit(1)).alias("covered"),
        F.count_if(is_blank("translated")).alias("empty_output"),
        F.count_if(F.col("attempt") > 1).alias("retried"),
    )
    items = tests.groupBy().agg(F.count(F.lit(1)).alias("items"))
    out = orphans.join(per_system, "system", "left").crossJoin(items)
    covered = F.coalesce("covered", F.lit(0))
    return out.select(
        "system",
        F.col("items").cast("bigint"),
        covered.cast("bigint").alias("covered"),
        (F.col("items") - covered).cast("bigint").alias("missing"),
        F.coalesce("empty_output", F.lit(0)).cast("bigint").alias("empty_output"),
        F.coalesce("retried", F.lit(0)).cast("bigint").alias("retried"),
        F.col("orphan_rows").cast("bigint"),
    )


def attempts(hyps: DataFrame, tests: DataFrame, stems, synonyms) -> DataFrame:
    """How much re-running an item changed its output and METEOR score."""
    refs = references(tests)
    known = hyps.join(refs, "item_id")
    pick = F.struct("generated_at", "hyp_id", "translated")
    per_attempt = known.groupBy("item_id", "system", "attempt").agg(F.max(pick).alias("p"), F.first("reference").alias("reference"))
    per_item = per_attempt.groupBy("item_id", "system").agg(
        F.min(F.struct("attempt", "p")).alias("first"),
        F.max(F.struct("attempt", "p")).alias("last"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.first("reference").alias("reference"),
    ).where(F.col("n_attempts") >= 2)
    first_t, last_t = F.col("first.p.translated"), F.col("last.p.translated")
    per_item = per_item.select("item_id", "system", "reference", first_t.alias("t_first"), last_t.alias("t_last"))
    counts = per_item.groupBy("system").agg(
        F.count(F.lit(1)).alias("retried_items"),
        F.count_if(~F.col("t_first").eqNullSafe(F.col("t_last"))).alias("changed"),
    )
    both = per_item.where(F.col("reference").isNotNull()).select(
        "item_id", "system", "reference", F.inline(F.array(
            F.struct(F.lit("first").alias("which"), F.col("t_first").alias("translated")),
            F.struct(F.lit("last").alias("which"), F.col("t_last").alias("translated")),
        ))
    )
    scored = both.select(
        "item_id", "system", "which",
        tokenize_13a(F.coalesce(F.col("translated"), F.lit(""))).alias("pred_tokens"),
        tokenize_13a("reference").alias("ref_tokens"),
    )
    keys = ["item_id", "system", "which"]
    s = meteor_scores(tokenised_once(scored, keys), stems, synonyms, keys)
    delta = s.groupBy("item_id", "system").agg(
        F.abs(F.max(F.when(F.col("which") == "last", F.col("score"))) - F.max(F.when(F.col("which") == "first", F.col("score")))).alias("d")
    )
    mean = delta.groupBy("system").agg(F.avg("d").alias("mean_abs_delta"))
    return beside(counts, mean, ["system"], "left").select(
        "system", F.col("retried_items").cast("bigint"), F.col("changed").cast("bigint"), "mean_abs_delta"
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, source_dir: str):
    hyps = read_table(spark, source_dir, "hypotheses")
    tests = read_table(spark, source_dir, "test_rows")
    return hyps, tests


def _lexicons(spark: SparkSession, source_dir: str):
    return read_table(spark, source_dir, "stem_lexicon"), read_table(spark, source_dir, "synonym_lexicon")


def _joined(spark, source_dir):
    hyps, tests = _inputs(spark, source_dir)
    return joined_outputs(upsert_hypotheses(hyps), tests)


def upsert_hypotheses_job(spark: SparkSession, source_dir: str, table_dir: str | None = None, outputs: DataFrame | None = None) -> DataFrame:
    """Merge outputs into the current-outputs table by (item_id, system)."""
    table = output_dir(spark, "current_outputs", source_dir, table_dir)
    new_rows = outputs if outputs is not None else read_table(spark, source_dir, "hypotheses")
    store.append_changes(new_rows, table, HYPOTHESES, upsert_hypotheses)
    return upsert_hypotheses(store.read_batches(spark, table, HYPOTHESES))


def evaluate_results_table(
    results: DataFrame,
    stems: DataFrame | None = None,
    synonyms: DataFrame | None = None,
    translated: str = "translated",
    reference: str = "output",
) -> DataFrame:
    """BLEU and METEOR of one flat table of outputs and references, as it
    stands: every row counts, a null output is empty text, and rows without a
    reference are left out and counted."""
    rows = results.select(
        F.monotonically_increasing_id().alias("row"), F.lit("all").alias("system"), F.col(translated).alias("p"), F.col(reference).alias("r")
    )
    scored = rows.where("r is not null").select(
        "row", "system", tokenize_13a(F.coalesce("p", F.lit(""))).alias("pred_tokens"), tokenize_13a("r").alias("ref_tokens")
    )
    keys = ["row", "system"]
    scored = tokenised_once(scored, keys)
    bleu = corpus_score(bleu_stats(scored, keys)).select("system", "bleu")
    meteor = meteor_by_system(meteor_scores(scored, stems, synonyms, keys))
    nulls = rows.agg(F.count_if(F.col("r").isNull()).alias("null_references"))
    out = nulls.withColumn("system", F.lit("all")).join(bleu, "system", "left").join(meteor, "system", "left")
    return out.select("bleu", "meteor", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "null_references")


CHRF_N = 6


def chrf(scored: DataFrame) -> DataFrame:
    """Character n-gram F-score per system of rows with ``translated`` and
    ``reference``. White space does not count; recall weighs twice as much."""

    def characters(c: Column) -> Column:
        text = F.regexp_replace(c, WS_CLASS, "")
        return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))

    rows = scored.select(
        *KEYS, characters(F.coalesce("translated", F.lit(""))).alias("pred_tokens"), characters(F.col("reference")).alias("ref_tokens")
    )
    stats = segment_stats(rows, KEYS, max_n=CHRF_N)
    orders = range(1, CHRF_N + 1)
    sums = stats.groupBy("system").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.sum(f"match_{n}").alias(f"m{n}") for n in orders],
        *[F.sum(f"total_{n}").alias(f"p{n}") for n in orders],
        *[F.sum(F.greatest(F.col("ref_len") - (n - 1), F.lit(0))).alias(f"r{n}") for n in orders],
    )

    def mean(side: str) -> Column:
        ratios = F.array(*[F.when((F.col(f"p{n}") > 0) & (F.col(f"r{n}") > 0), F.col(f"m{n}") / F.col(f"{side}{n}")) for n in orders])
        known = F.filter(ratios, lambda x: x.isNotNull())
        return F.coalesce(F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, x: a + x), F.size(known)), F.lit(0.0))

    p, r = F.col("precision"), F.col("recall")
    return sums.withColumns({"precision": mean("p"), "recall": mean("r")}).select(
        "system", F.coalesce(F.try_divide(5 * p * r, 4 * p + r), F.lit(0.0)).alias("chrf"), "precision", "recall", "pairs"
    )


def chrf_by_system(spark: SparkSession, source_dir: str) -> DataFrame:
    return chrf(scored_set(_joined(spark, source_dir)))


def edit_rates(scored: DataFrame) -> DataFrame:
    """Per system, the share of words to insert, delete, replace or move to turn
    the outputs into the references."""
    # Counting takes far longer than the exchange. With their number given, Spark
    # doesn't merge partitions, which are small in bytes, into a few long tasks.
    tasks = 8 * scored.sparkSession.sparkContext.defaultParallelism
    rows = scored.select(*KEYS, "pred_tokens", "ref_tokens").repartition(tasks, *KEYS).select("system", F.size("ref_tokens").alias("words"), word_edits("pred_tokens", "ref_tokens").alias("found"))
    sums = {"edits": "found.edits", "moves": "found.moves", "reference_words": "words"}
    totals = rows.groupBy("system").agg(F.count("*").alias("pairs"), *[F.sum(c).cast("bigint").alias(name) for name, c in sums.items()])
    return totals.withColumn("edit_rate", F.try_divide("edits", "reference_words").cast("double"))


def translation_edit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return edit_rates(scored_set(_joined(spark, source_dir)))


def consensus_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per test item, the output of any system and attempt that agrees most with
    the others, as single sampled replies can go astray."""
    return consensus(read_table(spark, source_dir, "hypotheses"))


def tokenize_13a_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tests = read_table(spark, source_dir, "test_rows")
    return tests.select("item_id", tokenize_13a("kor").alias("kor_tokens"), tokenize_13a("eng").alias("eng_tokens"))


def bleu_segment_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    s = bleu_stats(scored_set(_joined(spark, source_dir)))
    return s.select(
        *KEYS, "pred_len", "ref_len", *[f"match_{n}" for n in range(1, 5)], *[f"total_{n}" for n in range(1, 5)]
    )


def corpus_bleu(spark: SparkSession, source_dir: str) -> DataFrame:
    return corpus_score(bleu_stats(scored_set(_joined(spark, source_dir))))


def meteor_segment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    m = meteor_scores(tokenised_once(scored_set(_joined(spark, source_dir))), stems, syns)
    return m.select(*KEYS, "matches", "chunks", "precision", "recall", "fmean", "score")


def corpus_meteor(spark: SparkSession, source_dir: str) -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    joined = _joined(spark, source_dir)
    met = meteor_by_system(meteor_scores(tokenised_once(scored_set(joined)), stems, syns))
    out = beside(null_reference_counts(joined), met, ["system"], "inner")  # a system without a scored item has no score
    return out.select(
        "system",
        "meteor",
        F.col("pairs").cast("bigint"),
        F.col("null_references").cast("bigint"),
    )


def evaluate_translations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every system and write the scores table."""
    stems, syns = _lexicons(spark, source_dir)
    scores = evaluation(_joined(spark, source_dir), stems, syns)
    path = output_dir(spark, "scores", source_dir, out_dir)
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("system", "bleu", "meteor", "pairs", "null_references")


def compare_systems(spark: SparkSession, source_dir: str, base: str = "base", candidate: str = "tuned") -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    scored = tokenised_once(scored_set(_joined(spark, source_dir).where(F.col("system").isin(base, candidate))))
    return comparison(bleu_stats(scored), meteor_scores(scored, stems, syns), base, candidate)


def scores_by_length_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    scored = tokenised_once(scored_set(_joined(spark, source_dir)))
    return by_length_bucket(bleu_stats(scored), meteor_scores(scored, stems, syns))


def worst_segments_top_k(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    scored = scored_set(_joined(spark, source_dir))
    return worst_segments(meteor_scores(tokenised_once(scored), stems, syns), scored, k)


def segment_score_deltas(spark: SparkSession, source_dir: str, base: str = "base", candidate: str = "tuned") -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    scored = tokenised_once(scored_set(_joined(spark, source_dir).where(F.col("system").isin(base, candidate))))
    return score_deltas(meteor_scores(scored, stems, syns), base, candidate).select(
        "item_id", "base_score", "candidate_score", "delta"
    )


def bootstrap_bleu_interval(spark: SparkSession, source_dir: str, resamples: int = 1000, seed: int = 12345) -> DataFrame:
    stats = bleu_stats(scored_set(_joined(spark, source_dir)))
    return bootstrap_bleu(stats, resamples=resamples, seed=seed)


def system_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    stems, syns = _lexicons(spark, source_dir)
    return leaderboard(evaluation(_joined(spark, source_dir), stems, syns))


def translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    hyps, tests = _inputs(spark, source_dir)
    return coverage(hyps, tests)


def attempt_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    hyps, tests = _inputs(spark, source_dir)
    stems, syns = _lexicons(spark, source_dir)
    return attempts(hyps, tests, stems, syns)


# ---------------------------------------------------------------- reference SQL


def _sql_13a(x: str) -> str:
    """DuckDB form of ``tokenize_13a``."""
    s = f"replace(replace(replace({x}, '<skipped>', ''), '-' || chr(10), ''), chr(10), ' ')"
    for old, new in (("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        s = f"replace({s}, '{old}', '{new}')"
    s = f"(' ' || {s} || ' ')"
    s = f"regexp_replace({s}, '([\\x{{20}}-\\x{{26}}\\x{{28}}-\\x{{2B}}\\x{{2F}}\\x{{3A}}-\\x{{40}}\\x{{5B}}-\\x{{60}}\\x{{7B}}-\\x{{7E}}])', ' \\1 ', 'g')"
    s = f"regexp_replace({s}, '([^0-9])([.,])', '\\1 \\2 ', 'g')"
    s = f"regexp_replace({s}, '([.,])([^0-9])', ' \\1 \\2', 'g')"
    s = f"regexp_replace({s}, '([0-9])(-)', '\\1 \\2 ', 'g')"
    return f"regexp_extract_all({s}, '{SQL_NON_WS}+')"


TOKENS_13A_SQL = f"SELECT item_id, {_sql_13a('kor')} AS kor_tokens, {_sql_13a('eng')} AS eng_tokens FROM test_rows"

CURRENT_OUTPUTS_SQL = """
SELECT hyp_id, item_id, system, attempt, translated, generated_at FROM hypotheses
QUALIFY row_number() OVER (PARTITION BY item_id, system ORDER BY attempt DESC, generated_at DESC, hyp_id DESC) = 1"""

_SCORED_SQL = f"""
SELECT c.item_id, c.system, {_sql_13a("coalesce(c.translated, '')")} AS p, {_sql_13a(sql_normalize('t.kor'))} AS r
FROM ({CURRENT_OUTPUTS_SQL}) c JOIN test_rows t ON c.item_id = t.item_id
WHERE t.kor IS NOT NULL"""

SEGMENT_STATS_SQL = f"""
WITH sc AS ({_SCORED_SQL}),
ns AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(n)),
pg AS (SELECT item_id, system, n, array_to_string(p[i:i + n - 1], ' ') AS gram, count(*) AS c
       FROM sc, ns, LATERAL generate_series(1, len(p) - n + 1) g(i) GROUP BY ALL),
rg AS (SELECT item_id, system, n, array_to_string(r[i:i + n - 1], ' ') AS gram, count(*) AS c
       FROM sc, ns, LATERAL generate_series(1, len(r) - n + 1) g(i) GROUP BY ALL),
m AS (SELECT pg.item_id, pg.system, pg.n, sum(least(pg.c, rg.c)) AS m FROM pg
      JOIN rg ON pg.item_id = rg.item_id AND pg.system = rg.system AND pg.n = rg.n AND pg.gram = rg.gram
      GROUP BY ALL)
SELECT sc.item_id, sc.system, len(p)::BIGINT AS pred_len, len(r)::BIGINT AS ref_len,
  coalesce(sum(m) FILTER (WHERE n = 1), 0)::BIGINT AS match_1, coalesce(sum(m) FILTER (WHERE n = 2), 0)::BIGINT AS match_2,
  coalesce(sum(m) FILTER (WHERE n = 3), 0)::BIGINT AS match_3, coalesce(sum(m) FILTER (WHERE n = 4), 0)::BIGINT AS match_4,
  greatest(len(p), 0)::BIGINT AS total_1, greatest(len(p) - 1, 0)::BIGINT AS total_2,
  greatest(len(p) - 2, 0)::BIGINT AS total_3, greatest(len(p) - 3, 0)::BIGINT AS total_4
FROM sc LEFT JOIN m ON sc.item_id = m.item_id AND sc.system = m.system
GROUP BY sc.item_id, sc.system, p, r"""

CORPUS_BLEU_SQL = f"""
WITH s AS (SELECT system, sum(pred_len) AS c, sum(ref_len) AS r, count(*) AS pairs,
             sum(match_1) AS m1, sum(match_2) AS m2, sum(match_3) AS m3, sum(match_4) AS m4,
             sum(total_1) AS t1, sum(total_2) AS t2, sum(total_3) AS t3, sum(total_4) AS t4
           FROM ({SEGMENT_STATS_SQL}) GROUP BY system),
q AS (SELECT *, CASE WHEN t1 > 0 THEN m1 / t1 ELSE 0 END AS p1, CASE WHEN t2 > 0 THEN m2 / t2 ELSE 0 END AS p2,
             CASE WHEN t3 > 0 THEN m3 / t3 ELSE 0 END AS p3, CASE WHEN t4 > 0 THEN m4 / t4 ELSE 0 END AS p4,
             CASE WHEN c > r THEN 1.0 WHEN c > 0 THEN exp(1 - r / c) ELSE 0.0 END AS bp FROM s)
SELECT system,
  CASE WHEN m1 = 0 OR m2 = 0 OR m3 = 0 OR m4 = 0 OR c = 0 THEN 0.0
       ELSE bp * exp((ln(p1) + ln(p2) + ln(p3) + ln(p4)) / 4) END AS bleu,
  p1 AS precision_1, p2 AS precision_2, p3 AS precision_3, p4 AS precision_4, bp AS brevity_penalty,
  CASE WHEN r > 0 THEN c / r END AS length_ratio, c::BIGINT AS translation_length, r::BIGINT AS reference_length,
  pairs::BIGINT AS pairs
FROM q"""

COVERAGE_SQL = f"""
WITH known AS (SELECT DISTINCT item_id FROM test_rows),
h AS (SELECT hy.*, k.item_id IS NOT NULL AS known FROM hypotheses hy LEFT JOIN known k ON hy.item_id = k.item_id),
cur AS (SELECT * FROM h WHERE known
        QUALIFY row_number() OVER (PARTITION BY item_id, system ORDER BY attempt DESC, generated_at DESC, hyp_id DESC) = 1),
per AS (SELECT system, count(*) AS covered, count(*) FILTER (WHERE {sql_blank('translated')}) AS empty_output,
               count(*) FILTER (WHERE attempt > 1) AS retried FROM cur GROUP BY system),
orph AS (SELECT system, count(*) FILTER (WHERE NOT known) AS orphan_rows FROM h GROUP BY system),
items AS (SELECT count(*) AS items FROM test_rows)
SELECT o.system, items, coalesce(covered, 0) AS covered, items - coalesce(covered, 0) AS missing,
  coalesce(empty_output, 0) AS empty_output, coalesce(retried, 0) AS retried, orphan_rows
FROM orph o LEFT JOIN per p ON o.system = p.system CROSS JOIN items"""
