"""Each job against the DuckDB statement that states what it returns."""

import os

import pytest

from bitext.plans import audits, evaluation, prepare, profile, training, translation

from compare import assert_same, duck, spark_rows

CASES = [
    (prepare.prepare_domain_corpus, prepare.DOMAIN_PAIRS_SQL),
    (prepare.prepare_test_corpus, prepare.TEST_PAIRS_SQL),
    (prepare.normalize_splits, prepare.PREPARED_PAIRS_SQL),
    (prepare.prepare_corpus, prepare.PREPARED_PAIRS_SQL),
    (prepare.normalize_splits_nan_fill, prepare.PREPARED_PAIRS_NAN_FILLED_SQL),
    (prepare.cleanse_pairs, prepare.CLEANSED_PAIRS_SQL),
    (prepare.cleansing_report, prepare.CLEANSING_COUNTS_SQL),
    (prepare.quarantine_invalid_pairs, prepare.QUARANTINE_REASONS_SQL),
    (prepare.upsert_corpus_deliveries, prepare.LATEST_DELIVERIES_SQL),
    (prepare.prepare_current_corpus, prepare.CURRENT_PAIRS_SQL),
    (prepare.strip_quotes_job, prepare.QUOTE_VARIANTS_SQL),
    (prepare.export_splits_csv, prepare.EXPORTED_PAIRS_SQL),
    (profile.corpus_profile, profile.PROFILE_SQL),
    (profile.delivery_report, profile.DELIVERIES_SQL),
    (profile.split_overlap, profile.PAIR_OVERLAP_SQL),
    (profile.train_test_overlap, profile.SOURCE_OVERLAP_SQL),
    (training.training_prompts, training.TRAINING_PROMPTS_SQL),
    (training.truncation_report, training.TRUNCATION_SQL),
    (translation.inference_workload_by_category, translation.WORKLOAD_SQL),
    (evaluation.upsert_hypotheses_job, evaluation.CURRENT_OUTPUTS_SQL),
    (evaluation.tokenize_13a_job, evaluation.TOKENS_13A_SQL),
    (evaluation.bleu_segment_stats, evaluation.SEGMENT_STATS_SQL),
    (evaluation.corpus_bleu, evaluation.CORPUS_BLEU_SQL),
    (evaluation.translation_coverage, evaluation.COVERAGE_SQL),
    (audits.extra_text_audit, audits.EXTRA_TEXT_SQL),
    (audits.register_audit, audits.REGISTER_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{sf_dir} is absent")
    df = job(spark, sf_dir)
    cols = df.columns
    assert_same(spark_rows(df, cols), duck(sf_dir, sql, cols))
