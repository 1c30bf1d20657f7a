"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from scoreloom.queries import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    evidence,
    evidence_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
)
from scoreloom.runtime import run_concurrently
from tests.compare import assert_same_rows, run_sql_to_arrow

SQL_BY_QUERY = {
    features.parse_txn_times: features_sql.PARSED_TIMES,
    features.strict_time_check: features_sql.INVALID_PAYMENT_TIMES,
    features.ensure_feature_columns: features_sql.FEATURE_LAYOUT,
    features.customer_amount_stats: features_sql.CUSTOMER_AMOUNT_STATS,
    features.enrich_transactions: features_sql.ENRICHED_TRANSACTIONS,
    features.customer_last_known: features_sql.CUSTOMER_LAST_KNOWN,
    features.attach_risk_labels: features_sql.LABELLED_TRANSACTIONS,
    features.customer_training_set: features_sql.CUSTOMER_TRAINING_SET,
    features.loan_targets: features_sql.LOAN_TARGETS,
    features.loan_training_set: features_sql.LOAN_TRAINING_SET,
    features.export_processed_csv: features_sql.EXPORTED_TRANSACTIONS,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS,
    segments.customer_rfm: segments_sql.CUSTOMER_RFM,
    segments.rfm_rank_score: segments_sql.RFM_RANK_SCORE,
    segments.monthly_rfm_snapshots: segments_sql.MONTHLY_RFM,
    encoding.impute_median: encoding_sql.MEDIAN_FILLED,
    encoding.impute_mode: encoding_sql.MODE_FILLED,
    encoding.standardize_features: encoding_sql.Z_SCORES,
    encoding.one_hot_categories: encoding_sql.ONE_HOT_SLOTS,
    encoding.preprocessor_state: encoding_sql.PREPROCESSOR_STATE,
    encoding.preprocess_plain: encoding_sql.PLAIN_MATRIX,
    encoding.preprocess_requests: encoding_sql.REQUEST_MATRIX,
    evidence.quantile_bins: evidence_sql.QUANTILE_BINS,
    evidence.woe_table: evidence_sql.BIN_WOE,
    evidence.woe_categorical: evidence_sql.CATEGORY_WOE,
    evidence.iv_report: evidence_sql.IV_RANKING,
    evidence.iv_select_features: evidence_sql.SELECTED_FEATURES,
    evidence.fold_iv_stability: evidence_sql.IV_BY_FOLD,
    evidence.woe_encode_requests: evidence_sql.REQUEST_BIN_WOE,
    evidence.woe_encode_request_categories: evidence_sql.REQUEST_CATEGORY_WOE,
    evidence.preprocess_woe: evidence_sql.CLASSIFIER_MATRIX,
    evidence.request_drift: evidence_sql.REQUEST_DRIFT,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.run_results_log: evaluation_sql.RUN_LOG,
    evaluation.score_cutoff_sweep: evaluation_sql.CUTOFF_SWEEP,
    evaluation.risk_band_report: evaluation_sql.RISK_BAND_REPORT,
    evaluation.champion_challenger: evaluation_sql.BASELINE_COMPARISON,
    scoring.validate_requests: scoring_sql.VALIDATED_REQUESTS,
    scoring.request_features: scoring_sql.REQUEST_FEATURES,
    scoring.unknown_customers: scoring_sql.UNKNOWN_CUSTOMERS,
    scoring.credit_scores: scoring_sql.CREDIT_SCORES,
    scoring.scoring_responses: scoring_sql.SCORING_RESPONSES,
    scoring.score_fallback_job: scoring_sql.FALLBACK_RESULTS,
    scoring.scorecard_requests: scoring_sql.SCORECARD_RESULTS,
    scoring.scorecard_portfolio: scoring_sql.SCORECARD_PORTFOLIO,
    scoring.score_contributions: scoring_sql.SCORE_CONTRIBUTIONS,
    scoring.replay_ledger_job: scoring_sql.REPLAYED_PAYMENTS,
    profiling.preview_rows: profiling_sql.FIRST_ROWS,
    profiling.profile_columns: profiling_sql.COLUMN_OVERVIEW,
    profiling.profile_describe: profiling_sql.NUMERIC_SUMMARY,
    profiling.profile_duplicates: profiling_sql.DUPLICATE_COUNTS,
    profiling.profile_histogram: profiling_sql.HISTOGRAMS,
    profiling.profile_box: profiling_sql.BOX_PLOTS,
    profiling.profile_value_counts: profiling_sql.VALUE_COUNTS,
    profiling.profile_cardinality: profiling_sql.DISTINCT_COUNTS,
    profiling.profile_correlation: profiling_sql.CORRELATIONS,
    profiling.iqr_fences: profiling_sql.FENCES,
    profiling.iqr_outliers: profiling_sql.OUTLIERS,
    profiling.profile_job: profiling_sql.PROFILE_SUMMARY,
    feed.merge_txn_feed: feed_sql.MERGED_LEDGER,
    feed.refresh_customer_history: feed_sql.REFRESHED_HISTORY,
}
QUERIES_WITH_LARGE_JOINS = (
    features.enrich_transactions,
    features.loan_training_set,
    segments.rfm_rank_score,
    evaluation.champion_challenger,
    scoring.scorecard_requests,
    feed.refresh_customer_history,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_synthetic_and_empty_tables(
    spark, sample_dir, made_up_dir, empty_dir, query
):
    data_dirs = (sample_dir, made_up_dir, empty_dir)
    results = run_concurrently(
        spark,
        [
            lambda data_dir=data_dir: query(spark, data_dir).toArrow()
            for data_dir in data_dirs
        ],
    )
    for data_dir, result in zip(data_dirs, results, strict=True):
        assert_same_rows(result, run_sql_to_arrow(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_JOINS)
def test_matches_sql_with_broadcast_joins_disabled(
    spark, made_up_dir, nothing_is_small, query
):
    assert_same_rows(
        query(spark, made_up_dir), run_sql_to_arrow(SQL_BY_QUERY[query], made_up_dir)
    )
