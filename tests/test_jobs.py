"""Tests for end-to-end job results, saved outputs and logs. Small grids and few trees keep the tests fast."""

import gzip
import math

import pytest
from pytest import approx
from scoreloom.models.predictors import predict
from scoreloom.operators.features import aggregate_processed_by_customer
from scoreloom.operators.splits import assign_holdout_split
from scoreloom.plans.profile import profile_ledger, read_section
from scoreloom.queries import features_sql, profiling_sql, segments
from scoreloom.queries.scoring_sql import ENRICHED_REQUESTS
from scoreloom.schema import LABEL
from tests.compare import assert_same_rows, run_sql_to_arrow, collect_sorted_tuples


def test_prepare_job_enriches_rows_and_labels_by_segment(spark, made_up_dir):
    processed_df = segments.prepare_job(spark, made_up_dir)
    enriched_df = processed_df.drop("segment", LABEL)
    assert_same_rows(
        enriched_df,
        run_sql_to_arrow(features_sql.ENRICHED_TRANSACTIONS, made_up_dir).select(
            enriched_df.columns
        ),
    )
    labels = collect_sorted_tuples(processed_df.select("segment", LABEL).distinct())
    assert [segment for segment, _ in labels] == [None, 0, 1, 2]
    assert labels[0] == (None, 0) and sum(label for _, label in labels) == 1


def test_profile_sections_match_reference_sql(tables, made_up_dir, workspace):
    profile_ledger(tables.ledger(), workspace)
    sql_by_section = {
        "preview_rows": profiling_sql.FIRST_ROWS,
        "profile_columns": profiling_sql.COLUMN_OVERVIEW,
        "profile_describe": profiling_sql.NUMERIC_SUMMARY,
        "profile_histogram": profiling_sql.HISTOGRAMS,
        "profile_box": profiling_sql.BOX_PLOTS,
        "profile_value_counts": profiling_sql.VALUE_COUNTS,
        "profile_cardinality": profiling_sql.DISTINCT_COUNTS,
        "profile_correlation": profiling_sql.CORRELATIONS,
        "iqr_fences": profiling_sql.FENCES,
    }
    for name, sql in sql_by_section.items():
        assert_same_rows(
            read_section(workspace, name), run_sql_to_arrow(sql, made_up_dir)
        )
