"""Tests for reports on small synthetic tables against hand-calculated results."""

from math import log, nan, sqrt

import pytest
from pytest import approx

from scoreloom.operators.drift import population_stability
from scoreloom.operators.value_counts import count_values
from scoreloom.queries import evaluation, evidence, features, profiling, segments
from scoreloom.schema import CUSTOMER_ID, INPUT_TABLES, LABEL, RAW_TXN_TIME
from tests import made_up
from tests.compare import collect_sorted_tuples

# The sorted amounts are -20, 1, 2, 3, 4, 4, 6, 9, 40, so the quartiles are 2, 4 and 6. One row is duplicated.
PAYMENTS = [
    ("a", 1.0, 2.0, "promo", "2024-01-10 12:00:00"),
    ("b", 2.0, 6.0, "promo", "2024-01-31 18:00:00"),
    ("a", 3.0, 4.0, "7", "2024-03-01 00:00:00"),
    *[("c", 4.0, None, "", None)] * 2,
    *(("d", amount, None, None, None) for amount in (6.0, 9.0, 40.0, -20.0, nan)),
]
# On the default scale, risk probabilities of 0.2, 0.5, 0.95 and 0.99 map to scores of 850, 812, 600 and 481.
PREDICTIONS = [
    (1, "a", 0.95),
    (1, "b", 0.95),
    (1, "c", 0.5),
    (1, "d", 0.5),
    (1, "c", nan),
    (1, "stranger", 0.5),
]
PREDICTIONS += [(2, "a", 0.2), (2, "a", 0.99), (2, "b", 0.5), (2, "c", 0.2)]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query and collects the selected columns as sorted tuples."""
    payment_cols = (
        CUSTOMER_ID,
        "amount",
        "txn_value",
        "pricing_strategy",
        RAW_TXN_TIME,
    )
    prediction_cols = INPUT_TABLES["past_predictions"]
    tables = {
        "payment_txns": made_up.with_row_order(
            dict(zip(payment_cols, row, strict=True)) for row in PAYMENTS
        )[::-1],
        "risk_labels": [
            {CUSTOMER_ID: customer_id, LABEL: int(customer_id == "a")}
            for customer_id in "abcd"
        ],
        "past_predictions": [
            dict(zip(prediction_cols, (i, *row), strict=False))
            for i, row in enumerate(PREDICTIONS)
        ],
        "model_runs": [
            {"run_id": 1},
            {"run_id": 2, "baseline_run_id": 1},
            {"run_id": 3, "baseline_run_id": 1},
        ],
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda query, *columns, where="true": collect_sorted_tuples(
        query(spark, data_dir).filter(where).select(*columns or "*")
    )


def test_preview(report):
    assert report(profiling.preview_rows, "place", "amount") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_column_overview(report):
    assert report(profiling.profile_columns, where="column_no IN (3, 9)") == [
        ("amount", 3, "double", "numeric", 10, 9, 1, 0.1),
        ("pricing_strategy", 9, "string", "text", 10, 5, 5, 0.5),
    ]


def test_summary_statistics(report):
    assert report(
        profiling.profile_describe, where="column_name != 'country_code'"
    ) == [
        approx(("amount", 9, 49 / 9, sqrt((2163 - 49**2 / 9) / 8), -20, 2, 4, 6, 40)),
        ("fraud_result", 0, *[None] * 7),
        ("pricing_strategy", 1, 7, None, 7, 7, 7, 7, 7),
        approx(("txn_value", 3, 4, 2, 2, 3, 4, 5, 6)),
    ]


def test_duplicates(report):
    assert report(profiling.profile_duplicates) == [(10, 9, 1, 1)]


def test_histogram(report):
    histogram = report(profiling.profile_histogram, where="column_name = 'amount'")
    bin_counts = {0: 1, 10: 1, 11: 2, 12: 2, 13: 1, 14: 1, 29: 1}
    assert histogram == [
        ("amount", i, 2 * i - 20, 2 * i - 18, bin_counts.get(i, 0)) for i in range(30)
    ]


def test_value_counts_and_cardinality(report):
    value_counts = report(
        profiling.profile_value_counts, "place", "category", "value_count"
    )
    assert value_counts == [(1, "", 2), (2, "promo", 2), (3, "7", 1)]
    assert report(profiling.profile_cardinality, where="distinct_count > 0") == [
        ("pricing_strategy", 3)
    ]


def test_correlation(report):
    assert report(profiling.profile_correlation, where="column_a = 'amount'") == [
        ("amount", "amount", 9, 1),
        ("amount", "pricing_strategy", 1, None),
        ("amount", "txn_value", 3, approx(0.5)),
    ]


def test_box_plot_iqr_fences_and_outliers(report):
    amount_filter = "column_name = 'amount'"
    assert report(profiling.profile_box, where=amount_filter) == [
        ("amount", 2, 4, 6, 1, 9, 1, 1)
    ]
    fences = report(profiling.iqr_fences, where=amount_filter)
    assert fences == [
        ("amount", "coded", 2, 6, -4, 8, 3),
        ("amount", "usual", 2, 6, -4, 12, 2),
    ]
    outliers = report(profiling.iqr_outliers, "observed", "direction", "beyond_usual")
    assert outliers == [(-20, "low", True), (9, "high", False), (40, "high", True)]


def test_profile_job_summary(report):
    columns = (
        "null_count",
        "distinct_count",
        "duplicate_rows",
        "median",
        "outlier_count",
    )
    assert report(profiling.profile_job, *columns, where="column_name = 'amount'") == [
        (1, 8, 1, 4, 3)
    ]


def test_monthly_snapshots(report):
    assert report(segments.monthly_rfm_snapshots) == [
        ("2024-01", "a", 22, 1, 1),
        ("2024-01", "b", 1, 1, 2),
        ("2024-03", "a", 1, 2, 4),
        ("2024-03", "b", 30, 1, 2),
    ]


def test_class_weights(report):
    assert report(features.class_weights) == [
        ("a", 1, 2),
        *((customer_id, 0, approx(2 / 3)) for customer_id in "bcd"),
    ]


def test_score_cutoffs_and_risk_bands(report):
    sweep = report(evaluation.score_cutoff_sweep, where="run_id = 1")
    assert sweep == [(1, 600, 4, 1, 1, 0.25, 0), (1, 812, 2, 0, 0.5, 0, 1)]
    bands = report(evaluation.risk_band_report, where="run_id = 1")
    assert bands == [
        (1, "Medium Risk", 2, 0.5, 0.95, 600, 1, 0.5),
        (1, "Very Low Risk", 2, 0.5, 0.5, 812, 0, 0),
    ]


def test_champion_challenger_comparison(report):
    assert report(evaluation.champion_challenger) == [
        (2, 1, 3, 1, 0.75, 1, 2),
        (3, 1, 0, None, None, 0, 0),
    ]


def test_information_value_with_each_fold_held_out(report):
    # Fold 0 contains 'a' (the only high-risk customer) and 'b'. When 'a' is included, its total of 4 gets its own bin.
    stability = report(
        evidence.fold_iv_stability, where="feature = 'total_txn_amount' AND fold < 2"
    )
    perfect_separation_iv = (1 - 1e-6) * log(1e6) + 2 * (0.5 - 1e-6) * log(0.5e6)
    assert [row[2:] for row in stability] == [
        (2, 10, 0, False),
        (3, 10, approx(perfect_separation_iv), True),
    ]


def test_population_stability_index(spark):
    training_df = spark.range(100).selectExpr(
        "int(id < 5) AS flag", "2024 AS year", "id AS steady", "id % 2 AS coin"
    )
    inference_df = spark.range(100).selectExpr(
        "1 AS flag", "2025 AS year", "id AS steady", "int(id < 25) AS coin"
    )
    drift_df = population_stability(
        *(count_values(df, df.columns) for df in (training_df, inference_df))
    )
    assert collect_sorted_tuples(drift_df) == [
        ("coin", 100, 0, approx(0.25 * log(3))),
        ("flag", 100, 0, approx((0.95 - 1e-6) * log(0.95e6) + 0.95 * log(20))),
        ("steady", 100, 0, 0),
        ("year", 100, 100, approx(2 * (1 - 1e-6) * log(1e6))),
    ]
