"""Tests for model metrics against hand-calculated values and a brute-force pairwise reference."""

import pytest
from pytest import approx

from scoreloom.operators.metrics import (
    approximate_roc_auc,
    classification_metrics,
    regression_metrics,
    roc_auc,
)
from scoreloom.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import column, to_pandas, collect_sorted_tuples


@pytest.fixture
def scored(spark):
    runs = {
        "a": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
        "b": [(0, 0.1), (1, 0.2)],
        "c": [(1, 0.7)],
    }
    rows = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    return create_small_dataframe(
        spark, rows, "run string, is_high_risk int, probability double"
    )


def test_threshold_is_inclusive_and_zero_division_returns_zero(scored):
    metrics_df = classification_metrics(scored, ["run"]).select(
        "run", "accuracy", "precision", "recall", "f1"
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("a", 0.75, approx(2 / 3), 1, 0.8),
        ("b", 0.5, 0, 0, 0),
        ("c", 1, 1, 1, 1),
    ]


@pytest.mark.parametrize("area", [roc_auc, approximate_roc_auc])
def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(scored, area):
    assert column(area(scored, ["run"]), "roc_auc", "run") == [0.875, 1.0, None]


@pytest.mark.parametrize(
    ("area", "tolerance"), [(roc_auc, 1e-12), (approximate_roc_auc, 0.005)]
)
def test_roc_auc_with_wide_and_narrow_probability_ranges_across_partitions(
    spark, configure, area, tolerance
):
    configure("spark.sql.adaptive.enabled", False)
    predictions_df = spark.range(6000).selectExpr(
        "id % 2 AS run",
        "int(id % 3 = 0) AS is_high_risk",
        "0.1 + (pmod(hash(id), 500) + 200 * is_high_risk) * if(run = 0, 1e-3, 1e-12) AS probability",
    )
    expected = [
        brute_force.roc_area(run.is_high_risk, run.probability)
        for _, run in to_pandas(predictions_df).groupby("run")
    ]
    assert column(area(predictions_df, ["run"]), "roc_auc", "run") == approx(
        expected, abs=tolerance
    )


def test_regression_metrics_with_constant_targets_and_missing_values(spark):
    runs = {
        "a": [(1, 1), (2, 2), (3, 4), (None, 1), (1, float("nan"))],
        "b": [(0.1, 0.1)] * 3,
        "c": [(5, 6)] * 2,
    }
    rows = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    metrics_df = regression_metrics(
        create_small_dataframe(
            spark, rows, "run string, actual double, predicted double"
        ),
        ["run"],
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("a", 3, approx(1 / 3), approx(0.5)),
        ("b", 3, 0, 1),
        ("c", 2, 1, 0),
    ]
