"""Tests for credit scores, risk bands, responses and rule-based fallback predictors."""

from math import nan

from pyspark.sql.functions import col, lit

from scoreloom.functions.scores import (
    DOCUMENTED_SCALE,
    credit_score,
    response_fields,
    risk_band,
    risk_fields,
)
from scoreloom.models.predictors import AmountRulePredictors
from scoreloom.runtime import create_small_dataframe
from tests.compare import column, collect_sorted_tuples


def test_scores_on_default_and_documented_scales(spark):
    expected = [
        (0.0, 0, 850, "Very Low Risk", 850),
        (0.05, 0, 850, "Very Low Risk", 600),
        (0.5, 0, 812, "Very Low Risk", 388),
        (0.6, 1, 783, "Very Low Risk", 358),
        (0.8, 1, 712, "Low Risk", 300),
        (0.95, 1, 600, "Medium Risk", 300),
        (0.99, 1, 481, "High Risk", 300),
        (1.0, 1, 300, "Very High Risk", 300),
    ]
    risks_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "risk double"
    )
    fields = risk_fields(col("risk")) | {
        "documented": credit_score(col("risk"), DOCUMENTED_SCALE)
    }
    assert collect_sorted_tuples(risks_df.withColumns(fields)) == expected


def test_invalid_probability_returns_null_score_and_band(spark):
    risks_df = create_small_dataframe(spark, zip([None, nan, -0.1, 1.1]), "risk double")
    score = credit_score(col("risk"))
    assert (
        collect_sorted_tuples(
            risks_df.select(score.alias("score"), risk_band(score).alias("band"))
        )
        == [(None, None)] * 4
    )


def test_risk_band_lower_bound_is_inclusive(spark):
    scores_df = create_small_dataframe(
        spark, zip([449, 450, 549, 550, 649, 650, 749, 750]), "score int"
    )
    bands = column(
        scores_df.withColumn("band", risk_band(col("score"))), "band", "score"
    )
    assert bands == [
        "Very High Risk",
        *["High Risk"] * 2,
        *["Medium Risk"] * 2,
        *["Low Risk"] * 2,
        "Very Low Risk",
    ]


def test_response_rounds_half_to_even_and_flags_on_unrounded_risk(spark):
    fields = response_fields(lit(0.50004), lit(-0.125), lit(2.5))
    assert collect_sorted_tuples(spark.range(1).withColumns(fields).drop("id")) == [
        (0.5, 1, 812, "Very Low Risk", -0.12, 2)
    ]


def test_amount_rule_predictors(spark):
    requests_df = create_small_dataframe(
        spark, enumerate([100.0, 50_000.0, None, 2e19]), "id int, amount double"
    )
    assert collect_sorted_tuples(AmountRulePredictors().respond(requests_df, "id")) == [
        (0, 0.02, 0.02, 0, 850, "Very Low Risk", 80.0, 80, True, None),
        (1, 0.99, 0.99, 1, 481, "High Risk", 40_000.0, 40_000, True, None),
        (2, 0.01, 0.01, 0, 850, "Very Low Risk", 100.0, 100, True, None),
        (3, 0.99, 0.99, 1, 481, "High Risk", 1.6e19, None, True, "bad_offer"),
    ]
