"""Vectorized gradient-boosted tree predictions match Spark ML's row-by-row predictions."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from scoreloom.models.derivation import build_feature_stages
from scoreloom.models.learners import PREDICTION, PROBABILITIES, constant
from scoreloom.models.predictors import predict, predict_each
from scoreloom.models.preprocessor import VECTOR, PreprocessorModel
from scoreloom.operators.categories import Vocabulary
from scoreloom.operators.scaling import ScalingParams
from scoreloom.plans.score import predict_loans
from scoreloom.runtime import materialize, create_small_dataframe
from scoreloom.schema import RawColumns
from tests.compare import get_physical_plan, to_pandas

SCHEMA = "amount double, product string, channel string, offer double, days double, label int"


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic rows that include null amounts and null or out-of-vocabulary categories."""
    rng, records = np.random.default_rng(11), []
    for i in range(1200):
        amount = float(rng.integers(-9, 9))
        product = int(rng.integers(5))
        channel = int(rng.integers(3))
        offer = amount * product + 7.0 * channel + rng.normal()
        days = amount**2 - 9.0 * product
        categories = ["a", "b", "c", "unseen", None][product], "xyz"[channel]
        records.append(
            (amount if i % 9 else None, *categories, offer, days, int(offer > 5))
        )
    return materialize(create_small_dataframe(spark, records, SCHEMA).coalesce(1))


@pytest.fixture(scope="module")
def encoding(spark):
    vocabularies = {
        "product": Vocabulary(3, "b", ["a", "b", "c"]),
        "channel": Vocabulary(2, "x", ["x", "y"]),
    }
    model = PreprocessorModel(
        {}, {"amount": ScalingParams(0.0, 2.0, 5.0)}, vocabularies, 0.0
    )
    return model._set(outputCol=VECTOR).for_trees()


def fit_pipeline(estimator, preprocessor, train_df) -> PipelineModel:
    return PipelineModel(
        [
            preprocessor,
            estimator.setPredictionCol(PREDICTION).fit(
                preprocessor.transform(train_df)
            ),
        ]
    )


@pytest.fixture(scope="module")
def models(encoding, rows):
    estimators = {
        "probability": GBTClassifier(maxIter=3),
        "raw_amount": GBTRegressor(labelCol="offer", maxIter=3),
        "raw_duration": GBTRegressor(labelCol="days", maxIter=2),
    }
    models = {
        output_col: fit_pipeline(estimator, encoding, rows)
        for output_col, estimator in estimators.items()
    }
    models["probability"].stages[-1].setProbabilityCol(PROBABILITIES)
    return models


def assert_equals_spark_ml(scored_df, models) -> None:
    for output_col, model in models.items():
        scored_df = predict(model, scored_df, f"expected_{output_col}")
    predictions = to_pandas(scored_df)
    for output_col in models:
        np.testing.assert_allclose(
            predictions[output_col],
            predictions[f"expected_{output_col}"],
            rtol=1e-12,
            equal_nan=False,
        )


def assert_single_arrow_eval(scored_df) -> None:
    plan = get_physical_plan(scored_df)
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_batch_predictions_match_spark_ml_including_at_split_thresholds(models, rows):
    threshold_df = rows.withColumn("amount", rows.amount + 0.5)
    scored_df = predict_each(models, materialize(rows.union(threshold_df)))
    assert scored_df.columns == [*rows.columns, *models]
    assert_single_arrow_eval(scored_df)
    assert_equals_spark_ml(scored_df, models)


def test_constant_single_leaf_and_deep_tree_models_match_spark_ml(encoding, rows):
    estimators = {
        f"depth_{depth}": GBTRegressor(labelCol="offer", maxIter=1, maxDepth=depth)
        for depth in (0, 7)
    }
    models = {
        output_col: fit_pipeline(estimator, encoding, rows)
        for output_col, estimator in estimators.items()
    }
    models["fixed"] = PipelineModel([encoding, *constant(2.0)])
    assert_equals_spark_ml(predict_each(models, rows), models)


def test_reloaded_models_predict_in_single_arrow_eval(models, rows, workspace):
    for name, model in zip(
        ("boosted", "loan_amount", "loan_duration"), models.values(), strict=True
    ):
        workspace.models.save(name, model)
    scored_df = workspace.models.predictors().predict(rows)
    assert_single_arrow_eval(scored_df)
    assert_equals_spark_ml(scored_df, models)


def test_predict_loans_scores_raw_rows_in_single_arrow_eval(models, rows, workspace):
    feature_stages = build_feature_stages(
        RawColumns(time="paid_at", customer="channel", amount="amount")
    )
    for target, output_col in (
        ("loan_amount", "raw_amount"),
        ("loan_duration", "raw_duration"),
    ):
        workspace.models.save(
            target, PipelineModel([*feature_stages, *models[output_col].stages])
        )
    scored_df = predict_loans(
        rows.selectExpr("*", "'2024-05-01T10:00:00Z' AS paid_at"), workspace
    )
    reference_models = {
        "predicted_amount": models["raw_amount"],
        "predicted_duration": models["raw_duration"],
    }
    assert_single_arrow_eval(scored_df)
    assert_equals_spark_ml(scored_df, reference_models)
