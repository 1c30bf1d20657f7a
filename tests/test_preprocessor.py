"""Tests for the preprocessor's feature vector values, vector layout and model persistence."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pytest import approx

from scoreloom.models.preprocessor import VECTOR, Preprocessor, PreprocessorModel
from scoreloom.operators.categories import MAX_INLINE_VALUES
from scoreloom.runtime import materialize, create_small_dataframe
from scoreloom.schema import CATEGORICAL_FEATURES, CUSTOMER_ID, NUMERIC_FEATURES
from tests import made_up
from tests.compare import column


def vectors(model, df, order_by) -> list[list[float]]:
    return [
        vector.toArray().tolist()
        for vector in column(model.transform(df), VECTOR, order_by)
    ]


def test_omits_missing_features_for_single_raw_row(spark):
    payment = {
        "amount": 60.0,
        "txn_value": 60.0,
        **dict.fromkeys(CATEGORICAL_FEATURES, "1"),
    }
    df = made_up.create_input_df(spark, "payment_txns", [payment])
    assert vectors(Preprocessor().fit(df), df, "amount") == [
        [0, 0, 1, 1, 1, 1, 1, 1, 1]
    ]


def test_imputation_scaling_and_unseen_categories(spark):
    schema = "id int, x double, kind string"
    training_rows = [
        (0, 1.0, "b"),
        (1, 2.0, "b"),
        (2, 3.0, "a"),
        (3, 4.0, "a"),
        (4, None, ""),
    ]
    model = Preprocessor(numericCols=["x"], categoricalCols=["kind"]).fit(
        create_small_dataframe(spark, training_rows, schema)
    )
    scaling = model.scalings["x"]
    assert (scaling.fill, scaling.mean, scaling.scale) == approx((2.5, 2.5, 1.0))
    inference_df = create_small_dataframe(
        spark, [(0, 12.5, ""), (1, float("nan"), None), (2, None, "B")], schema
    )
    assert vectors(model, inference_df, "id") == [
        [10, 1, 0, 0],
        [0, 0, 1, 0],
        [0, 0, 0, 0],
    ]


def test_large_vocabulary_round_trips_without_inlining(spark, tmp_path):
    vocab_size = MAX_INLINE_VALUES + 44
    df = spark.range(vocab_size).selectExpr("id", "format_string('%04d', id) AS kind")
    Preprocessor(numericCols=[], categoricalCols=["kind"]).fit(df).save(
        str(tmp_path / "model")
    )
    model = PreprocessorModel.load(str(tmp_path / "model"))
    assert model.vocabularies["kind"].values is None
    np.testing.assert_array_equal(vectors(model, df, "id"), np.eye(vocab_size))


def test_pipeline_with_woe_and_scaled_features_round_trips(spark, tables, tmp_path):
    customers_df = materialize(tables.customers())
    fitted_pipeline = Pipeline(
        stages=[Preprocessor(woeCols=NUMERIC_FEATURES[:-1], ivThreshold=0.0)]
    ).fit(customers_df)
    fitted_pipeline.save(str(tmp_path / "model"))
    loaded_pipeline = PipelineModel.load(str(tmp_path / "model"))

    preprocessor = loaded_pipeline.stages[0]
    assert (list(preprocessor.selected), list(preprocessor.scalings)) == (
        list(NUMERIC_FEATURES[:-1]),
        ["txn_year"],
    )
    assert column(preprocessor.layout(spark), "slot", "slot") == list(
        range(preprocessor.width)
    )
    assert vectors(loaded_pipeline, customers_df, CUSTOMER_ID) == vectors(
        fitted_pipeline, customers_df, CUSTOMER_ID
    )
