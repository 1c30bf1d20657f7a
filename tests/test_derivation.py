"""Tests for ML pipelines that derive their features from raw transactions."""

import numpy as np
from pyspark.ml import Pipeline

from scoreloom.models.derivation import CustomerStatistics, TimeParts
from scoreloom.models.predictors import predict
from scoreloom.models.preprocessor import VECTOR, Preprocessor
from scoreloom.plans.score import predict_loans
from scoreloom.runtime import materialize
from scoreloom.schema import CUSTOMER_ID, RAW_TXN_TIME
from tests import made_up


def test_pipeline_encodes_single_raw_row_as_feature_vector(spark):
    row = {
        CUSTOMER_ID: "c",
        "amount": 250.0,
        RAW_TXN_TIME: "2024-05-06T07:08:09Z",
        "channel_id": "web",
    }
    raw_df = made_up.create_input_df(spark, "payment_txns", [row])
    (encoded,) = (
        Pipeline(stages=[TimeParts(), CustomerStatistics(), Preprocessor()])
        .fit(raw_df)
        .transform(raw_df)
        .collect()
    )
    assert (
        encoded.txn_hour,
        encoded.total_txn_amount,
        encoded.count_txn,
        encoded.std_txn_amount,
    ) == (7, 250, 1, 0)
    assert list(encoded[VECTOR]) == [0] * 9 + [1]
