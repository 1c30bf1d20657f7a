"""Tests for the PCA rotation applied before fitting logistic regression."""

import time
from functools import partial

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, rand

from scoreloom.models import learners
from scoreloom.models.preprocessor import VECTOR
from scoreloom.runtime import run_concurrently


def test_pca_fits_run_sequentially_across_concurrent_folds(spark, monkeypatch):
    events, original_fit = [], PCA._fit

    def fit_spy(*args):
        events.append("start")
        time.sleep(0.3)
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(PCA, "_fit", fit_spy)
    vectors_df = spark.range(20, numPartitions=1).select(
        array_to_vector(array(rand(1), rand(2))).alias(VECTOR)
    )
    run_concurrently(spark, [partial(learners._fit_rotation, vectors_df, 2)] * 3)
    assert events == ["start", "end"] * 3
