"""Tests for gradient-boosted trees: parity with Spark ML and training overhead."""

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel
from scoreloom.models.learners import PROBABILITIES, Boosted
from scoreloom.models.predictors import predict
from scoreloom.models.preprocessor import VECTOR
from scoreloom.operators.splits import count_classes
from scoreloom.runtime import materialize
from scoreloom.schema import LABEL
from tests.compare import column

ROWS, WIDTH, ONE_HOT = 1500, 306, (4, 300)
TREE_PARAMS = {
    "featuresCol": VECTOR,
    "maxIter": 4,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "maxBins": 255,
}


@pytest.fixture(scope="module")
def vectors(spark):
    """Build dense and sparse vectors of two numeric and two one-hot features (one nullable, one high-cardinality)."""
    rng, rows = np.random.default_rng(3), []
    for key in range(ROWS):
        values, category = np.zeros(WIDTH), rng.integers(5)
        values[:2] = rng.normal(), rng.integers(-3, 4)
        values[2:6] = np.arange(4) == category
        values[rng.choice([6, 100, 305])] = 1
        amount = float(
            values[0] ** 2 + values[1] * values[3] - 2 * values[305] + rng.normal()
        )
        vector = (
            Vectors.dense(values)
            if key % 3
            else Vectors.sparse(WIDTH, {i: x for i, x in enumerate(values) if x})
        )
        rows.append(
            (key, vector, amount, int(category * 9 + rng.integers(30)), int(amount > 1))
        )
    df = spark.sparkContext.parallelize(rows, 2).toDF(
        ["key", VECTOR, "amount", "days", LABEL]
    )
    return materialize(df)


def collect_predictions(stages, df) -> list[float]:
    return column(
        predict(PipelineModel(stages), df, "found").select("key", "found"),
        "found",
        "key",
    )


def count_jobs(spark, action: Callable[[], object]) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_classifier_matches_spark_ml(vectors):
    class_counts = count_classes(vectors)
    _, stages = Boosted.fit_grid(
        [Boosted(2), Boosted(4, 0.05)], vectors, class_counts, WIDTH, ONE_HOT
    )
    estimator = GBTClassifier(
        labelCol=LABEL, weightCol="weight", stepSize=0.05, **TREE_PARAMS
    )
    reference_model = estimator.fit(
        vectors.withColumn("weight", class_counts.balancing_weight())
    ).setProbabilityCol(PROBABILITIES)
    np.testing.assert_allclose(
        collect_predictions(stages, vectors),
        collect_predictions([reference_model], vectors),
        rtol=1e-9,
    )


def test_python_tree_wrappers_are_created_lazily(vectors, monkeypatch):
    init_calls = []
    original_init = DecisionTreeRegressionModel.__init__
    monkeypatch.setattr(
        DecisionTreeRegressionModel,
        "__init__",
        lambda *args: init_calls.append(original_init(*args)),
    )
    _, (classifier,) = Boosted.fit_grid(
        [Boosted(1), Boosted(2)], vectors, count_classes(vectors), WIDTH, ONE_HOT
    )
    ((regressor,),) = Boosted(1).fit_regressors(
        vectors, ["amount"], ROWS, WIDTH, ONE_HOT
    )
    assert not init_calls
    assert (len(classifier.trees), len(regressor.trees), len(init_calls)) == (2, 1, 3)
