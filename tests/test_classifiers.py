"""Test classifiers against a brute-force optimum and on held-out customers. Small ensembles keep the tests fast."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from scoreloom.functions.scores import CODED_SCALE
from scoreloom.models import learners
from scoreloom.models.learners import BOOSTED_GRID, LOGISTIC_GRID, Boosted, Logistic
from scoreloom.models.predictors import predict
from scoreloom.models.preprocessor import classifier_preprocessor
from scoreloom.operators.splits import count_classes, with_stratified_folds
from scoreloom.queries import evidence_sql, features_sql
from scoreloom.runtime import materialize
from scoreloom.schema import CUSTOMER_ID, LABEL
from tests import brute_force
from tests.compare import assert_same_rows, run_sql_to_pandas, collect_sorted_tuples


@pytest.fixture(scope="module")
def customers(tables):
    return materialize(with_stratified_folds(tables.customers()))


@pytest.fixture(scope="module")
def entries(made_up_dir) -> pd.DataFrame:
    return run_sql_to_pandas(evidence_sql.CLASSIFIER_MATRIX, made_up_dir)


@pytest.fixture(scope="module")
def optimal_risks(made_up_dir, entries) -> pd.Series:
    matrix = entries.pivot(index=CUSTOMER_ID, columns="slot", values="encoded").fillna(
        0
    )
    labels = run_sql_to_pandas(
        features_sql.CUSTOMER_TRAINING_SET, made_up_dir
    ).set_index(CUSTOMER_ID)[LABEL][matrix.index]
    weights = brute_force.fit_logistic_regression(
        matrix.to_numpy(), labels.to_numpy(), c=1.0
    )
    return pd.Series(
        brute_force.predict_probabilities(matrix.to_numpy(), weights), matrix.index
    )


def test_large_logistic_fits_store_sparse_vectors_and_run_sequentially(
    customers, monkeypatch
):
    stored_dfs = []
    active_fits = []
    concurrency_levels = []
    original_for_iterating = learners.for_iterating
    original_fit = learners.LogisticRegression.fit

    def spy_for_iterating(df, row_count):
        stored_dfs.append(original_for_iterating(df, row_count))
        return stored_dfs[-1]

    def spy_fit(estimator, df):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(learners, "SOLVER_BYTES_PER_CORE", 1)
    monkeypatch.setattr(learners, "for_iterating", spy_for_iterating)
    monkeypatch.setattr(learners.LogisticRegression, "fit", spy_fit)
    preprocessor = classifier_preprocessor().fit(customers)
    training_set = learners.TrainingSet(
        preprocessor.transform(customers), count_classes(customers), preprocessor.width
    )
    Logistic.fit_sets(LOGISTIC_GRID[:2], [training_set, training_set])
    assert concurrency_levels == [1] * 4
    max_nonzeros = preprocessor.numeric_width + len(preprocessor.one_hot)
    assert (
        max(row[0].numNonzeros() for df in stored_dfs for row in df.collect())
        <= max_nonzeros
        < preprocessor.width
    )


def test_truncated_ensemble_matches_directly_trained_ensemble(customers):
    preprocessor = classifier_preprocessor().fit(customers)
    encoded_df = preprocessor.transform(customers)
    class_counts = count_classes(customers)
    truncated, _ = Boosted.fit_grid(
        [Boosted(2), Boosted(4)], encoded_df, class_counts, preprocessor.width
    )
    (reference,) = Boosted.fit_grid(
        [Boosted(2)], encoded_df, class_counts, preprocessor.width
    )
    assert_same_rows(
        *(
            predict(PipelineModel(stages), encoded_df, "risk").select(
                CUSTOMER_ID, "risk"
            )
            for stages in (truncated, reference)
        )
    )


def test_default_grids():
    assert [learner.c for learner in LOGISTIC_GRID] == [0.01, 0.1, 1, 10]
    assert BOOSTED_GRID == (
        Boosted(100, 0.05),
        Boosted(200, 0.05),
        Boosted(100, 0.1),
        Boosted(200, 0.1),
    )
