"""Tests for the toxicity classifier chain on held-out documents. All texts, including toxic ones, are synthetic."""

import random

import numpy as np
import pytest
from pytest import approx

from scoreloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from scoreloom.llm.toxicity import (
    CATEGORY_SEEDS,
    ChainSettings,
    ClassifierChain,
    LabelModel,
    out_of_fold_probabilities,
)
from scoreloom.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import to_pandas, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_toxic_text,
)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)


def test_logistic_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    labels = (rng.random(300) < sigmoid(features @ rng.normal(0, 3, 12))).astype(int)
    train_mask = np.arange(300) < 250
    intercept, weights = fit_logistic(
        to_sparse_rows(features), labels, train_mask, penalty=0.1
    )
    optimum = brute_force.fit_logistic_regression(
        features[train_mask], labels[train_mask], c=10.0
    )
    assert sigmoid(intercept + features @ weights) == approx(
        brute_force.predict_probabilities(features, optimum), abs=1e-3
    )


def test_out_of_fold_probabilities_do_not_leak_labels():
    one_hot_features = to_sparse_rows(np.eye(60))
    labels = np.arange(60) % 2
    assert out_of_fold_probabilities(
        one_hot_features, labels, np.arange(60) % 3, 0.01
    ) == approx(0.5, abs=0.01)


def test_later_classifiers_use_earlier_probabilities_as_features(spark):
    chain = ClassifierChain(
        ("rude$",),
        (LabelModel("first", -2.0, [3.0]), LabelModel("second", -4.0, [0.0, 8.0])),
    )
    first_probabilities = sigmoid(np.array([-2 + 3 * np.log(9), -2]))
    predictions = to_pandas(
        chain.predict(
            create_documents_df(spark, [(1, "RUDE!" + " x" * 9), (2, "prude")])
        ).orderBy("doc_id")
    )
    assert list(predictions.first_probability) == approx(first_probabilities)
    assert list(predictions.second_probability) == approx(
        sigmoid(8 * first_probabilities - 4)
    ) and list(predictions.is_toxic) == [True, False]


def test_classifies_holdout_documents_and_edge_cases(spark, tmp_path):
    rng = random.Random(10)
    rows = [
        (
            doc_id,
            (generate_text if doc_id % 4 else generate_toxic_text)(
                rng, rng.randint(10, 120)
            ),
        )
        for doc_id in range(900)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)),
        (0, 1),
        (601, None),
        (None, 1),
        (5000, 1),
    ]
    edge_case_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 200_000) + " idiot"], start=1000
        ),
        (None, "idiot"),
        rows[1],
    ]
    docs_df = create_documents_df(spark, rows + edge_case_rows)
    labels = create_documents_df(spark, labels, "doc_id long, toxic int")
    ClassifierChain.fit(docs_df, labels, seeds=CATEGORY_SEEDS).save(
        spark, str(tmp_path / "chain.json")
    )

    chain = ClassifierChain.load(spark, str(tmp_path / "chain.json"))
    assert [len(model.weights) - len(chain.terms) for model in chain.links] == [
        0,
        1,
        2,
        3,
    ]
    predictions = to_pandas(chain.predict(docs_df)).set_index("doc_id").sort_index()
    holdout = predictions.loc[600:899]
    assert (
        len(predictions) == len(rows) + len(edge_case_rows) - 1
        and not predictions.is_toxic.loc[1000:].any()
    )
    assert (holdout.is_toxic == (holdout.index % 4 == 0)).mean() > 0.98
    is_insult = ["idiot" in text or "moron" in text for _, text in rows[600:]]
    assert ((holdout.insult_probability > 0.5) == is_insult).mean() > 0.95


def test_learns_custom_categories_and_unseen_inflections_from_capped_sample(spark):
    rng = random.Random(11)
    label_rows = [
        (doc_id, doc_id % 3 == 0, doc_id % 3 == 0 or doc_id % 5 == 0)
        for doc_id in range(600)
    ]
    rows = [
        (
            doc_id,
            generate_text(rng, 30)
            + f" smash{doc_id}" * is_threat
            + " dolt" * (doc_id % 5 == 0),
        )
        for doc_id, is_threat, _ in label_rows
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = create_small_dataframe(
        spark, label_rows, "doc_id long, threat boolean, toxic boolean"
    )
    chain = ClassifierChain.fit(
        docs_df,
        labels_df,
        ["threat", "toxic"],
        settings=ChainSettings(max_rows=150, max_terms=10),
    )
    assert len(chain.terms) == 10
    assert (
        collect_sorted_tuples(
            chain.predict(docs_df).selectExpr(
                "doc_id", "threat_probability > 0.5 AS threat", "is_toxic"
            )
        )
        == label_rows
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_predicts_that_class(spark, label):
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    chain = ClassifierChain.fit(
        docs_df, docs_df.selectExpr("doc_id", f"{label} AS toxic")
    )
    assert collect_sorted_tuples(
        chain.predict(docs_df).select("is_toxic").distinct()
    ) == [(bool(label),)]
