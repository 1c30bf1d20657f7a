"""Tests for the feature vector representations used to train and save tree models."""

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import rand

from scoreloom.models.preprocessor import MAX_DENSE_WIDTH, VECTOR, PreprocessorModel
from scoreloom.operators.categories import Vocabulary
from scoreloom.operators.scaling import ScalingParams
from scoreloom.operators.value_counts import count_correlated_values, count_values
from scoreloom.runtime import SEED, materialize, create_small_dataframe
from tests.compare import get_physical_plan

SCALINGS = {"amount": ScalingParams(1.0, 2.0, 5.0)}


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1.0, "0", "a"),
        (None, "29", None),
        (-3.0, "unseen", "b"),
        (float("nan"), None, "a"),
    ]
    return materialize(
        create_small_dataframe(
            spark, values, "amount double, product string, channel string"
        )
    )


def build_preprocessor(scalings: dict, num_products: int) -> PreprocessorModel:
    vocabularies = {
        "product": Vocabulary(
            num_products, "7", [str(index) for index in range(num_products)]
        ),
        "channel": Vocabulary(1, "a", ["a"]),
    }
    return PreprocessorModel(
        {}, scalings, vocabularies if num_products else {}, 0.0
    )._set(outputCol=VECTOR)


def vectors(model: PreprocessorModel, df) -> list:
    encoded_df = model.transform(df)
    assert encoded_df.columns == [*df.columns, VECTOR]
    return [row[VECTOR] for row in encoded_df.orderBy("product").collect()]


@pytest.mark.parametrize(
    "scalings, products", [(SCALINGS, 30), ({}, 30), (SCALINGS, 0)]
)
def test_dense_vectors_match_default_and_array_encodings(rows, scalings, products):
    model = build_preprocessor(scalings, products)
    dense = vectors(model.for_trees(), rows)
    assert {type(vector) for vector in dense} == {DenseVector}
    assert [list(vector) for vector in dense] == [
        list(vector.toArray()) for vector in vectors(model, rows)
    ]
    arrays = [row[VECTOR] for row in model.as_arrays(rows).orderBy("product").collect()]
    assert [
        list(np.bincount(indices, values, model.width)) for indices, values in arrays
    ] == list(map(list, dense))


def test_original_and_wide_preprocessors_keep_sparse_output(rows):
    original = build_preprocessor(SCALINGS, 30)
    original.for_trees()
    for model in (original, build_preprocessor(SCALINGS, MAX_DENSE_WIDTH).for_trees()):
        assert {type(vector) for vector in vectors(model, rows)} == {SparseVector}


def test_save_and_load_preserves_dense_output(rows, tmp_path):
    build_preprocessor(SCALINGS, 30).for_trees().save(str(tmp_path / "encoding"))
    loaded = PreprocessorModel.load(str(tmp_path / "encoding"))
    assert {type(vector) for vector in vectors(loaded, rows)} == {DenseVector}


def test_sampling_filter_is_pushed_below_encoding(rows):
    plan = get_physical_plan(
        build_preprocessor(SCALINGS, 30).as_arrays(rows).filter(rand(SEED) < 0.5)
    )
    assert plan.index("Project") < plan.index("Filter")


def test_as_fields_returns_scaled_values_and_category_indices(rows):
    encoded_rows = (
        build_preprocessor(SCALINGS, 30).as_fields(rows).orderBy("product").collect()
    )
    assert [tuple(row[VECTOR]) for row in encoded_rows] == [
        (2.0, 8, 31),
        (0.0, 1, 31),
        (2.0, 30, 31),
        (-2.0, -1, -1),
    ]


def test_grouped_value_counts_match_per_column_counts(rows):
    duplicated_df = rows.union(rows)
    string_cols = ["product", "channel"]
    grouped = count_correlated_values(duplicated_df, [["amount"]], [string_cols])
    per_column = count_values(duplicated_df, ["amount"], string_cols)
    assert grouped.series == per_column.series
    assert sorted(grouped.table.collect(), key=str) == sorted(
        per_column.table.collect(), key=str
    )
