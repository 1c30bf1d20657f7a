"""Tests that holdout splits have an exact size and are independent of input order and partitioning."""

import math

import pytest

from scoreloom.operators import splits
from scoreloom.queries.features import holdout_split
from scoreloom.schema import CUSTOMER_ID
from tests.compare import column, to_pandas


def collect_holdout_ids(df) -> list:
    return column(
        df.where(splits.assign_holdout_split(df, "id") == splits.TEST), "id", "id"
    )


@pytest.mark.parametrize("size", [0, 1, 2, 15, 16])
def test_holdout_size_is_one_fifth_rounded_up(spark, size):
    assert len(collect_holdout_ids(spark.range(size))) == math.ceil(size / 5)


def test_holdout_is_unbiased_and_independent_of_partitioning(spark):
    holdout_ids = collect_holdout_ids(spark.range(0, 4000, 1, 1))
    assert holdout_ids == collect_holdout_ids(spark.range(3999, -1, -1, 7))
    assert 0.45 < sum(row_id < 2000 for row_id in holdout_ids) / len(holdout_ids) < 0.55


def test_holdout_size_is_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(splits, "DRAW_BITS", 3)
    assert len(collect_holdout_ids(spark.range(501))) == 101


def test_each_customer_is_assigned_to_exactly_one_split(spark, tables, made_up_dir):
    splits_pdf = to_pandas(holdout_split(spark, made_up_dir))
    assert sorted(splits_pdf[CUSTOMER_ID]) == sorted(
        to_pandas(tables.ledger())[CUSTOMER_ID].dropna().unique()
    )
    assert (splits_pdf.side == splits.TEST).sum() == math.ceil(len(splits_pdf) / 5)


def test_stratified_folds_assign_remainders_and_small_classes_to_first_folds(spark):
    df = spark.range(10).selectExpr("id", "int(id >= 7) AS label")
    folds_df = splits.with_stratified_folds(df, label="label", order="id")
    assert column(folds_df, "fold", "id") == [0, 0, 1, 1, 2, 3, 4, 0, 1, 2]
