"""Tests that lookup joins match regular joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from scoreloom.operators import joins, sieve
from scoreloom.operators.enrichment import Enrichment
from scoreloom.operators.joins import hot_keys, skew_safe_join
from scoreloom.schema import LABEL
from tests.compare import assert_same_rows, get_physical_plan

NUM_ROWS = 120_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(4000).selectExpr("id AS key", "id * 2 AS found")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, nothing_is_small, how):
    assert_same_rows(
        skew_safe_join(rows, table, "key", how), rows.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_prefilters_large_lookup_with_semi_join(
    spark, table, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    small_df = spark.range(20).selectExpr("id", "nullif(id % 10 * 700, 0) AS key")
    joined_df = skew_safe_join(small_df, table, "key", how)
    assert "LeftSemi" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(joined_df, small_df.join(table, "key", how))


def test_hot_key_is_distributed_across_partitions(
    rows, table, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    partition_counts_df = (
        skew_safe_join(rows, table, "key")
        .groupBy(spark_partition_id())
        .agg(count("id").alias("rows"))
    )
    assert hot_keys(rows, "key") == [7]
    assert partition_counts_df.agg(F.max("rows")).first()[0] < NUM_ROWS / 6


def test_hot_keys_detects_all_keys_that_would_fill_a_partition(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    df = spark.range(70_000).selectExpr("if(id < 60000, id % 600, id) AS key")
    assert hot_keys(df, "key") == []
    configure("spark.sql.shuffle.partitions", 400)
    assert sorted(hot_keys(df, "key")) == list(range(600))


@pytest.mark.parametrize(
    ("words", "most_passing"), [(sieve.SIEVE_WORDS, 0.62), (1, 0.67)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    rows, table, nothing_is_small, monkeypatch, words, most_passing
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    candidates_df, unmatched_df = sieve.Sieve.of(table, "key").split(rows)
    assert (
        NUM_ROWS - unmatched_df.count()
        == candidates_df.count()
        < most_passing * NUM_ROWS
    )
    assert_same_rows(
        sieve.filter_by_keys(rows, table, "key"), rows.filter("key < 4000")
    )


def test_uses_sort_merge_join_only_when_lookup_is_too_large_to_hash(
    rows, table, nothing_is_small, monkeypatch
):
    hash_join_df = skew_safe_join(rows, table, "key")
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 1)
    sort_merge_join_df = skew_safe_join(rows, table, "key")
    assert "Sort" not in get_physical_plan(hash_join_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_join_df)
    assert_same_rows(hash_join_df, sort_merge_join_df)


def test_labelled_features_are_listed_without_sorting(tables, nothing_is_small):
    labelled_features = (
        Enrichment.of(tables.transactions())
        .with_labels(tables.labels())
        .list_features(label=LABEL)
    )
    assert "Sort" not in get_physical_plan(labelled_features.table)
