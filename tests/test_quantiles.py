"""Tests that distributed quantiles and ranks match NumPy and pandas regardless of partitioning."""

from fractions import Fraction

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from scoreloom.operators.quantiles import exact_quantiles
from scoreloom.operators.ranking import (
    with_approximate_ranks,
    with_average_ranks,
    with_position,
)
from scoreloom.operators.value_counts import count_values
from scoreloom.runtime import create_small_dataframe
from tests.compare import to_pandas

DECILES = [Fraction(i, 10) for i in range(11)]
CELL_STRATEGY = st.one_of(
    st.none(), st.sampled_from([-1.0, 0.0, 2.5]), st.floats(-1e12, 1e12)
)
TABLE_STRATEGY = st.lists(
    st.tuples(CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY), min_size=1, max_size=60
)
COLUMN_NAMES = ["a", "b", "c"]
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def create_spark_and_pandas_dfs(spark, data, num_partitions):
    rows = [(row_id, *row) for row_id, row in enumerate(data)]
    spark_df = create_small_dataframe(
        spark, rows, "id int, a double, b double, c double"
    ).repartition(num_partitions)
    return spark_df, pd.DataFrame(data, columns=COLUMN_NAMES, dtype=float)


@few_examples
@given(cells=TABLE_STRATEGY, partitions=st.integers(1, 5), fill=st.booleans())
@example(
    cells=[(1.0, 7.0, None), (2.0, 7.0, None), (4.0, None, None), (None, 9.0, None)],
    partitions=2,
    fill=True,
)
def test_deciles_match_pandas(spark, cells, partitions, fill):
    spark_df, pandas_df = create_spark_and_pandas_dfs(spark, cells, partitions)
    pandas_df = (pandas_df.fillna(pandas_df.median()) if fill else pandas_df).dropna(
        axis="columns", how="all"
    )
    quantiles = exact_quantiles(
        count_values(spark_df, COLUMN_NAMES), DECILES, fill_missing=fill
    )
    assert list(quantiles) == list(pandas_df)
    for name, values in pandas_df.items():
        expected = values.quantile(np.arange(11) / 10)
        np.testing.assert_allclose(
            quantiles[name].values, expected, atol=1e-12 * values.abs().max()
        )


def test_deciles_with_adjacent_floats_and_extreme_magnitudes(spark):
    df = spark.range(50_001).selectExpr(
        "1e6 + id * pow(2, -33) AS dense",
        "(id % 2 * 2 - 1) * pow(10, id / 100 - 250) AS wide",
    )
    quantiles = exact_quantiles(count_values(df, df.columns), DECILES)
    for name, values in to_pandas(df).items():
        assert list(quantiles[name].values) == sorted(values)[::5000]


@few_examples
@given(cells=TABLE_STRATEGY, partitions=st.integers(1, 5))
@example(
    cells=[(0.0, 1.0, None), (-0.0, 1.0, None), (None, 1.0, None), (-3.0, 0.5, None)],
    partitions=3,
)
def test_average_ranks_match_pandas(spark, cells, partitions):
    spark_df, pandas_df = create_spark_and_pandas_dfs(spark, cells, partitions)
    ranked_df = with_average_ranks(
        spark_df, {f"{name}_rank": col(name) for name in COLUMN_NAMES}
    )
    np.testing.assert_array_equal(
        to_pandas(ranked_df.orderBy("id").drop("id", *COLUMN_NAMES)), pandas_df.rank()
    )


def test_approximate_ranks_are_within_tolerance_and_preserve_order_and_ties(spark):
    num_rows = 30_000
    df = spark.range(num_rows).selectExpr(
        "double(if(id % 3 = 0, 500, hash(id) % 9000)) AS value"
    )
    ranked_pdf = to_pandas(
        with_approximate_ranks(df, {"estimate": col("value")})
    ).sort_values("value")
    assert (
        ranked_pdf.estimate - ranked_pdf.value.rank()
    ).abs().max() <= 0.005 * num_rows
    assert ranked_pdf.estimate.is_monotonic_increasing
    assert ranked_pdf.groupby("value").estimate.nunique().max() == 1


def test_group_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(5000).selectExpr("least(id % 5, 2) AS team", "hash(id) AS value")
    positions_pdf = to_pandas(with_position(df, ["team"], [desc("value")]))
    values_by_team = positions_pdf.groupby("team").value
    assert (positions_pdf.position == values_by_team.rank(ascending=False) - 1).all()
    assert (positions_pdf.group_size == values_by_team.transform("size")).all()
