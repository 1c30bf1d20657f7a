"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
from pytest import approx

from scoreloom.queries import (
    encoding,
    evaluation,
    evaluation_sql,
    evidence,
    features_sql,
    profiling,
    segments,
)
from scoreloom.queries.segments_sql import RFM_RANK_SCORE
from scoreloom.schema import CUSTOMER_ID, LABEL, NUMERIC_FEATURES, ROW_ORDER
from tests.compare import run_sql_to_pandas, to_pandas


def is_near_quantile(values, estimate: float, quantile: float) -> bool:
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=0)
    rank_tolerance = 0.001 * len(values) + 1
    min_rank = ((values < estimate) & ~is_equal).sum()
    max_rank = ((values < estimate) | is_equal).sum()
    return (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def test_approx_quantiles_within_tolerance(spark, made_up_dir):
    transactions = run_sql_to_pandas(features_sql.ENRICHED_TRANSACTIONS, made_up_dir)
    estimates = encoding.approx_quantiles(spark, made_up_dir).collect()
    assert len(estimates) == len(NUMERIC_FEATURES) * len(encoding.PERCENTILES)
    for feature, percentile, non_null_count, estimate in estimates:
        assert non_null_count == transactions[feature].count()
        assert is_near_quantile(
            transactions[feature].dropna(), estimate, percentile / 100
        )


def test_woe_bins_have_approximate_edges_and_exact_counts(spark, made_up_dir):
    transactions = run_sql_to_pandas(
        features_sql.EXPORTED_TRANSACTIONS, made_up_dir
    ).round({"std_txn_amount": 4})
    woe_table = to_pandas(evidence.approx_woe_table(spark, made_up_dir)).sort_values(
        "bin"
    )
    assert set(woe_table.feature) == set(NUMERIC_FEATURES)
    for feature, bins in woe_table.groupby("feature"):
        non_null_rows = transactions.dropna(subset=feature)
        values, edges = non_null_rows[feature], [
            bins.lower_edge.iloc[0],
            *bins.upper_edge,
        ]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        assert all(
            any(is_near_quantile(values, edge, decile / 10) for edge in edges)
            for decile in range(1, 10)
        )
        bin_indices = np.searchsorted(edges[1:-1], values)
        assert list(bins.total) == list(np.bincount(bin_indices))
        assert list(bins.bad) == list(np.bincount(bin_indices, non_null_rows[LABEL]))


def test_approx_cardinality_within_tolerance(spark, made_up_dir, empty_dir):
    ledger = run_sql_to_pandas(features_sql.FINITE_LEDGER, made_up_dir).drop(
        columns=ROW_ORDER
    )
    expected = [
        (name, values.count(), approx(values.nunique(), rel=0.05))
        for name, values in ledger.items()
    ]
    assert profiling.approx_cardinality(spark, made_up_dir).collect() == expected
    assert profiling.approx_cardinality(spark, empty_dir).collect() == [
        (name, 0, 0) for name in ledger
    ]


def test_approx_roc_auc_within_tolerance(spark, made_up_dir):
    exact = run_sql_to_pandas(evaluation_sql.ROC_AUC, made_up_dir).sort_values("run_id")
    estimated = to_pandas(evaluation.approx_roc_auc(spark, made_up_dir)).sort_values(
        "run_id"
    )
    np.testing.assert_allclose(estimated, exact, atol=0.005)


def test_approx_rfm_ranks_within_tolerance(spark, made_up_dir):
    exact = (
        run_sql_to_pandas(RFM_RANK_SCORE, made_up_dir)
        .set_index(CUSTOMER_ID)
        .sort_index()
    )
    estimated = (
        to_pandas(segments.approx_rfm_rank_score(spark, made_up_dir))
        .set_index(CUSTOMER_ID)
        .sort_index()
    )
    ranks = estimated.drop(columns="risk_score")
    np.testing.assert_allclose(ranks, exact[ranks.columns], atol=0.005 * len(exact) + 1)
    np.testing.assert_allclose(
        estimated.risk_score, ranks.sum(axis="columns", skipna=False)
    )
