"""Tests for features, aggregates and loan targets, using hand-computed results for seven transactions."""

import pytest
from pytest import approx

from scoreloom.operators import features, loans
from scoreloom.operators.columns import (
    ensure_columns,
    numeric_columns,
    select_features,
    text_columns,
)
from scoreloom.operators.enrichment import Enrichment
from scoreloom.operators.value_counts import count_values
from scoreloom.schema import (
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ROW_ORDER,
    RAW_TXN_TIME,
)
from tests import made_up
from tests.compare import assert_same_rows, column, collect_sorted_tuples

COLUMNS = (CUSTOMER_ID, "amount", RAW_TXN_TIME, "product_category")
ROWS = [
    ("A", 100.0, "2024-01-01 23:00:00", "airtime"),
    ("A", 300.0, "2024-01-03 01:00:00", "tv"),
    ("A", -50.0, "2024-01-02 12:00:00", None),
    ("B", 20.0, "2024-01-10 00:00:00", "airtime"),
    ("C", -10.0, "2024-01-05 06:00:00", "tv"),
    ("D", None, "2024-01-08 00:00:00", "data"),
    (None, 5.0, "2024-01-04 00:00:00", None),
]


@pytest.fixture
def transactions(spark):
    rows = made_up.with_row_order(dict(zip(COLUMNS, row, strict=True)) for row in ROWS)
    return features.clean_transactions(
        made_up.create_input_df(spark, "payment_txns", reversed(rows))
    )


def test_customer_history(transactions):
    assert collect_sorted_tuples(features.customer_history(transactions)) == [
        ("A", 350.0, approx(116.666667), 3, approx(175.594229)),
        ("B", 20.0, 20.0, 1, 0.0),
        ("C", -10.0, -10.0, 1, 0.0),
        ("D", 0.0, None, 0, 0.0),
    ]


def test_null_customer_id_yields_null_statistics(transactions):
    enriched_df = features.enrich(transactions)
    assert column(enriched_df, "count_txn", ROW_ORDER) == [3, 3, 3, 1, 1, 0, None]
    assert column(enriched_df, "txn_hour", ROW_ORDER) == [23, 1, 12, 0, 6, 0, 0]


def test_last_non_null_value_per_column_follows_file_order(transactions):
    customer = (
        features.customer_features(transactions).filter("customer_id = 'A'").first()
    )
    assert (customer.amount, customer.product_category, customer.txn_day) == (
        -50.0,
        "tv",
        2,
    )


def test_last_non_null_prunes_rows_before_sorting(spark, monkeypatch):
    agg_inputs = []
    original_per_customer = features.per_customer
    monkeypatch.setattr(
        features,
        "per_customer",
        lambda df, *aggs: agg_inputs.append(df) or original_per_customer(df, *aggs),
    )
    input_df = spark.range(3001).selectExpr(
        f"nullif(id, 3000) AS {ROW_ORDER}",
        f"string(id div 1000) AS {CUSTOMER_ID}",
        "if(id < 1500, string(id), NULL) AS memo",
    )
    assert collect_sorted_tuples(
        features.last_non_null_per_customer(input_df, ["memo"])
    ) == [("0", "999"), ("1", "1499"), ("2", None), ("3", None)]
    assert agg_inputs[-1].count() < 10


def test_aggregating_enriched_rows_matches_aggregating_raw_rows(tables):
    processed_df = features.enrich_with_labels(tables.transactions(), tables.labels())
    assert_same_rows(
        features.aggregate_processed_by_customer(processed_df), tables.customers()
    )


def test_value_counts_without_join_match_enriched_counts(tables):
    joined_df = features.enrich_with_labels(tables.transactions(), tables.labels())
    exact_cols = [name for name in NUMERIC_FEATURES if name != features.AMOUNT_STDDEV]
    weighted_counts = (
        Enrichment.of(tables.transactions())
        .with_labels(tables.labels())
        .count_features(label=LABEL)
    )
    results = (
        weighted_counts.only(exact_cols),
        count_values(joined_df, exact_cols, label=LABEL),
    )
    assert_same_rows(
        *(
            counts.table.select(counts.name().alias("name"), "number", "rows", "bad")
            for counts in results
        )
    )


def test_loan_targets_use_positive_payments_but_training_keeps_negative_rows(
    transactions,
):
    assert collect_sorted_tuples(loans.compute_loan_targets(transactions)) == [
        ("A", 400.0, 1),
        ("B", 20.0, 0),
    ]
    assert column(loans.with_loan_targets(transactions), "amount", ROW_ORDER) == [
        100.0,
        300.0,
        -50.0,
        20.0,
    ]


def test_select_features_is_idempotent(transactions):
    features_df = select_features(transactions, ROW_ORDER)
    assert features_df.columns == [ROW_ORDER, *FEATURES]
    assert_same_rows(select_features(features_df, ROW_ORDER), features_df)


def test_columns_by_type(transactions):
    df = ensure_columns(
        transactions.select(CUSTOMER_ID, "txn_time", "amount"),
        {"amount": "string", "extra": "int"},
    )
    assert (numeric_columns(df), text_columns(df)) == (
        ["amount", "extra"],
        [CUSTOMER_ID],
    )
