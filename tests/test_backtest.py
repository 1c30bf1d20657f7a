"""Tests for point-in-time ledger replay (no look-ahead) and customer migration between risk bands."""

import numpy as np
import pandas as pd
from pytest import approx

from scoreloom.models.predictors import predict
from scoreloom.operators.features import clean_transactions, customer_features
from scoreloom.operators.running_history import with_prior_statistics
from scoreloom.plans.backtest import MIGRATION, MOVES, compute_band_migration
from scoreloom.queries import scoring, scoring_sql
from scoreloom.queries.feed_sql import MERGED_LEDGER, REFRESHED_HISTORY
from scoreloom.schema import CUSTOMER_ID, CUSTOMER_STATS, ROW_ORDER, RAW_TXN_TIME
from tests import made_up
from tests.compare import (
    assert_same_rows,
    run_sql_to_pandas,
    run_sql_to_arrow,
    to_pandas,
    collect_sorted_tuples,
)


def test_prior_statistics_use_only_strictly_earlier_rows(spark):
    days_and_amounts = [(4, 1.0), (1, None), (2, 1e9 + 2), (2, 1e9 + 4), (3, 1e9 + 6)]
    rows = [
        {CUSTOMER_ID: "c", RAW_TXN_TIME: f"2025-01-0{day} 00:00:00", "amount": amount}
        for day, amount in days_and_amounts
    ]
    ledger_df = made_up.create_input_df(
        spark,
        "payment_txns",
        made_up.with_row_order([*rows, {CUSTOMER_ID: "c", "amount": 50.0}]),
    )
    assert collect_sorted_tuples(
        with_prior_statistics(clean_transactions(ledger_df)).select(
            ROW_ORDER, *CUSTOMER_STATS
        )
    ) == [
        (3, 3e9 + 12, 1e9 + 4, 3, approx(2)),
        (6, None, None, None, None),
        (9, 0, None, 0, 0),
        (12, 0, None, 0, 0),
        (15, 2e9 + 6, 1e9 + 3, 2, approx(2**0.5)),
    ]


def test_replay_handles_hot_key_across_range_partitions(spark, made_up_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    replayed_df = scoring.replay_ledger_job(spark, made_up_dir)
    assert_same_rows(
        replayed_df, run_sql_to_arrow(scoring_sql.REPLAYED_PAYMENTS, made_up_dir)
    )


def test_band_migration_matches_full_rescoring_of_both_ledgers(
    spark, tables, made_up_dir, workspace
):
    with workspace.models.versions("logistic").committing() as invalid_model_path:
        spark.range(1).write.parquet(invalid_model_path)
    for _ in range(2):
        scores = to_pandas(
            compute_band_migration(
                tables.ledger(), tables.read("txn_feed"), tables.labels(), workspace
            )
        )
    assert list(scores) == [
        CUSTOMER_ID,
        *(
            f"{state}_{metric}"
            for state in ("old", "new")
            for metric in ("probability", "score", "band")
        ),
    ]
    assert workspace.models.versions("logistic").version() == 2

    merged_rows = run_sql_to_arrow(
        f"FROM ({MERGED_LEDGER}) ORDER BY origin DESC, origin_id", made_up_dir
    ).to_pylist()
    ledgers = {
        "old": tables.ledger(),
        "new": made_up.create_input_df(
            spark, "payment_txns", made_up.with_row_order(merged_rows)
        ),
    }
    model = workspace.models.load("logistic")
    scores = scores.set_index(CUSTOMER_ID).sort_index()
    expected_risks = {
        state: to_pandas(
            predict(model, customer_features(clean_transactions(ledger_df)), "risk")
        )
        .set_index(CUSTOMER_ID)
        .risk
        for state, ledger_df in ledgers.items()
    }
    np.testing.assert_allclose(
        scores[["old_probability", "new_probability"]],
        pd.DataFrame(expected_risks),
        rtol=1e-9,
    )
    assert pd.isna(scores.new_band["steady"]) and pd.isna(
        scores.old_band["only without an id"]
    )

    history = run_sql_to_pandas(REFRESHED_HISTORY, made_up_dir)
    untouched_scores = scores.loc[
        history.customer_id[history.history_status == "untouched"]
    ]
    assert untouched_scores.old_probability.equals(untouched_scores.new_probability)
    transitions = to_pandas(
        *workspace.tables(MIGRATION).read_all({MOVES: None})
    ).fillna("")
    band_cols = ["old_band", "new_band"]
    assert (
        transitions.set_index(band_cols).customers.to_dict()
        == scores[band_cols].fillna("").value_counts().to_dict()
    )
