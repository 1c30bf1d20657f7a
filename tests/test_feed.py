"""Tests that merging the feed gives the same result regardless of delivery order or job interruptions."""

from dataclasses import replace

import pytest

from scoreloom.operators import joins
from scoreloom.plans import feed
from scoreloom.queries.feed_sql import MERGED_LEDGER, REFRESHED_HISTORY
from scoreloom.schema import CUSTOMER_ID
from scoreloom.sources import ledger as ledger_module
from scoreloom.sources.ledger import StoredLedger
from scoreloom.sources.stored import KeyedTable
from scoreloom.sources.workspace import Workspace
from tests import made_up
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql_to_arrow,
    collect_sorted_tuples,
)


def test_merge_handles_out_of_order_and_replayed_batches(
    tables, made_up_dir, workspace
):
    feed_df = tables.read("txn_feed")
    feed.merge_feed(
        tables.ledger(), feed_df.filter("batch_no > 3"), workspace, increments=1
    )
    workspace.ledger.upsert(feed_df.filter("batch_no = 5"))
    feed.merge_feed(tables.ledger(), feed_df, workspace, increments=2)

    version = workspace.ledger.version()
    assert_same_rows(
        feed.merge_feed(tables.ledger(), feed_df, workspace),
        run_sql_to_arrow(MERGED_LEDGER, made_up_dir),
    )
    assert workspace.ledger.version() == version


def test_refresh_recovers_from_failure_between_ledger_and_history_writes(
    tables, made_up_dir, workspace, monkeypatch
):
    def failing_upsert(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        feed.refresh_history(
            tables.ledger(), tables.read("txn_feed"), workspace, increments=2
        )
    assert collect_sorted_tuples(
        workspace.history.read().select(feed.HISTORY_STATUS).distinct()
    ) == [("untouched",)]

    history_df = feed.refresh_history(
        tables.ledger(), tables.read("txn_feed"), workspace, increments=1
    )
    assert_same_rows(history_df, run_sql_to_arrow(REFRESHED_HISTORY, made_up_dir))


def test_late_rows_in_existing_batches_are_applied_across_compaction(
    tables, made_up_dir, workspace, monkeypatch
):
    monkeypatch.setattr(
        Workspace,
        "ledger",
        StoredLedger(replace(workspace.table("ledger"), max_parts=2)),
    )
    feed_df = tables.read("txn_feed")
    for arrival_filter in (
        "delivery_id % 3 = 2",
        "delivery_id % 3 > 0",
        "true",
        "true",
    ):
        history_df = feed.refresh_history(
            tables.ledger(), feed_df.filter(arrival_filter), workspace, increments=1
        )
    assert_same_rows(history_df, run_sql_to_arrow(REFRESHED_HISTORY, made_up_dir))
    assert_same_rows(
        workspace.ledger.read(), run_sql_to_arrow(MERGED_LEDGER, made_up_dir)
    )
    assert (workspace.ledger.version(), len(workspace.ledger.stored.current())) == (
        3,
        2,
    )


def test_only_affected_customers_are_aggregated_and_written(
    spark, tables, workspace, nothing_is_small, monkeypatch
):
    aggregated_ids = []
    original_per_customer = feed.per_customer

    def spy_per_customer(df, *aggs):
        aggregated_ids.extend(collect_sorted_tuples(df.select(CUSTOMER_ID)))
        return original_per_customer(df, *aggs)

    monkeypatch.setattr(feed, "per_customer", spy_per_customer)
    reassigned_txn = {
        "delivery_id": 1,
        "batch_no": 1,
        "transaction_id": "again",
        CUSTOMER_ID: "newcomer",
        "amount": 2.0,
    }
    feed.refresh_history(
        tables.ledger(),
        made_up.create_input_df(spark, "txn_feed", [reassigned_txn]),
        workspace,
    )
    assert aggregated_ids == [("newcomer",), *[("steady",)] * 3]
    written_df = spark.read.parquet(workspace.history.stored.latest())
    assert collect_sorted_tuples(written_df.select(CUSTOMER_ID, "_deleted")) == [
        ("newcomer", False),
        ("steady", True),
    ]


def test_refresh_preparation_does_not_broadcast_key_filters(
    tables, workspace, nothing_is_small, monkeypatch
):
    feed.merge_feed(tables.ledger(), tables.read("txn_feed"), workspace, increments=1)
    plans = []

    def capture_plan(action):
        return lambda df, *args: plans.append(get_physical_plan(df)) or action(
            df, *args
        )

    monkeypatch.setattr(joins, "hot_keys", capture_plan(joins.hot_keys))
    monkeypatch.setattr(
        ledger_module, "materialize", capture_plan(ledger_module.materialize)
    )
    feed.recompute_changed_customers(workspace.ledger, 0)
    assert len(plans) == 4
    assert not any("Broadcast" in plan for plan in plans)
