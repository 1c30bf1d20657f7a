"""Incremental updates of the stored ledger and its derived tables from the daily feed."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some, when

from scoreloom.operators.features import (
    amount_statistics,
    clean_transactions,
    customer_history,
    per_customer,
)
from scoreloom.operators.rfm import MEASURES, measure_rfm
from scoreloom.operators.segments import Segmentation
from scoreloom.operators.sieve import filter_by_keys
from scoreloom.runtime import materialize, scratch_scope
from scoreloom.schema import CUSTOMER_ID
from scoreloom.sources.ledger import BATCH, OPENING, StoredLedger
from scoreloom.sources.stored import WriterProgress
from scoreloom.sources.workspace import Workspace

MAX_INCREMENTS = 3
HISTORY_STATUS = "history_status"
WRITER = "ledger"


def pending_increments(
    feed: DataFrame, ledger: StoredLedger, increments: int = MAX_INCREMENTS
) -> Iterator[DataFrame]:
    """Yield unapplied feed records, even those of previously seen batches, in at most ``increments`` batch ranges."""
    pending_df = materialize(ledger.unapplied(feed))
    first_batch, last_batch = pending_df.agg(F.min(BATCH), F.max(BATCH)).first()
    if first_batch is not None:
        step = math.ceil((last_batch - first_batch + 1) / increments)
        for start in range(first_batch, last_batch + 1, step):
            yield pending_df.filter(col(BATCH).between(start, start + step - 1))


def merge_feed(
    raw_df: DataFrame,
    feed: DataFrame,
    workspace: Workspace,
    increments: int = MAX_INCREMENTS,
) -> DataFrame:
    """Upsert the feed into the stored ledger and return the ledger. The first run initializes it from ``raw_df``.

    Each increment is atomic. On a restart or replay, only the records that are still missing are applied.
    """
    workspace.ledger.open(raw_df)
    for increment in pending_increments(feed, workspace.ledger, increments):
        workspace.ledger.apply(increment)
    return workspace.ledger.read()


def refresh_history(
    raw_df: DataFrame,
    feed: DataFrame,
    workspace: Workspace,
    increments: int = MAX_INCREMENTS,
) -> DataFrame:
    """Upsert the feed like ``merge_feed``, sync the customer history after each increment, and return the history.

    ``history_status`` is each customer's status relative to the initial ledger: 'new', 'touched' or 'untouched'.
    """
    workspace.ledger.open(raw_df)
    sync_history(workspace)
    for increment in pending_increments(feed, workspace.ledger, increments):
        workspace.ledger.apply(increment)
        sync_history(workspace)
    return workspace.history.read()


def sync_history(workspace: Workspace) -> None:
    """Sync the history with the ledger, upserting only the customers that changed since the last synced version."""
    ledger = workspace.ledger
    history = workspace.history
    if history.stored.last_step(WRITER) < 0:
        history.replace(
            customer_history(ledger.opening()).withColumn(
                HISTORY_STATUS, lit("untouched")
            ),
            WriterProgress(WRITER, 0),
        )
    synced_version = history.stored.last_step(WRITER)
    ledger_version = ledger.version()
    if synced_version < ledger_version:
        with scratch_scope(workspace.spark):
            history.upsert(
                recompute_changed_customers(ledger, synced_version),
                WriterProgress(WRITER, ledger_version),
                deleted="is_gone",
            )


def recompute_changed_customers(ledger: StoredLedger, after_version: int) -> DataFrame:
    """Recompute the history of customers who own or previously owned a transaction delivered after ``after_version``.

    Their statistics are fully recomputed because removing a restated amount from a running variance is not exact.
    No other customer's rows are aggregated. ``is_gone`` flags customers with no remaining transactions.
    """
    ledger_df = ledger.all_rows().select(CUSTOMER_ID, "amount", "origin", "outdated")
    is_initial = col("origin") == OPENING
    is_current = ~col("outdated")
    status = when(~some(is_initial), "new").when(
        some(is_initial != is_current), "touched"
    )
    return per_customer(
        filter_by_keys(
            ledger_df,
            ledger.affected_customers(after_version),
            CUSTOMER_ID,
            key_source=ledger.holders(),
        ),
        *amount_statistics(when(is_current, col("amount"))),
        status.otherwise("untouched").alias(HISTORY_STATUS),
        (~some(is_current)).alias("is_gone"),
    )


def compare_segments(
    old_rfm_df: DataFrame, new_raw_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign customers to the saved segments using both their old RFM metrics and those from newer transactions."""
    segmentation = Segmentation.from_table(workspace.segmentation.read())

    def assign_segments(rfm_df: DataFrame, output_col: str) -> DataFrame:
        return segmentation.assign(
            rfm_df.filter(col("recency").isNotNull())
        ).withColumnRenamed("segment", output_col)

    old_segments = assign_segments(old_rfm_df, "old_segment").select(
        CUSTOMER_ID, "old_segment"
    )
    new_segments = assign_segments(
        measure_rfm(clean_transactions(new_raw_df)), "new_segment"
    ).select(CUSTOMER_ID, *MEASURES, "new_segment")
    return old_segments.join(new_segments, CUSTOMER_ID, "full")
