"""Streaming jobs for transactions. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.numbers import finite_or_null
from scoreloom.operators.features import (
    amount_statistics,
    clean_transactions,
    per_customer,
)
from scoreloom.operators.outliers import Fences, fit_fences, classify_outlier
from scoreloom.operators.value_counts import count_values
from scoreloom.schema import CUSTOMER_ID, TXN_TIME, TRANSACTION_ID, to_ddl
from scoreloom.sources.ledger import DELIVERY
from scoreloom.sources.stored import WriterProgress
from scoreloom.sources.workspace import Workspace
from scoreloom.streaming.batches import publish_batches, create_stream_writer
from scoreloom.streaming.copies import deduplicate_by_key

ALERTS_TABLE = "outlier_alerts"
ALERT_TYPES = {
    DELIVERY: "bigint",
    TRANSACTION_ID: "string",
    CUSTOMER_ID: "string",
    "amount": "double",
    "direction": "string",
    "beyond_usual": "boolean",
}


def maintain_history(
    transactions: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Build and incrementally update the workspace's customer history from a stream of raw transactions.

    The history holds each customer's amount statistics, ``frequency`` and ``latest_time``. Running aggregates are kept
    in Spark's state store, and each micro-batch upserts only the customers that changed.
    """
    customer_stats = per_customer(
        clean_transactions(transactions),
        *amount_statistics(),
        count(TXN_TIME).alias("frequency"),
        F.max(TXN_TIME).alias("latest_time"),
    )

    def write_batch(updates: DataFrame, progress: WriterProgress) -> None:
        if progress.step == 0:
            workspace.history.replace(updates, progress)
        elif workspace.history.stored.last_step(progress.writer) < 0:
            raise RuntimeError(
                "Another job has replaced the history that this stream maintains."
            )
        else:
            workspace.history.upsert(updates, progress)

    return publish_batches(
        customer_stats,
        workspace,
        "history",
        write_batch,
        interval,
        output_mode="update",
    )


def fit_amount_fences(transactions: DataFrame) -> Fences | None:
    """Fit outlier fences to the transaction amounts, or return None if there are no amounts."""
    return fit_fences(count_values(transactions, ["amount"])).get("amount")


def alert_on_outliers(
    deliveries: DataFrame,
    fences: Fences | None,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per delivery whose amount is outside the coded fences. Only alerts are kept as state."""
    classified = deliveries.withColumns(
        classify_outlier(finite_or_null("amount"), fences)
    ).select(*ALERT_TYPES)
    alerts = deduplicate_by_key(
        classified.filter(col("direction").isNotNull()), DELIVERY
    )
    return create_stream_writer(alerts, workspace, ALERTS_TABLE, interval).start(
        f"{workspace.folder}/{ALERTS_TABLE}", "parquet"
    )


def read_alerts(workspace: Workspace) -> DataFrame:
    """Read all outlier alerts written so far."""
    return workspace.spark.read.schema(to_ddl(ALERT_TYPES)).parquet(
        f"{workspace.folder}/{ALERTS_TABLE}"
    )
