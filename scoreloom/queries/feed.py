"""Incremental updates to the stored ledger and customer history from the daily feed."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.feed import merge_feed, refresh_history
from scoreloom.queries.tables import Tables
from scoreloom.sources.workspace import Workspace


def merge_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the entire feed into the stored ledger and return the result."""
    tables = Tables(spark, data_dir)
    return merge_feed(
        tables.ledger(), tables.read("txn_feed"), Workspace.fresh(spark, "ledger")
    )


def refresh_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored customer history from the entire feed, marking each customer as new, touched or untouched."""
    tables = Tables(spark, data_dir)
    return refresh_history(
        tables.ledger(), tables.read("txn_feed"), Workspace.fresh(spark, "history")
    )
