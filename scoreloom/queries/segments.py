"""Queries for recency, frequency and monetary value (RFM), behavioural segments and the proxy label."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import rfm, segments
from scoreloom.operators.metrics import classification_metrics
from scoreloom.plans.feed import compare_segments, merge_feed
from scoreloom.plans.prepare import prepare
from scoreloom.queries.tables import Tables
from scoreloom.runtime import run_concurrently
from scoreloom.schema import (
    CUSTOMER_ID,
    CUSTOMER_STATS,
    DATE_PARTS,
    LABEL,
    ROW_ORDER,
    TXN_TIME,
)
from scoreloom.sources.inputs import read_ledger, table_path
from scoreloom.sources.workspace import Workspace


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value."""
    return _compute_rfm(spark, data_dir).select(
        CUSTOMER_ID, "snapshot_time", *rfm.MEASURES
    )


def rfm_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact RFM ranks and their sum, the risk score."""
    return rfm.with_risk_score(_compute_rfm(spark, data_dir)).select(
        CUSTOMER_ID, *rfm.RANKS, "risk_score"
    )


def approx_rfm_rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``rfm_rank_score`` without an extra shuffle. Rank error is within 0.5% of the customer count."""
    return rfm.with_risk_score(_compute_rfm(spark, data_dir), approximate=True).select(
        CUSTOMER_ID, *rfm.RANKS, "risk_score"
    )


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end RFM snapshots for each customer, for backtesting labels."""
    return rfm.monthly_rfm(Tables(spark, data_dir).transactions())


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized RFM measures and k-means segment."""
    rfm_df = _compute_rfm(spark, data_dir).filter("recency IS NOT NULL")
    return (
        segments.fit_segmentation(rfm_df)
        .assign(rfm_df)
        .select(CUSTOMER_ID, *segments.STANDARDIZED, "segment")
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and means, flagging the segment that the proxy label treats as high risk."""
    segmented_df, _ = segments.segment_customers(_compute_rfm(spark, data_dir))
    return (
        segments.describe_segments(segmented_df)
        .withColumnRenamed("most_engaged", "is_chosen")
        .drop("least_engaged")
    )


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk score, segment and proxy label under both high-risk segment rules."""
    segmented_df, _ = segments.segment_customers(_compute_rfm(spark, data_dir))
    labelled_df = segments.with_proxy_labels(segmented_df)
    return labelled_df.select(
        CUSTOMER_ID, "risk_score", "segment", *segments.LABEL_RULES.values()
    )


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each proxy label rule against the known labels, using only labelled customers."""
    labels_df = Tables(spark, data_dir).labels()
    rule_by_label = {label: rule for rule, label in segments.LABEL_RULES.items()}
    joined_df = (
        proxy_label(spark, data_dir)
        .withColumnsRenamed(rule_by_label)
        .join(labels_df, CUSTOMER_ID)
    )
    predictions_df = joined_df.unpivot(
        LABEL, list(segments.LABEL_RULES), "risky_segment", "probability"
    )
    return classification_metrics(predictions_df, ["risky_segment"])


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the derived columns of the processed table it writes."""
    processed_df = prepare(
        read_ledger(spark, table_path(data_dir, "payment_txns")),
        Workspace.fresh(spark, "prepare"),
    )
    return processed_df.select(
        ROW_ORDER, CUSTOMER_ID, TXN_TIME, *DATE_PARTS, *CUSTOMER_STATS, "segment", LABEL
    )


def resegment_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment before the feed merge, and their RFM measures and nearest saved segment after."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "resegment")

    def fit_and_save() -> DataFrame:
        rfm_df = _compute_rfm(spark, data_dir)
        workspace.segmentation.replace(
            segments.fit_segmentation(rfm_df).to_table(spark)
        )
        return rfm_df

    baseline_rfm_df, merged_df = run_concurrently(
        spark,
        [
            fit_and_save,
            lambda: merge_feed(tables.ledger(), tables.read("txn_feed"), workspace),
        ],
    )
    return compare_segments(baseline_rfm_df, merged_df, workspace)


def _compute_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.measure_rfm(Tables(spark, data_dir).transactions())
