"""Transaction-level and customer-level features and targets."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import features, loans
from scoreloom.operators.columns import select_features
from scoreloom.operators.splits import (
    count_classes,
    assign_holdout_split,
    with_stratified_folds,
)
from scoreloom.plans.prepare import export_csv
from scoreloom.queries.tables import Tables
from scoreloom.runtime import materialize
from scoreloom.schema import (
    CUSTOMER_ID,
    CUSTOMER_STATS,
    DATE_PARTS,
    FEATURES,
    LABEL,
    ROW_ORDER,
    TXN_TIME,
    RAW_TXN_TIME,
    TRANSACTION_ID,
)
from scoreloom.sources.workspace import Workspace


def parse_txn_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction timestamps and extract the UTC hour, day, month and year. Invalid strings yield nulls."""
    return features.with_date_parts(
        Tables(spark, data_dir).transactions().select(ROW_ORDER, TXN_TIME)
    )


def strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose timestamps are present but malformed, so they can be corrected."""
    invalid_payments = loans.find_invalid_payment_times(
        Tables(spark, data_dir).ledger()
    )
    return invalid_payments.select(ROW_ORDER, CUSTOMER_ID, "amount", RAW_TXN_TIME)


def ensure_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw ledger to the 17-feature schema, adding missing features as null columns."""
    return select_features(Tables(spark, data_dir).ledger(), ROW_ORDER)


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and standard deviation of transaction amounts per customer."""
    return features.customer_history(Tables(spark, data_dir).ledger())


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with date parts and its customer's amount statistics."""
    return (
        Tables(spark, data_dir)
        .enriched()
        .select(ROW_ORDER, CUSTOMER_ID, TXN_TIME, *FEATURES)
    )


def customer_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last non-null value of every column, by file order."""
    transactions = Tables(spark, data_dir).transactions()
    return features.last_non_null_per_customer(
        transactions, transactions.drop(ROW_ORDER, CUSTOMER_ID).columns
    )


def attach_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer risk labels to transactions, defaulting missing labels to 0."""
    tables = Tables(spark, data_dir)
    labelled = features.attach_labels(tables.ledger(), tables.labels())
    return labelled.select(ROW_ORDER, TRANSACTION_ID, CUSTOMER_ID, LABEL, "has_label")


def customer_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification training set: one row per customer with 17 features and the label."""
    return Tables(spark, data_dir).customers()


def loan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan amount and loan duration targets for each customer with payments."""
    return loans.compute_loan_targets(Tables(spark, data_dir).transactions())


def loan_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression training set from all transactions of customers who have both loan targets."""
    training_set = loans.with_loan_targets(Tables(spark, data_dir).transactions())
    return training_set.select(ROW_ORDER, CUSTOMER_ID, "amount", *loans.LOAN_TARGETS)


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched, labelled transactions to CSV and read them back."""
    tables = Tables(spark, data_dir)
    transactions = tables.transactions()
    processed = features.enrich_with_labels(transactions, tables.labels())
    export_df = processed.select(
        *transactions.columns, *DATE_PARTS, *CUSTOMER_STATS, LABEL
    )
    return export_csv(export_df, Workspace.fresh(spark, "export"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to a deterministic train/test split, holding out exactly 20% (rounded up)."""
    customers = materialize(Tables(spark, data_dir).customer_ids())
    return customers.withColumn("side", assign_holdout_split(customers, CUSTOMER_ID))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label and balanced class weight."""
    customers = materialize(_customer_labels(Tables(spark, data_dir)))
    return customers.withColumn(
        "class_weight", count_classes(customers).balancing_weight()
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label and fold in an unshuffled, stratified five-fold split."""
    return with_stratified_folds(_customer_labels(Tables(spark, data_dir)))


def _customer_labels(tables: Tables) -> DataFrame:
    return features.label_customers(tables.customer_ids(), tables.labels())
