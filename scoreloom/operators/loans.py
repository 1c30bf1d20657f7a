"""Loan amount and duration targets derived from each customer's positive payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoreloom.functions.numbers import finite_or_null
from scoreloom.functions.times import parse_time, full_days_between
from scoreloom.operators.features import per_customer
from scoreloom.operators.joins import skew_safe_join
from scoreloom.schema import CUSTOMER_ID, TXN_TIME, RAW_TXN_TIME

LOAN_TARGETS = ("loan_amount", "loan_duration")


def compute_loan_targets(transactions: DataFrame) -> DataFrame:
    """Aggregate positive payments by customer into their sum and the full days between the first and the last."""
    return per_customer(
        transactions.filter(_is_payment()),
        F.sum("amount").alias("loan_amount"),
        full_days_between(F.min(TXN_TIME), F.max(TXN_TIME)).alias("loan_duration"),
    )


def with_loan_targets(transactions: DataFrame) -> DataFrame:
    """Build the regressor input: all transactions, including negative ones, of customers with both targets."""
    return skew_safe_join(
        transactions,
        compute_loan_targets(transactions).dropna(subset=list(LOAN_TARGETS)),
        CUSTOMER_ID,
        "inner",
    )


def find_invalid_payment_times(raw_df: DataFrame) -> DataFrame:
    """Return raw positive payments with a non-empty but unparseable timestamp, which loan durations ignore."""
    raw_time = col(RAW_TXN_TIME)
    return raw_df.filter(
        _is_payment() & (raw_time != "") & parse_time(raw_time).isNull()
    )


def _is_payment() -> Column:
    """Match finite positive amounts. The plain comparison is pushed down to Parquet, but does not exclude NaN."""
    return (col("amount") > 0) & finite_or_null("amount").isNotNull()
