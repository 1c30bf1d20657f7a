"""Transaction-level and customer-level model features.

These functions expect *clean transactions*, as returned by ``clean_transactions``. Rows are not deduplicated, and rows
with a null customer ID are never grouped as a single customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bround,
    coalesce,
    count,
    explode_outer,
    lit,
    max_by,
    stddev_samp,
    when,
    xxhash64,
)

from scoreloom.functions.numbers import finite_or_null, has_multiple_values
from scoreloom.functions.times import date_parts, parse_time
from scoreloom.operators.joins import skew_safe_join, materialize_for_join
from scoreloom.operators.sieve import Sieve
from scoreloom.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    MONETARY_COLUMNS,
    ROW_ORDER,
    TXN_TIME,
    RAW_TXN_TIME,
    DEFAULT_RAW_COLUMNS,
    RawColumns,
    quote_identifier,
)

AMOUNT_STDDEV = "std_txn_amount"
STDDEV_DECIMALS = 4


def with_canonical_names(raw_df: DataFrame, columns: RawColumns) -> DataFrame:
    """Copy the raw time, customer and amount columns to the canonical names used by all jobs."""
    return raw_df.withColumns(
        {
            canonical: F.col(quote_identifier(source))
            for canonical, source in zip(DEFAULT_RAW_COLUMNS, columns, strict=True)
        }
    )


def clean_transactions(raw_df: DataFrame, time: str = RAW_TXN_TIME) -> DataFrame:
    """Set non-finite amounts to null and replace the ``time`` string with a parsed ``txn_time`` (null if invalid)."""
    cleaned_amounts = {
        name: finite_or_null(name)
        for name in MONETARY_COLUMNS
        if name in raw_df.columns
    }
    return raw_df.withColumns(
        {**cleaned_amounts, time: parse_time(F.col(quote_identifier(time)))}
    ).withColumnRenamed(time, TXN_TIME)


def with_date_parts(rows: DataFrame, time: str = TXN_TIME) -> DataFrame:
    """Add the UTC hour, day, month and year of a timestamp column."""
    return rows.withColumns(date_parts(F.col(time)))


def per_customer(
    transactions: DataFrame, *aggregates: Column, key: str = CUSTOMER_ID
) -> DataFrame:
    """Aggregate to one row per customer. Pass all aggregates in one call so that they share a single shuffle."""
    return transactions.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)


def amount_statistics(amount: Column | str = "amount") -> list[Column]:
    """Return aggregates for the amount's sum, mean, count and sample standard deviation. Only the mean can be null."""
    finite_amount = finite_or_null(amount)
    return [
        coalesce(F.sum(finite_amount), lit(0.0)).alias("total_txn_amount"),
        avg(finite_amount).alias("avg_txn_amount"),
        count(finite_amount).alias("count_txn"),
        when(has_multiple_values(finite_amount), stddev_samp(finite_amount))
        .otherwise(0.0)
        .alias(AMOUNT_STDDEV),
    ]


def last_non_null_per_customer(
    transactions: DataFrame, columns: Sequence[str], order: str = ROW_ORDER
) -> DataFrame:
    """Return one row per customer with the last non-null value of each column, ordered by ``order``.

    Spark uses sort-based aggregation for strings, which sorts every row in a task. A numeric aggregation therefore
    locates the last values first, and a pre-filter drops almost all other rows before the sort.
    """
    non_null_orders = {
        name: when(F.col(name).isNotNull(), F.col(order)) for name in columns
    }
    # Also keep each customer's last row, so that customers with only null values still appear in the output.
    # Hash the ordering column, since it may be null or of any type.
    hashed_df = transactions.withColumn("_place", xxhash64(order))
    last_hashes = per_customer(
        hashed_df,
        array(
            *(xxhash64(F.max(col)) for col in [order, *non_null_orders.values()])
        ).alias("places"),
    )
    filter_keys = last_hashes.select(
        explode_outer(array_distinct("places")).alias("_place")
    )
    candidates, _ = Sieve.of(filter_keys, "_place").split(hashed_df)
    return per_customer(
        candidates,
        *(
            max_by(name, order_col).alias(name)
            for name, order_col in non_null_orders.items()
        )
    )


def customer_history(
    transactions: DataFrame, key: str = CUSTOMER_ID, amount: str = "amount"
) -> DataFrame:
    """Compute the per-customer amount statistics looked up during scoring. Also accepts raw transactions."""
    return per_customer(transactions, *amount_statistics(amount), key=key)


def with_customer_statistics(
    rows: DataFrame, key: str = CUSTOMER_ID, amount: str = "amount"
) -> DataFrame:
    """Add each customer's amount statistics, computed over the whole input, to their rows."""
    return skew_safe_join(rows, customer_history(rows, key, amount), key)


def enrich(
    transactions: DataFrame,
    key: str = CUSTOMER_ID,
    amount: str = "amount",
    time: str = TXN_TIME,
) -> DataFrame:
    """Add the date parts and the customer statistics."""
    return with_date_parts(with_customer_statistics(transactions, key, amount), time)


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each customer's label to their rows and add a ``has_label`` flag. Missing labels default to 0."""
    return skew_safe_join(
        rows, labels.select(CUSTOMER_ID, LABEL), CUSTOMER_ID
    ).withColumns({LABEL: _binary_label(LABEL), "has_label": F.col(LABEL).isNotNull()})


def label_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the binary label to a table with one row per customer. Missing labels default to 0."""
    return customers.join(
        labels.select(CUSTOMER_ID, LABEL), CUSTOMER_ID, "left"
    ).withColumn(LABEL, _binary_label(LABEL))


def enrich_with_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Like ``enrich``, plus the label. Statistics and labels are joined first, so transactions are joined only once."""
    customers = label_customers(customer_history(transactions), labels)
    return with_date_parts(
        skew_safe_join(transactions, materialize_for_join(customers), CUSTOMER_ID)
    ).fillna({LABEL: 0})


def binning_value(feature: str) -> Column:
    """Return a numeric feature for binning. The standard deviation is rounded so summation order cannot break ties."""
    return (
        bround(feature, STDDEV_DECIMALS) if feature == AMOUNT_STDDEV else F.col(feature)
    )


def customer_features(transactions: DataFrame) -> DataFrame:
    """Return one row per customer with the last non-null value of each of the 17 features.

    Equivalent to enriching every transaction and then aggregating by customer, but shuffles only customer aggregates.
    """
    customers = last_non_null_per_customer(
        transactions, [*MONETARY_COLUMNS, TXN_TIME, *CATEGORICAL_FEATURES]
    ).join(customer_history(transactions), CUSTOMER_ID)
    return (
        with_date_parts(customers)
        .withColumn(AMOUNT_STDDEV, binning_value(AMOUNT_STDDEV))
        .select(CUSTOMER_ID, *FEATURES)
    )


def labelled_customers(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the classifier input: ``customer_features`` plus the label, which defaults to 0."""
    return label_customers(customer_features(transactions), labels)


def aggregate_processed_by_customer(processed_df: DataFrame) -> DataFrame:
    """Build the classifier input from transactions that already have feature and label columns."""
    return last_non_null_per_customer(processed_df, [*FEATURES, LABEL]).withColumn(
        AMOUNT_STDDEV, binning_value(AMOUNT_STDDEV)
    )


def _binary_label(label: str) -> Column:
    return F.col(label).eqNullSafe(1).cast("int")
