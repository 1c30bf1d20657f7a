"""Point-in-time customer statistics for each transaction, for backtesting without look-ahead bias.

A window over a customer's full history would run in a single task. This module instead range-partitions transactions
by customer and time, computes running moments within each partition, and merges in the moments from the customer's
preceding partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from scoreloom.operators.joins import materialize_for_join
from scoreloom.operators.ranking import PARTITION_ID, with_range_partition_id
from scoreloom.runtime import materialize
from scoreloom.schema import CUSTOMER_ID, TXN_TIME

HAS_HISTORY = "has_history"
_MOMENTS_TYPE = "struct<rows: long, n: long, total: double, squares: double, low: double, high: double>"


def with_prior_statistics(transactions: DataFrame) -> DataFrame:
    """Add amount statistics over the customer's strictly earlier transactions to each cleaned transaction.

    Rows with a null customer ID or timestamp are dropped. Rows with the same timestamp are excluded from each other's
    history. If there is no earlier row, ``has_history`` is false and all four statistics are null.
    """
    partitioned_df = materialize(
        with_range_partition_id(
            transactions.dropna(subset=[CUSTOMER_ID, TXN_TIME]), CUSTOMER_ID, TXN_TIME
        )
    )

    # Only customers at a partition boundary can span partitions, so each partition has at most two rows of totals.
    boundaries_df = partitioned_df.groupBy(PARTITION_ID).agg(
        array(F.min(CUSTOMER_ID), F.max(CUSTOMER_ID)).alias("ends")
    )
    boundary_txns_df = partitioned_df.join(
        broadcast(boundaries_df), PARTITION_ID
    ).filter(array_contains("ends", col(CUSTOMER_ID)))
    totals_df = boundary_txns_df.groupBy(CUSTOMER_ID, PARTITION_ID).agg(
        _aggregate_moments().alias("moments")
    )
    preceding_window = (
        Window.partitionBy(CUSTOMER_ID)
        .orderBy(PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_df = totals_df.select(
        CUSTOMER_ID,
        PARTITION_ID,
        collect_list("moments").over(preceding_window).alias("earlier"),
    )
    preceding_moments = aggregate(
        F.slice("earlier", 2, size("earlier")), get("earlier", 0), _merge_moments
    )
    carryover_df = preceding_df.filter(size("earlier") > 0).select(
        CUSTOMER_ID, PARTITION_ID, preceding_moments.alias("carried")
    )

    local_window = Window.partitionBy(CUSTOMER_ID, PARTITION_ID).orderBy(
        unix_micros(TXN_TIME)
    )
    df = partitioned_df.withColumn(
        "own",
        _aggregate_moments(local_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    df = df.join(
        materialize_for_join(carryover_df), [CUSTOMER_ID, PARTITION_ID], "left"
    )
    merged_moments = when(col("carried").isNull(), col("own")).otherwise(
        _merge_moments(col("carried"), col("own"))
    )

    prior = col("past")
    stddev = when(
        prior["low"] < prior["high"], sqrt(prior["squares"] / (prior["n"] - 1))
    ).otherwise(0.0)
    statistics = {
        "total_txn_amount": prior["total"],
        "avg_txn_amount": try_divide(prior["total"], prior["n"]),
        "count_txn": prior["n"],
        "std_txn_amount": stddev,
    }
    df = df.withColumn("past", merged_moments).withColumn(
        HAS_HISTORY, prior["rows"] > 0
    )
    stat_cols = (
        when(col(HAS_HISTORY), value).alias(name) for name, value in statistics.items()
    )
    return df.select(*transactions.columns, HAS_HISTORY, *stat_cols)


def _aggregate_moments(window: WindowSpec | None = None) -> Column:
    """Aggregate the row count and the count, sum, sum of squared deviations, minimum and maximum of ``amount``."""
    aggregates = [
        count("*"),
        count("amount"),
        F.sum("amount"),
        var_pop("amount"),
        F.min("amount"),
        F.max("amount"),
    ]
    row_count, n, total, variance, low, high = (
        agg.over(window) if window else agg for agg in aggregates
    )
    return _build_moments_struct(
        row_count,
        n,
        coalesce(total, lit(0.0)),
        coalesce(variance * n, lit(0.0)),
        low,
        high,
    )


def _merge_moments(first: Column, second: Column) -> Column:
    row_count, n, total, sum_sq_within = (
        first[name] + second[name] for name in ("rows", "n", "total", "squares")
    )
    mean_diff = try_divide(first["total"], first["n"]) - try_divide(
        second["total"], second["n"]
    )
    sum_sq_between = coalesce(
        mean_diff * mean_diff * first["n"] * try_divide(second["n"], n), lit(0.0)
    )
    low = least(first["low"], second["low"])
    high = greatest(first["high"], second["high"])
    return _build_moments_struct(
        row_count, n, total, sum_sq_within + sum_sq_between, low, high
    )


def _build_moments_struct(*fields: Column) -> Column:
    return struct(*fields).cast(_MOMENTS_TYPE)
