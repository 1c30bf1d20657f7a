"""Distributed row numbering and ranking for groups of any size.

A window over an entire group runs in a single task. This module instead splits each group into ordered partitions,
numbers their rows in parallel, and uses a small table of partition offsets to convert local positions to group
positions.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from scoreloom.functions.lookups import constant_array
from scoreloom.functions.numbers import finite_or_null
from scoreloom.operators.joins import skew_safe_join, materialize_for_join
from scoreloom.operators.quantiles import approximate_quantiles
from scoreloom.operators.value_counts import count_values, unpivot_values
from scoreloom.runtime import materialize

PARTITION_ID = "_piece"
_LOCAL_POSITION = "_serial"

# Approximate ranks use this many evenly spaced quantiles, which keeps them within about 0.2% of the exact ranks.
RANK_GRID = 400


def with_range_partition_id(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Repartition into balanced ranges and add ``PARTITION_ID``, which is non-decreasing in ``order_cols`` order.

    Range boundaries can change between evaluations, so use the result once or materialize it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        PARTITION_ID, spark_partition_id()
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``position`` within each group, ordered by ``order_cols``."""
    partitioned_df = with_range_partition_id(
        df, *group_cols, *order_cols
    ).sortWithinPartitions(*group_cols, *order_cols)
    return with_position_in_read_order(partitioned_df, group_cols, col(PARTITION_ID))


def with_position_in_read_order(
    df: DataFrame, group_cols: Sequence[str], partition_id: Column
) -> DataFrame:
    """Add ``position`` and ``group_size`` for rows that are read in order, without shuffling them.

    ``partition_id`` identifies and orders the partitions, such as file splits, that a task reads sequentially.
    """
    partitioned_df = df.withColumns(
        {PARTITION_ID: partition_id, _LOCAL_POSITION: monotonically_increasing_id()}
    )
    return _apply_partition_offsets(
        partitioned_df, group_cols, first=F.min(_LOCAL_POSITION), size=count("*")
    )


def with_weighted_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Like ``with_position``, but ``position`` is the sum of ``weight_col`` over the group's preceding rows."""
    running_window = (
        Window.partitionBy(*group_cols, PARTITION_ID)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = with_range_partition_id(df, *group_cols, *order_cols).withColumn(
        _LOCAL_POSITION, F.sum(weight_col).over(running_window) - col(weight_col)
    )
    return _apply_partition_offsets(
        partitioned_df, group_cols, first=lit(0), size=F.sum(weight_col)
    )


def with_average_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a one-based rank column per measure. Ties get their average rank, and nulls stay null.

    Only distinct values are ranked, then joined back by value. ``df`` is read more than once, so materialize it first.
    """
    counts = count_values(df, numbers=measures, reused=False)
    distinct_df = counts.table.select("series", "number", "rows").dropna()
    positions_df = with_weighted_position(distinct_df, ["series"], ["number"], "rows")
    rank = col("position") + (col("rows") + 1) / 2

    ranked_df = df
    for name, measure in measures.items():
        series_df = positions_df.filter(col("series") == counts.series[name])
        ranked_df = skew_safe_join(
            ranked_df.withColumn("_value", finite_or_null(measure)),
            materialize_for_join(
                series_df.select(col("number").alias("_value"), rank.alias(name))
            ),
            "_value",
            key_source=df.select(finite_or_null(measure).alias("_value")),
        ).drop("_value")
    return ranked_df


def with_approximate_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Approximate ``with_average_ranks`` using a quantile sketch per measure, without shuffling the rows."""
    midpoints = [Fraction(2 * step + 1, 2 * RANK_GRID) for step in range(RANK_GRID)]
    sketches = approximate_quantiles(unpivot_values(df, numbers=measures), midpoints)

    ranked_df = df
    for name, measure in measures.items():
        if name not in sketches:
            ranked_df = ranked_df.withColumn(name, lit(None).cast("double"))
            continue
        # Adding zero normalizes -0.0 to 0.0; the bucket search would otherwise treat them as different values.
        size = sketches[name].size
        grid = np.array(sketches[name].values) + 0.0
        # Give each grid value its own bucket so that a large group of ties gets its average rank.
        lower_bounds = np.unique([-math.inf, *grid, *np.nextafter(grid, math.inf)])
        percent_ranks = (
            grid.searchsorted(lower_bounds, "left")
            + grid.searchsorted(lower_bounds, "right")
        ) / (2 * RANK_GRID)
        estimates = np.clip(percent_ranks * size + 0.5, 1, size)
        bucketizer = Bucketizer(
            splits=[*lower_bounds, math.inf], inputCol="_value", outputCol="_bucket"
        )
        ranked_df = (
            bucketizer.transform(
                ranked_df.withColumn("_value", finite_or_null(measure) + 0.0)
            )
            .withColumn(
                name,
                get(
                    constant_array(estimates.tolist(), "double"),
                    col("_bucket").cast("int"),
                ),
            )
            .drop("_value", "_bucket")
        )
    return ranked_df


def _apply_partition_offsets(
    df: DataFrame, group_cols: Sequence[str], first: Column, size: Column
) -> DataFrame:
    """Convert ``_LOCAL_POSITION`` to group positions, given each partition's ``first`` position and ``size``."""
    df = materialize(df)
    partition_stats_df = df.groupBy(*group_cols, PARTITION_ID).agg(
        first.alias("first"), size.alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_size = F.sum("size").over(group_window.orderBy(PARTITION_ID)) - col(
        "size"
    )
    # A struct join key is null-safe: structs containing nulls compare equal, unlike bare nulls.
    join_key = struct(*group_cols, PARTITION_ID).alias("_span")
    offset = (preceding_size - col("first")).alias("_shift")
    offsets_df = partition_stats_df.select(
        join_key, offset, F.sum("size").over(group_window).alias("group_size")
    )
    joined_df = df.select("*", join_key).join(materialize_for_join(offsets_df), "_span")
    return joined_df.withColumn("position", col(_LOCAL_POSITION) + col("_shift")).drop(
        PARTITION_ID, _LOCAL_POSITION, "_span", "_shift"
    )
