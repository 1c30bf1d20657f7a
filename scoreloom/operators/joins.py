"""Skew-safe joins between a large DataFrame and a lookup table with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from scoreloom.runtime import SEED, materialize, shuffle_partitions

PROBE_FRACTION = 0.01
HOT_KEY_ROWS = 20_000
HOT_KEY_PARTITION_FRACTION = 0.5
# A task holds its lookup table partition in memory if Spark's estimate of its stored size is within this limit.
HASHED_BYTES_PER_TASK = 8 << 20
_SALT = "_salt"


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    key_source: DataFrame | None = None,
    sieved: bool = False,
) -> DataFrame:
    """Run ``rows.join(table, key, how)`` as a left, inner, semi or anti join, handling skew from hot and null keys.

    The join strategy depends on how Spark's size estimates compare with its broadcast threshold:

    * If ``table`` is small, it is joined directly and ``rows`` is not shuffled.
    * If ``rows`` is small, such as a micro-batch, a semi join filters ``table`` first to avoid shuffling unmatched keys.
    * Otherwise both sides are shuffled and hot keys are salted: their rows are spread across tasks and the matching
      lookup row is replicated to each. The choice of hot keys affects only load balancing, never the result. They are
      detected in ``key_source``, a cheaper DataFrame with the same keys, if provided. When the lookup partitions are
      small enough, a shuffle hash join streams ``rows`` without buffering or sorting it.

    Set ``sieved`` when ``rows`` is ``key_source`` pre-filtered to approximately the keys in ``table``, so that hot key
    detection considers only those keys.
    """
    if can_broadcast(table):
        return rows.join(table, key, how)
    if can_broadcast(rows):
        return rows.join(table.join(rows.select(key), key, "left_semi"), key, how)

    is_hot_key = col(key).isin(
        hot_keys(
            rows if key_source is None else key_source, key, table if sieved else None
        )
    )
    num_salts = shuffle_partitions(rows.sparkSession)
    # Unlike a random salt, the partition ID stays the same when a task is retried.
    row_salt = when(
        is_hot_key | col(key).isNull(), pmod(spark_partition_id(), lit(num_salts))
    ).otherwise(0)
    table_salts = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    salted_table = table.withColumn(_SALT, explode(table_salts))
    if _estimate_size_bytes(table) <= num_salts * HASHED_BYTES_PER_TASK:
        salted_table = salted_table.hint("shuffle_hash")
    return (
        rows.withColumn(_SALT, row_salt)
        .join(salted_table, [key, _SALT], how)
        .drop(_SALT)
    )


def hot_keys(rows: DataFrame, key: str, among: DataFrame | None = None) -> list:
    """Return the keys that would each fill at least half a shuffle partition, based on a sample of the key column.

    There are at most two such keys per partition. A minimum row count also applies, however small the input.
    If ``among`` is provided, only rows whose key appears in it are counted.
    """
    key_counts = (
        rows.select(key).sample(PROBE_FRACTION, SEED).dropna().groupBy(key).count()
    )
    if among is not None:
        key_counts = key_counts.join(among.select(key).hint("merge"), key, "left_semi")
    rows_per_partition = key_counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        rows.sparkSession
    )
    threshold = greatest(
        HOT_KEY_PARTITION_FRACTION * rows_per_partition,
        lit(HOT_KEY_ROWS * PROBE_FRACTION),
    )
    return [row[key] for row in key_counts.filter(col("count") >= threshold).collect()]


def can_broadcast(table: DataFrame) -> bool:
    """Whether Spark puts the table's size within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def materialize_for_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate, unless it can already be broadcast, so that joins are planned on its actual size.

    Spark estimates an aggregate's size from its input, and would otherwise shuffle a huge table to join a few rows.
    """
    return aggregated_df if can_broadcast(aggregated_df) else materialize(aggregated_df)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
