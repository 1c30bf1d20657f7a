"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from scoreloom.operators.joins import can_broadcast
from scoreloom.runtime import shuffle_partitions


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that distributes each key's rows across tasks by the ``salt_by`` column.

    Uses a plain join if ``lookup_df`` is within Spark's broadcast threshold, and ``salted_join`` otherwise.
    """
    return (
        df.join(lookup_df, join_key, how)
        if can_broadcast(lookup_df)
        else salted_join(df, lookup_df, join_key, salt_by, how, True)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    allow_broadcast: bool = False,
) -> DataFrame:
    """Join on a salted key. Like ``skew_join``, but for a lookup table that grows with the input.

    Neither side is collected on the driver unless ``allow_broadcast`` is set. Each lookup row is replicated only to the
    salts that its key has in ``df``, so a rare key costs one copy and no list of hot keys is needed.
    """

    def apply_join_hint(side: DataFrame) -> DataFrame:
        return side if allow_broadcast else side.hint("merge")

    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(4 * shuffle_partitions(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt")
        .distinct()
        .join(apply_join_hint(lookup_df), join_key)
    )
    return salted_df.join(
        apply_join_hint(salted_lookup_df), [join_key, "_salt"], how
    ).drop("_salt")
