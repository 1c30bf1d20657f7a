"""Holdout splits, cross-validation folds and class weights, all independent of input order and partitioning."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from scoreloom.operators.quantiles import build_log_histograms, get_values_at_positions
from scoreloom.operators.ranking import with_position
from scoreloom.operators.value_counts import unpivot_values
from scoreloom.runtime import SEED
from scoreloom.schema import CUSTOMER_ID, LABEL

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
DRAW_BITS = 53


def assign_holdout_split(
    keys_df: DataFrame,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return an expression mapping exactly ``ceil(test_fraction * n)`` of the n keys to 'test', the rest to 'train'.

    ``keys_df`` has one row per key. The keys with the lowest seeded hashes are held out. Only the cutoff is
    computed, so applying the split to any table with that key requires no sort or join.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 64 - DRAW_BITS).cast(
        "double"
    )
    hashes = unpivot_values(keys_df, numbers={"draw": key_hash})
    histograms = build_log_histograms(hashes)
    num_keys = histograms["draw"].size if histograms else 0
    test_size = math.ceil(test_fraction * num_keys)
    if test_size in (0, num_keys):
        return lit(TEST if test_size else TRAIN)

    boundary_hashes = get_values_at_positions(
        hashes, histograms, {"draw": (test_size - 1, test_size)}
    )["draw"]
    cutoff = boundary_hashes[test_size]
    is_test = key_hash < cutoff
    if boundary_hashes[test_size - 1] == cutoff:
        # Hash collision at the cutoff: break the tie between the few colliding keys by key order.
        num_remaining = test_size - keys_df.filter(is_test).count()
        colliding_df = (
            keys_df.filter(key_hash == cutoff)
            .select(key)
            .orderBy(key)
            .limit(num_remaining)
        )
        is_test |= col(key).isin([row[key] for row in colliding_df.collect()])
    return when(is_test, TEST).otherwise(TRAIN)


def with_stratified_folds(
    rows: DataFrame,
    num_folds: int = NUM_FOLDS,
    label: str = LABEL,
    order: str = CUSTOMER_ID,
) -> DataFrame:
    """Add ``fold``, splitting each class contiguously by ``order``. Sizes differ by at most one, larger folds first."""
    position = col("position")
    class_size = col("group_size")
    base_size = floor(class_size / num_folds)
    remainder = class_size % num_folds
    fold = when(
        position < remainder * (base_size + 1), position / (base_size + 1)
    ).otherwise((position - remainder) / base_size)
    return with_position(rows, [label], [order]).select(
        *rows.columns, floor(fold).cast("int").alias("fold")
    )


@dataclass(frozen=True)
class ClassCounts:
    """The total row count and the number of rows with label 1."""

    rows: int
    bad: int

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return 0 < self.bad < self.rows

    @property
    def weights(self) -> tuple[float, float]:
        """The class weights for labels 0 and 1, as used by ``balancing_weight``."""
        return (
            (self.rows / (2 * (self.rows - self.bad)), self.rows / (2 * self.bad))
            if self.has_both
            else (1.0, 1.0)
        )

    def balancing_weight(self, label: str = LABEL) -> Column:
        """Return sample weights that give each class the same total weight and sum to the row count."""
        good_weight, bad_weight = self.weights
        return when(col(label) == 1, bad_weight).otherwise(good_weight)


def count_classes(rows: DataFrame, label: str = LABEL) -> ClassCounts:
    """Count all rows and the rows with label 1."""
    return ClassCounts(*rows.agg(count("*"), count_if(col(label) == 1)).first())
