"""Exact and approximate quantiles for multiple series at once.

Spark's ``percentile`` collects all distinct values of a column in a single task. This module instead uses a histogram
to find the bucket containing each target position, then refines only those buckets until every position resolves to a
value. Each pass is a map-side aggregation whose output is bounded by the bucket count, regardless of input size. The
data is never sorted.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, get, log, signum, when

from scoreloom.functions.lookups import count_below
from scoreloom.operators.value_counts import ValueCounts
from scoreloom.runtime import run_concurrently

HALF = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), HALF, Fraction(3, 4))

# First-pass buckets are about 1.6% wide, and each later pass splits a bucket into SPLITS_PER_BUCKET sub-buckets.
# Seven passes are enough to distinguish any two doubles; a billion distinct values usually take four.
BUCKETS_PER_LOG_UNIT = 64
SPLITS_PER_BUCKET = 1024

SKETCH_ACCURACY = 5_000


@dataclass(frozen=True)
class Quantiles:
    """The non-missing count, missing count, median and requested quantile values of a series."""

    size: int
    missing: int
    median: float
    values: tuple[float, ...]


class Bucket(NamedTuple):
    """A histogram bucket: its value range, start position, row count and number of value-count entries."""

    low: float
    high: float
    start: int
    rows: int
    entries: int

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in the bucket, or None if the bucket's bounds do not determine it."""
        if self.low == self.high or position == self.start:
            return self.low
        return self.high if position == self.start + self.rows - 1 else None


class Histogram:
    """The non-empty buckets of a series, or of a parent bucket that begins at position ``start``."""

    def __init__(self, cells: pd.DataFrame, start: int = 0):
        buckets = cells[cells["low"].notna()].sort_values("low")
        self.size = int(buckets["rows"].sum())
        self.missing = int(cells["rows"].sum()) - self.size
        self._low, self._high, self._rows, self._entries = (
            buckets[name].to_numpy() for name in ("low", "high", "rows", "entries")
        )
        self._starts = start + self._rows.cumsum() - self._rows

    def cell_at(self, position: int) -> Bucket:
        """Return the bucket containing a zero-based position in the sorted values."""
        index = self._starts.searchsorted(position, side="right") - 1
        return Bucket(
            *(
                field[index].item()
                for field in (
                    self._low,
                    self._high,
                    self._starts,
                    self._rows,
                    self._entries,
                )
            )
        )


def exact_quantiles(
    counts: ValueCounts,
    probabilities: Sequence[Fraction] = (),
    fill_missing: bool = False,
) -> dict[Hashable, Quantiles]:
    """Compute linearly interpolated quantiles for each series with at least one non-missing value.

    With ``fill_missing``, quantiles are computed after median imputation. Positions use exact fractions because a
    floating-point rounding error in a bin edge would move a whole group of tied values to another bin.
    """
    histograms = build_log_histograms(counts)
    bounds_by_key = {
        key: [
            _get_interpolation_bounds(HALF, histogram.size, 0),
            *(
                _get_interpolation_bounds(
                    p, histogram.size, histogram.missing if fill_missing else 0
                )
                for p in probabilities
            ),
        ]
        for key, histogram in histograms.items()
    }
    positions = {
        key: {pos for pair in bounds for pos in (pair.lower, pair.upper)} - {None}
        for key, bounds in bounds_by_key.items()
    }
    resolved = get_values_at_positions(counts, histograms, positions)

    quantiles = {}
    for key, (median_bounds, *quantile_bounds) in bounds_by_key.items():
        median = median_bounds.interpolate(resolved[key])
        values = tuple(
            pair.interpolate({**resolved[key], None: median})
            for pair in quantile_bounds
        )
        quantiles[key] = Quantiles(
            histograms[key].size, histograms[key].missing, median, values
        )
    return quantiles


def approximate_quantiles(
    values: ValueCounts, probabilities: Sequence[Fraction]
) -> dict[Hashable, Quantiles]:
    """Approximate ``exact_quantiles`` for the unweighted output of ``unpivot_values``.

    Rank error is at most 0.02%, and the minimum and maximum are exact. ``approxQuantile`` merges the sketches of the
    input splits with a tree aggregation, so no single task receives all of them.
    """
    stats_df = values.table.groupBy("series").agg(
        count("number"),
        count_if(col("number").isNull()),
        F.min("number"),
        F.max("number"),
    )
    series_cols = [
        when(col("series") == series_id, col("number")).alias(str(series_id))
        for series_id in values.series.values()
    ]
    wide_df = values.table.select(series_cols)
    all_probabilities = (HALF, *probabilities)
    run_sketch = partial(
        wide_df.approxQuantile,
        wide_df.columns,
        [float(p) for p in all_probabilities],
        1 / SKETCH_ACCURACY,
    )
    stats, sketch_results = run_concurrently(
        wide_df.sparkSession, [partial(values.collect, stats_df), run_sketch]
    )

    quantiles = {}
    estimates = dict(zip(values.series, sketch_results, strict=True))
    for key, ((_, size, missing, low, high),) in stats.items():
        if size:
            quantile_values = dict(
                zip(all_probabilities, estimates[key], strict=True)
            ) | {0: low, 1: high}
            quantiles[key] = Quantiles(
                size,
                missing,
                quantile_values[HALF],
                tuple(quantile_values[p] for p in probabilities),
            )
    return quantiles


def build_log_histograms(counts: ValueCounts) -> dict[Hashable, Histogram]:
    """Build a log-scale histogram for each series with at least one non-missing value.

    A log scale suits long-tailed distributions and does not require a known value range.
    """
    if not counts.series:
        return {}
    number = col("number")
    bucket_counts = _collect_bucket_counts(
        counts.table, signum(number), floor(log(F.abs(number)) * BUCKETS_PER_LOG_UNIT)
    )
    histograms = {
        series_id: Histogram(group)
        for series_id, group in bucket_counts.groupby("series")
    }
    return {
        key: histograms[series_id]
        for key, series_id in counts.series.items()
        if series_id in histograms and histograms[series_id].size
    }


def get_values_at_positions(
    counts: ValueCounts,
    histograms: Mapping[Hashable, Histogram],
    positions: Mapping[Hashable, Iterable[int]],
) -> dict[Hashable, dict[int, float]]:
    """Return the values at the given zero-based positions in each series' sort order."""
    resolved: dict[Hashable, dict[int, float]] = {key: {} for key in positions}
    pending = {
        (key, pos): histograms[key].cell_at(pos)
        for key, targets in positions.items()
        for pos in targets
    }
    while True:
        for (key, position), bucket in list(pending.items()):
            if (value := bucket.value_at(position)) is not None:
                resolved[key][position] = value
                del pending[key, position]
        if not pending:
            return resolved
        sub_histograms = _split_buckets(
            counts, {(key, bucket) for (key, _), bucket in pending.items()}
        )
        pending = {
            (key, pos): sub_histograms[key, bucket].cell_at(pos)
            for (key, pos), bucket in pending.items()
        }


class _InterpolationBounds(NamedTuple):
    """The sorted positions on either side of a quantile and the upper one's weight. None denotes an imputed value."""

    lower: int | None
    upper: int | None
    weight: Fraction

    def interpolate(self, values: Mapping[int | None, float]) -> float:
        return float(
            Fraction(values[self.lower]) * (1 - self.weight)
            + Fraction(values[self.upper]) * self.weight
        )


def _get_interpolation_bounds(
    probability: Fraction, size: int, num_imputed: int
) -> _InterpolationBounds:
    """Locate a quantile among ``size`` observed values plus ``num_imputed`` medians, which sort into the middle."""
    middle = size // 2

    def to_observed_position(position: int) -> int | None:
        if position < middle:
            return position
        return None if position < middle + num_imputed else position - num_imputed

    rank = probability * (size + num_imputed - 1)
    return _InterpolationBounds(
        to_observed_position(math.floor(rank)),
        to_observed_position(math.ceil(rank)),
        rank - math.floor(rank),
    )


def _split_buckets(
    counts: ValueCounts, cells: set[tuple[Hashable, Bucket]]
) -> dict[tuple[Hashable, Bucket], Histogram]:
    """Refine each bucket in one pass, splitting by value if it has few entries and into equal widths otherwise."""
    buckets_by_key: dict[Hashable, list[Bucket]] = {}
    for key, bucket in sorted(cells, key=lambda item: item[1]):
        buckets_by_key.setdefault(key, []).append(bucket)

    def build_field_array(field: str) -> Column:
        values = {
            key: [float(getattr(bucket, field)) for bucket in buckets]
            for key, buckets in buckets_by_key.items()
        }
        return counts.constant(values, "array<double>")

    number, parent = col("number"), col("parent")
    low, high, entries = (
        get(build_field_array(field), parent) for field in ("low", "high", "entries")
    )
    in_range_df = (
        counts.table.withColumn("highs", build_field_array("high"))
        .withColumn(
            "parent",
            count_below("highs", "number", max(map(len, buckets_by_key.values()))),
        )
        .where(number >= low)
    )
    sub_bucket = when(entries <= SPLITS_PER_BUCKET, number).otherwise(
        floor((number - low) / (high - low) * SPLITS_PER_BUCKET)
    )
    counts_by_parent = _collect_bucket_counts(in_range_df, parent, sub_bucket).groupby(
        ["series", "parent"]
    )
    return {
        (key, bucket): Histogram(
            counts_by_parent.get_group((counts.series[key], index)), bucket.start
        )
        for key, buckets in buckets_by_key.items()
        for index, bucket in enumerate(buckets)
    }


def _collect_bucket_counts(
    df: DataFrame, parent: Column, bucket: Column
) -> pd.DataFrame:
    buckets_df = df.groupBy("series", parent.alias("parent"), bucket.alias("cell")).agg(
        F.min("number").alias("low"),
        F.max("number").alias("high"),
        F.sum("rows").alias("rows"),
        count("*").alias("entries"),
    )
    return buckets_df.drop("cell").toArrow().to_pandas()
