"""Median imputation and z-score standardization for numeric features.

Spark ML's ``Imputer`` uses an approximate median and its ``StandardScaler`` uses the sample standard deviation. This
module uses the exact interpolated median and the population standard deviation. Features whose values are all missing
are omitted from the fitted results.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from scoreloom.functions.numbers import finite_or_null, has_multiple_values
from scoreloom.operators.quantiles import exact_quantiles
from scoreloom.operators.value_counts import ValueCounts


@dataclass(frozen=True)
class ScalingParams:
    """Parameters for ``(value - mean) / scale``. Missing values are first imputed with ``fill``, if set."""

    mean: float
    scale: float
    fill: float | None = None

    def apply(self, value: Column | str) -> Column:
        """Return the z-score of a value."""
        return (fill_missing(value, self.fill) - self.mean) / self.scale


def fill_missing(value: Column | str, fill_value: float | None) -> Column:
    """Return the value as a double, or ``fill_value`` where it is null or non-finite."""
    return coalesce(finite_or_null(value), lit(fill_value).cast("double"))


def fit_medians(counts: ValueCounts) -> dict[Hashable, float]:
    """Compute the exact median of each series."""
    return {key: quantiles.median for key, quantiles in exact_quantiles(counts).items()}


def fit_z_scores(rows: DataFrame, columns: Sequence[str]) -> dict[str, ScalingParams]:
    """Fit scaling parameters on each column's non-missing values in one aggregation. Constant columns get scale 1."""

    def aggregate_mean_and_scale(value: Column) -> Column:
        constant_params = array(F.min(value), lit(1.0))
        return when(
            has_multiple_values(value), array(avg(value), stddev_pop(value))
        ).otherwise(constant_params)

    stats = (
        rows.agg(
            *(
                aggregate_mean_and_scale(finite_or_null(name)).alias(name)
                for name in columns
            )
        )
        .first()
        .asDict()
    )
    return {
        name: ScalingParams(mean, scale or 1.0)
        for name, (mean, scale) in stats.items()
        if mean is not None
    }


def fit_weighted_z_scores(values: ValueCounts) -> dict[Hashable, ScalingParams]:
    """Like ``fit_z_scores``, but weight each value by its row count."""
    non_null_df = values.table.filter(col("number").isNotNull())
    mean = F.sum(col("rows") * col("number")) / F.sum("rows")
    means = values.collect(non_null_df.groupBy("series").agg(mean.alias("mean")))
    return _fit_scalings(
        values, {key: row["mean"] for key, (row,) in means.items()}, fills={}
    )


def fit_filled_z_scores(counts: ValueCounts) -> dict[Hashable, ScalingParams]:
    """Fit scaling parameters for each series after median imputation."""
    medians = fit_medians(counts)
    imputed_df = counts.table.withColumn(
        "number", coalesce("number", counts.constant(medians, "double"))
    )
    return _fit_scalings(ValueCounts(imputed_df, counts.series), medians, fills=medians)


def weighted_moments(
    counts: ValueCounts, centres: Mapping[Hashable, float]
) -> DataFrame:
    """Compute ``size``, ``mean``, population ``variance``, ``low`` and ``high`` per series with non-null values.

    Values are shifted by a centre, such as the median, before summing. The centre is within one standard deviation of
    the mean, which avoids catastrophic cancellation. A constant series has a variance of exactly 0.
    """
    number = col("number")
    centre = counts.constant(centres, "double")
    deviation = number - centre
    mean_offset = F.sum(col("rows") * deviation) / F.sum("rows")
    variance = (
        F.sum(col("rows") * deviation * deviation) / F.sum("rows")
        - mean_offset * mean_offset
    )
    return (
        counts.table.filter(number.isNotNull())
        .groupBy("series")
        .agg(
            F.sum("rows").alias("size"),
            (centre + mean_offset).alias("mean"),
            when(has_multiple_values(number), variance)
            .otherwise(0.0)
            .alias("variance"),
            F.min(number).alias("low"),
            F.max(number).alias("high"),
        )
    )


def _fit_scalings(
    counts: ValueCounts,
    centres: Mapping[Hashable, float],
    fills: Mapping[Hashable, float],
) -> dict[Hashable, ScalingParams]:
    moments = counts.collect(weighted_moments(counts, centres))
    return {
        key: ScalingParams(row["mean"], row["variance"] ** 0.5 or 1.0, fills.get(key))
        for key, (row,) in moments.items()
    }
