"""Outlier detection using the interquartile range (IQR), with two rules for the upper fence.

Both rules put the lower fence at Q1 - 1.5 * IQR. The 'usual' rule (Tukey's) puts the upper fence at Q3 + 1.5 * IQR.
The stricter 'coded' rule, which determines the outliers listed, puts it at Q1 + 1.5 * IQR.
"""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from scoreloom.operators.quantiles import QUARTILES, exact_quantiles
from scoreloom.operators.value_counts import ValueCounts

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and the outlier fences derived from them."""

    q1: float
    median: float
    q3: float

    @property
    def lower(self) -> float:
        """The lower fence, shared by both rules."""
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def coded_upper(self) -> float:
        """The upper fence, measured from the first quartile."""
        return self.q1 + IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def usual_upper(self) -> float:
        """The upper fence, measured from the third quartile."""
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)


def fit_fences(counts: ValueCounts) -> dict[Hashable, Fences]:
    """Compute fences from the exact quartiles of each non-empty numeric series."""
    return {
        key: Fences(*quantiles.values)
        for key, quantiles in exact_quantiles(counts, QUARTILES).items()
    }


def classify_outlier(value: Column, fences: Fences | None) -> dict[str, Column]:
    """Return the ``direction`` ('low', 'high' or null within the 'coded' fences) and ``beyond_usual`` columns.

    No values are flagged if ``fences`` is None.
    """
    if fences is None:
        return {"direction": lit(None).cast("string"), "beyond_usual": lit(False)}
    return {
        "direction": when(value < fences.lower, "low").when(
            value > fences.coded_upper, "high"
        ),
        "beyond_usual": (value < fences.lower) | (value > fences.usual_upper),
    }


def find_outliers(
    df: DataFrame,
    values: Mapping[str, Column],
    fences: Mapping[str, Fences],
    *passthrough_cols: str
) -> DataFrame:
    """Return one row per input row and column whose value is outside the 'coded' fences, using a single scan."""

    def build_outlier_struct(name: str, value: Column) -> Column:
        outlier_cols = (
            column.alias(field)
            for field, column in classify_outlier(value, fences.get(name)).items()
        )
        return struct(
            lit(name).alias("column_name"), value.alias("observed"), *outlier_cols
        )

    classified_df = df.select(
        *passthrough_cols,
        inline(
            array(
                *(build_outlier_struct(name, value) for name, value in values.items())
            )
        )
    )
    return classified_df.dropna(subset="direction").select(
        "column_name", *passthrough_cols, "observed", "direction", "beyond_usual"
    )


def fence_report(counts: ValueCounts, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per column and rule with the quartiles, fences and count of values strictly outside the fences."""
    rules = expr(
        "stack(2, 'coded', coded_upper, above_coded, 'usual', usual_upper, above_count)"
    )
    return (
        _aggregate_outlier_stats(counts, fences)
        .select("*", rules.alias("fence_rule", "upper_fence", "above"))
        .select(
            "column_name",
            "fence_rule",
            "q1",
            "q3",
            col("lower").alias("lower_fence"),
            "upper_fence",
            (col("below_count") + col("above")).alias("outlier_count"),
        )
    )


def box_plot_report(counts: ValueCounts, fences: Mapping[str, Fences]) -> DataFrame:
    """Return box plot statistics. Whiskers extend to the most extreme values within the 'usual' fences."""
    return _aggregate_outlier_stats(counts, fences).select(
        "column_name",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "below_count",
        "above_count",
    )


def fence_columns(
    counts: ValueCounts, fences: Mapping[str, Fences], *fields: str
) -> dict[str, Column]:
    """Return columns that look up the given ``Fences`` fields by each row's ``series`` ID, as defined in ``counts``."""
    field_values = {
        name: {
            key: getattr(series_fences, name) for key, series_fences in fences.items()
        }
        for name in fields
    }
    return {
        name: counts.constant(by_series, "double")
        for name, by_series in field_values.items()
    }


def _aggregate_outlier_stats(
    counts: ValueCounts, fences: Mapping[str, Fences]
) -> DataFrame:
    value = col("number")
    fence_cols = fence_columns(
        counts, fences, "q1", "median", "q3", "lower", "coded_upper", "usual_upper"
    )

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        counts.table.filter(value.isNotNull())
        .groupBy("series")
        .agg(
            F.min(when(value >= fence_cols["lower"], value)).alias("lower_whisker"),
            F.max(when(value <= fence_cols["usual_upper"], value)).alias(
                "upper_whisker"
            ),
            weighted_count_if(value < fence_cols["lower"]).alias("below_count"),
            weighted_count_if(value > fence_cols["usual_upper"]).alias("above_count"),
            weighted_count_if(value > fence_cols["coded_upper"]).alias("above_coded"),
        )
        .withColumns({"column_name": counts.name(), **fence_cols})
    )
