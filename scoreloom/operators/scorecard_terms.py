"""Match additive scorecard terms to rows containing the 17 features.

A numeric term matches if ``above < value <= up_to``, where a null bound means unbounded. A categorical term requires
an exact string match, and an intercept always matches. Overlapping terms all contribute, and nulls match nothing.

Both matching strategies return the key and one column per name in ``SCORE_COMPONENTS``, holding the summed log odds of
its matching terms. Both use exact arithmetic and round once, so their results are bit-identical for any finite terms.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, struct, when

from scoreloom.functions.lookups import lookup_value, step_function
from scoreloom.functions.numbers import finite_or_null
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.ranking import PARTITION_ID, with_range_partition_id
from scoreloom.runtime import materialize
from scoreloom.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

INTERCEPT = "intercept"
SCORE_COMPONENTS = (INTERCEPT, *FEATURES)
_MAX_DOUBLE = Fraction(sys.float_info.max)


def filter_valid_terms(terms: DataFrame) -> DataFrame:
    """Replace null bounds with infinities and drop terms with an invalid feature, log odds or numeric range."""
    bounded_df = terms.withColumns(
        {
            "above": coalesce("above", lit(-math.inf)),
            "up_to": coalesce("up_to", lit(math.inf)),
        }
    )
    has_valid_range = (col("above") < col("up_to")) & ~isnan("up_to")
    is_valid = (
        col("feature").isin(*SCORE_COMPONENTS)
        & finite_or_null("log_odds").isNotNull()
        & (has_valid_range | ~_is_numeric())
    )
    return bounded_df.filter(is_valid).select(
        "feature", "above", "up_to", "category", "log_odds"
    )


def match_by_expression(rows: DataFrame, key: str, terms: Sequence[Row]) -> DataFrame:
    """Match a short list of valid terms using one expression per feature, avoiding a shuffle."""
    terms_by_feature = {
        name: [term for term in terms if term["feature"] == name]
        for name in SCORE_COMPONENTS
    }
    sums = {
        INTERCEPT: lit(
            _exact_sum(term["log_odds"] for term in terms_by_feature[INTERCEPT])
        ),
        **{
            name: _sum_numeric_terms(name, terms_by_feature[name])
            for name in NUMERIC_FEATURES
        },
        **{
            name: _sum_categorical_terms(name, terms_by_feature[name])
            for name in CATEGORICAL_FEATURES
        },
    }
    return rows.select(
        key, *(coalesce(total, lit(0.0)).alias(name) for name, total in sums.items())
    )


def match_by_join(rows: DataFrame, key: str, terms: DataFrame) -> DataFrame:
    """Match any number of valid terms by summing them per distinct feature value and joining the sums back."""
    string_cols = {name: _to_canonical_string(name) for name in NUMERIC_FEATURES} | {
        INTERCEPT: lit("")
    }
    values_df = materialize(
        rows.withColumns(string_cols)
        .unpivot(key, list(SCORE_COMPONENTS), "feature", "value")
        .dropna(subset="value")
    )

    join_key = concat("feature", lit("="), "value").alias("cell")
    sums_df = materialize(
        _compute_running_totals(
            _build_sweep_events(
                values_df.select("feature", "value", join_key).distinct(), terms
            )
        )
    )
    matched_df = skew_safe_join(
        values_df.select(key, "feature", join_key), sums_df, "cell"
    )
    return (
        matched_df.groupBy(key)
        .pivot("feature", SCORE_COMPONENTS)
        .sum("log_odds")
        .fillna(0.0, SCORE_COMPONENTS)
    )


def _is_numeric() -> Column:
    return col("feature").isin(*NUMERIC_FEATURES)


def _exact_sum(numbers: Iterable[float]) -> float:
    return float(max(-_MAX_DOUBLE, min(sum(map(Fraction, numbers)), _MAX_DOUBLE)))


def _sum_numeric_terms(feature: str, terms: Sequence[Row]) -> Column:
    """Build a step function over the terms' bounds. Each interval sums the terms that contain its upper bound."""
    edges = sorted(
        {
            term[bound]
            for term in terms
            for bound in ("above", "up_to")
            if math.isfinite(term[bound])
        }
    )
    sums = [
        _exact_sum(
            term["log_odds"]
            for term in terms
            if term["above"] < upper_bound <= term["up_to"]
        )
        for upper_bound in (*edges, math.inf)
    ]
    return step_function(feature, edges, sums)


def _sum_categorical_terms(feature: str, terms: Sequence[Row]) -> Column:
    by_category = defaultdict(list)
    for term in terms:
        if term["category"] is not None:
            by_category[term["category"]].append(term["log_odds"])
    return lookup_value(
        {category: _exact_sum(log_odds) for category, log_odds in by_category.items()},
        col(feature),
        "double",
    )


def _build_sweep_events(values_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Build sweep-line events with sort key ``at``. Each term starts before the values it matches and ends after."""

    def build_sort_key(number: Column, text: Column, tiebreaker: Column) -> Column:
        value_fields = (
            when(_is_numeric(), number + 0.0).alias("number"),
            when(~_is_numeric(), text).alias("text"),
        )
        return struct("feature", *value_fields, tiebreaker.alias("turn")).alias("at")

    category = when(col("feature") == INTERCEPT, "").otherwise(col("category"))
    start_events_df = terms.select(
        build_sort_key(col("above"), category, when(_is_numeric(), 1).otherwise(-1)),
        "log_odds",
    )
    end_events_df = terms.select(
        build_sort_key(col("up_to"), category, lit(1)), -col("log_odds")
    )
    query_events_df = values_df.select(
        build_sort_key(col("value").try_cast("double"), col("value"), lit(0)), "cell"
    )
    return start_events_df.union(end_events_df).unionByName(
        query_events_df, allowMissingColumns=True
    )


def _compute_running_totals(events_df: DataFrame) -> DataFrame:
    """Compute the running total at each feature value using a parallel prefix sum over range partitions.

    Tasks sum with ``Fraction`` because a term's start and end events must cancel exactly, and no Spark type can
    represent every sum of doubles without rounding.
    """
    partitions = (
        materialize(with_range_partition_id(events_df, "at"))
        .select(PARTITION_ID, "at.*", "cell", "log_odds")
        .groupBy(PARTITION_ID)
    )

    def sum_partition(partition: pa.Table) -> pa.Table:
        total = sum(map(Fraction, partition["log_odds"].drop_null().to_pylist()))
        return pa.table({"piece": partition[PARTITION_ID][:1], "total": [str(total)]})

    totals = dict(
        sorted(
            partitions.applyInArrow(sum_partition, "piece int, total string").collect()
        )
    )
    offsets = dict(
        zip(
            totals,
            accumulate(map(Fraction, totals.values()), initial=Fraction(0)),
            strict=False,
        )
    )

    def compute_prefix_sums(partition: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("feature", "number", "text", "turn")
        ]
        partition = partition.sort_by(sort_keys, null_placement="at_start")
        deltas = map(Fraction, partition["log_odds"].drop_null().to_pylist())
        prefix_sums = accumulate(
            deltas, initial=offsets[partition[PARTITION_ID][0].as_py()]
        )
        rounded_sums = pa.array(
            [float(max(-_MAX_DOUBLE, min(total, _MAX_DOUBLE))) for total in prefix_sums]
        )
        sum_indices = partition["log_odds"].is_valid().to_numpy().cumsum()
        return pa.table(
            {"cell": partition["cell"], "log_odds": rounded_sums.take(sum_indices)}
        ).drop_null()

    return partitions.applyInArrow(compute_prefix_sums, "cell string, log_odds double")


def _to_canonical_string(col_name: str) -> Column:
    """Cast numbers to strings that are equal exactly when the numbers are. Adding zero normalizes -0.0 to 0.0."""
    return (col(col_name) + 0.0).cast("string")
