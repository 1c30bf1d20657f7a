"""Weight of evidence (WoE) and information value (IV) of features against a 0/1 label.

A bin's WoE is ``ln(share of all good rows / share of all bad rows)``, so a positive WoE means low risk. A feature's
IV is the sum of ``(good share - bad share) * WoE`` over its bins. Numeric features use quantile bins; categorical
features use one bin per distinct value.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from scoreloom.functions.lookups import count_below, step_function
from scoreloom.operators.features import binning_value
from scoreloom.operators.joins import skew_safe_join, materialize_for_join
from scoreloom.operators.quantiles import Quantiles, exact_quantiles
from scoreloom.operators.scaling import fill_missing
from scoreloom.operators.value_counts import ValueCounts
from scoreloom.runtime import create_small_dataframe

NUM_BINS = 10
MIN_SHARE = 1e-6
IV_THRESHOLD = 0.02
IV_METADATA = "information_value"


@dataclass(frozen=True)
class Bins:
    """Right-closed bins between distinct ``edges``; the first includes the minimum. A single edge yields no bins.

    Missing values are imputed with ``fill`` before binning, or left unbinned if it is None. ``rows`` is the number
    of values used to fit the edges.
    """

    edges: list[float]
    fill: float | None
    rows: int


@dataclass(frozen=True)
class WoeEncoding(Bins):
    """Bins with their WoE values (0 where undefined) and the feature's IV."""

    weights: list[float]
    iv: float


def get_binning_columns(features: Sequence[str]) -> dict[str, Column]:
    """Map each numeric feature to the expression used for binning, as input for ``count_values``."""
    return {name: binning_value(name) for name in features}


def edge_fractions(num_bins: int = NUM_BINS) -> list[Fraction]:
    """Return the quantile probabilities for the edges of equal-frequency bins."""
    return [Fraction(i, num_bins) for i in range(num_bins + 1)]


def fit_bins(counts: ValueCounts, num_bins: int = NUM_BINS) -> dict[Hashable, Bins]:
    """Fit exact quantile bins for each series after median imputation."""
    quantiles = exact_quantiles(counts, edge_fractions(num_bins), fill_missing=True)
    return {
        key: Bins(sorted(set(q.values)), q.median, q.size + q.missing)
        for key, q in quantiles.items()
    }


def bins_from_quantiles(
    quantiles: Mapping[Hashable, Quantiles],
) -> dict[Hashable, Bins]:
    """Build bins from precomputed quantiles, such as estimates at ``edge_fractions``. Missing values are not binned."""
    return {
        key: Bins(sorted(set(q.values)), None, q.size) for key, q in quantiles.items()
    }


def compute_bin_woe(
    counts: ValueCounts,
    bins_by_key: Mapping[Hashable, Bins],
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return the edges, exact counts, class shares, ``woe`` and ``iv`` per series and bin, including empty bins."""
    max_bins = max((len(bins.edges) - 1 for bins in bins_by_key.values()), default=0)
    edges = counts.constant(
        {key: bins.edges for key, bins in bins_by_key.items()}, "array<double>"
    )
    inner_edges = counts.constant(
        {key: bins.edges[1:-1] for key, bins in bins_by_key.items()}, "array<double>"
    )
    fill_value = counts.constant(
        {key: bins.fill for key, bins in bins_by_key.items()}, "double"
    )

    binned_df = counts.table.withColumns(
        {"number": coalesce("number", fill_value), "inner_edges": inner_edges}
    ).withColumn(
        "bin",
        when(
            col("number").isNotNull(),
            count_below("inner_edges", "number", max_bins - 1),
        ),
    )

    def sum_per_bin(column: str) -> Column:
        return expr(
            f"array({', '.join(f'sum(if(bin = {i}, {column}, 0))' for i in range(max(max_bins, 1)))})"
        )

    totals_df = binned_df.groupBy("series").agg(
        F.sum("rows").alias("all_rows"),
        F.sum("bad").alias("all_bad"),
        sum_per_bin("rows").alias("totals"),
        sum_per_bin("bad").alias("bads"),
    )
    bin_counts_df = (
        totals_df.select("*", posexplode("totals").alias("bin", "total"))
        .withColumns(
            {
                "lower_edge": get(edges, col("bin")),
                "upper_edge": get(edges, col("bin") + 1),
                "bad": get("bads", col("bin")),
            }
        )
        .filter(col("upper_edge").isNotNull())
    )
    return _with_woe_and_iv(
        bin_counts_df.drop("totals", "bads").withColumn("feature", counts.name()),
        min_share,
    )


def compute_category_woe(
    counts: ValueCounts, min_share: float = MIN_SHARE
) -> DataFrame:
    """Compute WoE per string series and value, like ``compute_bin_woe``. Nulls count only toward the class totals."""
    totals_df = counts.table.groupBy("series").agg(
        F.sum("rows").alias("all_rows"), F.sum("bad").alias("all_bad")
    )
    categories_df = counts.table.filter(col("text").isNotNull()).select(
        "series",
        counts.name().alias("feature"),
        col("text").alias("category"),
        col("rows").alias("total"),
        "bad",
    )
    # The totals have one row per series, so they are safe to broadcast.
    return _with_woe_and_iv(
        categories_df.join(broadcast(totals_df), "series"), min_share
    )


def fit_woe(
    counts: ValueCounts, num_bins: int = NUM_BINS, min_share: float = MIN_SHARE
) -> dict[Hashable, WoeEncoding]:
    """Fit the bins, WoE values and IV for each numeric series with at least one non-missing value."""
    bins_by_key = fit_bins(counts, num_bins)
    woe_rows_by_key = counts.collect(
        compute_bin_woe(counts, bins_by_key, min_share).select(
            "series", "bin", "woe", "iv"
        )
    )
    encodings = {}
    for key, bins in bins_by_key.items():
        rows = sorted(woe_rows_by_key.get(key, []), key=lambda row: row["bin"])
        weights = [row["woe"] or 0.0 for row in rows]
        encodings[key] = WoeEncoding(
            bins.edges,
            bins.fill,
            bins.rows,
            weights,
            math.fsum(row["iv"] for row in rows),
        )
    return encodings


def with_numeric_woe(df: DataFrame, encodings: Mapping[str, WoeEncoding]) -> DataFrame:
    """Add ``<feature>_woe`` with the WoE of each value's bin, or 0 outside the fitted range.

    The feature's IV is stored in each new column's metadata.
    """
    imputed_columns, woe_columns = {}, {}
    for name, encoding in encodings.items():
        output_col = f"{name}_woe"
        imputed_columns[output_col] = fill_missing(binning_value(name), encoding.fill)
        edges = [math.nextafter(encoding.edges[0], -math.inf), *encoding.edges[1:]]
        woe = coalesce(
            step_function(output_col, edges, [0.0, *encoding.weights, 0.0]), lit(0.0)
        )
        woe_columns[output_col] = woe.alias(
            output_col, metadata={IV_METADATA: encoding.iv}
        )
    return df.withColumns(imputed_columns).select(df["*"], *woe_columns.values())


def with_category_woe(
    df: DataFrame, woe_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_woe`` from a ``compute_category_woe`` table, using 0 for null or unseen values."""
    encoded_df = df
    for name in features:
        lookup_df = (
            woe_df.filter(col("feature") == name)
            .select("category", "woe")
            .toDF(name, f"{name}_woe")
        )
        encoded_df = skew_safe_join(
            encoded_df, materialize_for_join(lookup_df), name, key_source=df
        )
    return encoded_df.fillna(0.0, [f"{name}_woe" for name in features])


def select_features_by_iv(
    encodings: Mapping[str, WoeEncoding], threshold: float = IV_THRESHOLD
) -> dict[str, WoeEncoding]:
    """Return the features with an IV of at least ``threshold``, preserving their order."""
    return {
        name: encoding
        for name, encoding in encodings.items()
        if encoding.iv >= threshold
    }


def rank_features_by_iv(
    spark: SparkSession, encodings: Mapping[str, WoeEncoding]
) -> DataFrame:
    """Rank features by descending IV, breaking ties by name. ``place`` is the 1-based rank."""
    ranked = sorted(encodings.items(), key=lambda item: (-item[1].iv, item[0]))
    rows = [
        (name, len(encoding.weights), encoding.iv, rank)
        for rank, (name, encoding) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, bins int, iv double, place int"
    ).coalesce(1)


def _with_woe_and_iv(bin_counts_df: DataFrame, min_share: float) -> DataFrame:
    """Add class shares, WoE and IV, computed from ``total``, ``bad``, ``all_rows`` and ``all_bad``.

    If a class is absent, its share and the WoE are null and the IV is 0.
    """

    def compute_share(bin_count: Column, class_total: Column) -> Column:
        return when(class_total > 0, greatest(bin_count / class_total, lit(min_share)))

    good_count = col("total") - col("bad")
    bad_share = compute_share(col("bad"), col("all_bad"))
    good_share = compute_share(good_count, col("all_rows") - col("all_bad"))
    woe = log(good_share / bad_share)
    return bin_counts_df.withColumns(
        {
            "good": good_count,
            "bad_pct": bad_share,
            "good_pct": good_share,
            "woe": woe,
            "iv": coalesce((good_share - bad_share) * woe, lit(0.0)),
        }
    ).drop("all_rows", "all_bad")
