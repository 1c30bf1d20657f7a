"""Detect feature drift between the scoring data and the training data used to fit the bins and WoE values."""

import math
import sys
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoreloom.operators import woe
from scoreloom.operators.value_counts import ValueCounts


def population_stability(
    training_counts: ValueCounts, scoring_counts: ValueCounts
) -> DataFrame:
    """Compute the population stability index (PSI) over the training bins, with one row per series that has training values.

    Both inputs must count the same series. ``stability_index`` is 0 when the proportions match in every bin, and a
    value above 0.25 usually calls for retraining. It equals the information value for separating the two datasets.

    Three bins are added to the deciles to detect drift in binary and constant features too: the training minimum
    alone, values below the training range, and values above it. ``out_of_range`` counts the scoring rows in the last
    two, to which the classifiers give zero weight.
    """
    bins_by_key = woe.fit_bins(training_counts)
    labeled_df = training_counts.table.withColumn("bad", lit(0)).unionByName(
        scoring_counts.table.withColumn("bad", col("rows"))
    )
    combined_counts = ValueCounts(labeled_df, training_counts.series).only(bins_by_key)
    train_min, train_max = (
        combined_counts.constant(
            {key: bins.edges[index] for key, bins in bins_by_key.items()}, "double"
        )
        for index in (0, -1)
    )
    range_counts_df = combined_counts.table.groupBy(
        combined_counts.name().alias("feature")
    ).agg(
        F.sum("bad").alias("arrivals"),
        F.sum(
            when(~col("number").between(train_min, train_max), col("bad")).otherwise(0)
        ).alias("out_of_range"),
    )
    woe_df = woe.compute_bin_woe(
        combined_counts,
        {key: _with_open_ended_bins(bins) for key, bins in bins_by_key.items()},
    )
    psi_df = woe_df.groupBy("feature").agg(F.sum("iv").alias("stability_index"))
    return range_counts_df.join(psi_df, "feature", "left").fillna(
        {"stability_index": 0.0}
    )


def _with_open_ended_bins(bins: woe.Bins) -> woe.Bins:
    edge_below_min = math.nextafter(bins.edges[0], -sys.float_info.max)
    return replace(
        bins,
        edges=[-sys.float_info.max, edge_below_min, *bins.edges, sys.float_info.max],
    )
