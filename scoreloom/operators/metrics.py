"""Model evaluation metrics per group of predictions, such as a run or a fold. Groups can be of any size.

Classification metrics expect a ``probability`` column and a 0/1 ``is_high_risk`` label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from scoreloom.functions.numbers import finite_or_null, safe_divide, has_multiple_values
from scoreloom.functions.scores import clip, is_high_risk
from scoreloom.operators.ranking import PARTITION_ID, with_range_partition_id
from scoreloom.runtime import materialize
from scoreloom.schema import LABEL

AUC_TOLERANCE = 0.005
BINS_PER_LOGIT = 128
LOGIT_EPSILON = 1e-15


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 at probability >= 0.5. Division by zero gives 0."""
    predicted_positive = is_high_risk(col("probability"), inclusive=True)
    actual_positive = col(LABEL) == 1
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    counts = predictions.groupBy(*group_cols).agg(
        count_if(predicted_positive & actual_positive).alias("tp"),
        count_if(predicted_positive & ~actual_positive).alias("fp"),
        count_if(~predicted_positive & actual_positive).alias("fn"),
        count_if(~predicted_positive & ~actual_positive).alias("tn"),
    )
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` (null if a class is absent). Ties count as half.

    Predictions are bucketed by distinct probability. Buckets are merged within balanced range partitions and then
    across partitions, so no single task processes an entire group.
    """
    buckets = _aggregate_tied_predictions(predictions, group_cols, col("probability"))
    partition_totals = _merge_auc_buckets(
        with_range_partition_id(buckets, *group_cols, "block"),
        [*group_cols, PARTITION_ID],
        "block",
    )
    group_totals = _merge_auc_buckets(partition_totals, group_cols, PARTITION_ID)
    return group_totals.select(
        *group_cols, "positives", "negatives", _pair_fraction("wins", "roc_auc")
    )


def approximate_roc_auc(
    predictions: DataFrame, group_cols: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, usually in one pass that shuffles only a histogram.

    Predictions in the same narrow log-odds bucket are treated as ties. The number of such pairs bounds the error, and
    groups whose bound exceeds ``tolerance`` fall back to the exact computation.
    """
    probability = clip(col("probability"), LOGIT_EPSILON, 1 - LOGIT_EPSILON)
    logit_bucket = floor(log(probability / (1 - probability)) * BINS_PER_LOGIT)
    buckets = _aggregate_tied_predictions(
        predictions,
        group_cols,
        logit_bucket,
        has_multiple_values(col("probability")).alias("mixed"),
    )
    max_pair_error = F.sum(when(col("mixed"), col("wins")).otherwise(0.0)).alias(
        "guessed"
    )
    estimates = materialize(
        _merge_auc_buckets(buckets, group_cols, "block", max_pair_error).select(
            *group_cols,
            "positives",
            "negatives",
            _pair_fraction("wins", "roc_auc"),
            _pair_fraction("guessed", "error"),
        )
    )
    exceeds_tolerance = coalesce(col("error") > tolerance, lit(False))
    fallback_df = estimates.filter(exceeds_tolerance)
    accepted_df = estimates.filter(~exceeds_tolerance).drop("error")
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        roc_auc(
            (
                predictions.join(fallback_df, list(group_cols), "left_semi")
                if group_cols
                else predictions
            ),
            group_cols,
        )
    )


def regression_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``pairs``, ``mse`` and ``r2`` over rows where ``actual`` and ``predicted`` are both finite.

    For a constant target, R-squared is 1 if the predictions are exact and 0 otherwise.
    """
    error = col("predicted") - col("actual")
    mse = avg(error * error)
    raw_r2 = when(
        has_multiple_values(col("actual")), 1 - try_divide(mse, var_pop("actual"))
    )
    r2 = coalesce(raw_r2, (mse == 0).cast("double"))
    return (
        predictions.filter(
            finite_or_null("actual").isNotNull()
            & finite_or_null("predicted").isNotNull()
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("pairs"), mse.alias("mse"), r2.alias("r2"))
    )


def _aggregate_tied_predictions(
    predictions: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    *extra_aggs: Column
) -> DataFrame:
    """Count each class per bucket of tied predictions. Each tied positive-negative pair adds 0.5 to ``wins``."""
    counts = predictions.groupBy(*group_cols, bucket.alias("block")).agg(
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) != 1).alias("negatives"),
        *extra_aggs,
    )
    return counts.withColumn("wins", col("positives") / 2 * col("negatives"))


def _merge_auc_buckets(
    buckets: DataFrame, group_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge ordered buckets per group. A bucket's positives form concordant pairs with all earlier negatives."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn(
            "beaten",
            (F.sum("negatives").over(cumulative_window) - col("negatives")).cast(
                "double"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(col("wins") + col("positives") * col("beaten")).alias("wins"),
            *extra_aggs,
        )
    )


def _pair_fraction(pair_count_col: str, output_col: str) -> Column:
    return try_divide(
        col(pair_count_col), col("positives").cast("double") * col("negatives")
    ).alias(output_col)
