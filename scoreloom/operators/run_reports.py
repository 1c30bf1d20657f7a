"""Evaluation reports for each run's scores, risk bands and loan offers, based on logged predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    max_by,
    when,
)

from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.scores import (
    credit_score,
    is_high_risk,
    is_probability,
    risk_band,
)
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.metrics import (
    classification_metrics,
    regression_metrics,
    roc_auc,
)
from scoreloom.runtime import materialize
from scoreloom.schema import CUSTOMER_ID, LABEL

RUN_ID = "run_id"


def labelled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate predictions with a valid probability and inner-join them to binary customer labels."""
    valid_df = _filter_valid_predictions(predictions)
    return skew_safe_join(
        valid_df.distinct(),
        _binarize_labels(labels),
        CUSTOMER_ID,
        "inner",
        key_source=valid_df,
    )


def loan_offer_metrics(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute regression metrics for each run's suggested amounts and durations against customer loan targets."""
    offers_df = predictions.select(
        "prediction_id", RUN_ID, CUSTOMER_ID, "raw_amount", "raw_duration"
    )
    unpivoted_df = skew_safe_join(
        offers_df.distinct(), targets, CUSTOMER_ID, "inner", key_source=offers_df
    ).selectExpr(
        RUN_ID,
        "stack(2, 'loan_amount', loan_amount, raw_amount, 'loan_duration', double(loan_duration), raw_duration)"
        " AS (target, actual, predicted)",
    )
    return regression_metrics(unpivoted_df, [RUN_ID, "target"])


def run_metrics(
    predictions: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each run's non-null metrics in long format: ``run_id``, ``entry_name`` and ``metric_value``."""
    labelled_df = labelled_predictions(predictions, labels)
    unpivot_kwargs = {
        "variableColumnName": "entry_name",
        "valueColumnName": "metric_value",
    }
    classification_df = classification_metrics(labelled_df, [RUN_ID]).unpivot(
        RUN_ID, ["accuracy", "precision", "recall", "f1"], **unpivot_kwargs
    )
    auc_df = roc_auc(labelled_df, [RUN_ID]).unpivot(
        RUN_ID, ["roc_auc"], **unpivot_kwargs
    )
    regression_df = (
        loan_offer_metrics(predictions, targets)
        .unpivot([RUN_ID, "target"], ["mse", "r2"], **unpivot_kwargs)
        .select(
            RUN_ID,
            concat_ws("_", "target", "entry_name").alias("entry_name"),
            "metric_value",
        )
    )
    return (
        classification_df.unionByName(auc_df)
        .unionByName(regression_df)
        .filter(col("metric_value").isNotNull())
    )


def cutoff_sweep(labelled_df: DataFrame) -> DataFrame:
    """Compute approval and bad rates per run and score cutoff, approving all scores at or above the cutoff."""
    score_counts_df = labelled_df.groupBy(
        RUN_ID, credit_score(col("probability")).alias("cutoff")
    ).agg(count("*").alias("applicants"), F.sum(LABEL).alias("bad"))
    # A run has at most 551 distinct scores, which bounds the size of these window partitions.
    run_window = Window.partitionBy(RUN_ID)
    cutoff_window = run_window.orderBy(desc("cutoff"))
    approved = F.sum("applicants").over(cutoff_window)
    approved_bad = F.sum("bad").over(cutoff_window)
    total_bad = F.sum("bad").over(run_window)
    return score_counts_df.select(
        RUN_ID,
        "cutoff",
        approved.alias("approved"),
        approved_bad.alias("approved_bad"),
        (approved / F.sum("applicants").over(run_window)).alias("approval_rate"),
        (approved_bad / approved).alias("bad_rate"),
        safe_divide(total_bad - approved_bad, total_bad).alias("bad_caught"),
    )


def band_report(labelled_df: DataFrame) -> DataFrame:
    """Report the prediction count, predicted risk and observed bad rate per run and risk band."""
    bands_df = (
        labelled_df.withColumn("score", credit_score(col("probability")))
        .groupBy(RUN_ID, risk_band(col("score")).alias("risk_band"))
        .agg(
            count("*").alias("predictions"),
            avg("probability").alias("mean_probability"),
            avg("score").alias("mean_score"),
            F.sum(LABEL).alias("bad"),
        )
    )
    return bands_df.select(
        RUN_ID,
        "risk_band",
        "predictions",
        (
            col("predictions") / F.sum("predictions").over(Window.partitionBy(RUN_ID))
        ).alias("run_share"),
        "mean_probability",
        "mean_score",
        "bad",
        (col("bad") / col("predictions")).alias("bad_rate"),
    )


def compare_with_baselines(
    runs: DataFrame, predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compare each challenger run with its baseline, using the latest predictions for labelled customers in both."""
    run_pairs_df = runs.select(RUN_ID, "baseline_run_id").dropna()
    latest_df = (
        _filter_valid_predictions(predictions)
        .groupBy(RUN_ID, CUSTOMER_ID)
        .agg(max_by("probability", "prediction_id"))
    )
    # From here on, each customer has at most one row per run, so the customer join keys are not skewed.
    challengers_df = skew_safe_join(
        latest_df.toDF(RUN_ID, CUSTOMER_ID, "challenger"),
        run_pairs_df,
        RUN_ID,
        "inner",
        key_source=predictions,
    )
    paired_df = materialize(
        challengers_df.join(
            latest_df.toDF("baseline_run_id", CUSTOMER_ID, "baseline"),
            ["baseline_run_id", CUSTOMER_ID],
        )
        .join(_binarize_labels(labels), CUSTOMER_ID)
        .select(RUN_ID, LABEL, "challenger", "baseline")
    )

    challenger = col("challenger")
    baseline = col("baseline")
    changes_df = paired_df.groupBy(RUN_ID).agg(
        count("*").alias("shared_customers"),
        count_if(is_high_risk(challenger) != is_high_risk(baseline)).alias(
            "flag_changes"
        ),
        count_if(
            risk_band(credit_score(challenger)) != risk_band(credit_score(baseline))
        ).alias("band_changes"),
    )
    sides = ["challenger", "baseline"]
    auc_df = (
        roc_auc(
            paired_df.unpivot([RUN_ID, LABEL], sides, "side", "probability"),
            [RUN_ID, "side"],
        )
        .groupBy(RUN_ID)
        .agg(
            *(
                F.max(when(col("side") == side, col("roc_auc"))).alias(f"{side}_auc")
                for side in sides
            )
        )
    )
    return (
        run_pairs_df.join(changes_df.join(auc_df, RUN_ID), RUN_ID, "left")
        .fillna(0, ["shared_customers", "flag_changes", "band_changes"])
        .select(
            *run_pairs_df.columns,
            "shared_customers",
            "challenger_auc",
            "baseline_auc",
            "flag_changes",
            "band_changes",
        )
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_probability(col("probability"))).select(
        "prediction_id", RUN_ID, CUSTOMER_ID, "probability"
    )


def _binarize_labels(labels: DataFrame) -> DataFrame:
    return labels.select(CUSTOMER_ID, col(LABEL).eqNullSafe(1).cast("int").alias(LABEL))
