"""Metrics and reports on the logged predictions of past model runs."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import metrics, run_reports
from scoreloom.operators.loans import compute_loan_targets
from scoreloom.operators.run_reports import RUN_ID
from scoreloom.queries.tables import Tables
from scoreloom.sources.workspace import Workspace


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each run."""
    metrics_df = metrics.classification_metrics(
        Tables(spark, data_dir).labelled_predictions(), [RUN_ID]
    )
    return metrics_df.withColumnsRenamed(
        {"precision": "pos_precision", "recall": "pos_recall"}
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return metrics.roc_auc(Tables(spark, data_dir).labelled_predictions(), [RUN_ID])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.005, using a histogram to avoid a sort."""
    auc_df = metrics.approximate_roc_auc(
        Tables(spark, data_dir).labelled_predictions(), [RUN_ID]
    )
    return auc_df.withColumnRenamed("roc_auc", "approx_auc")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error and R-squared of each run's loan amount and duration predictions."""
    tables = Tables(spark, data_dir)
    return run_reports.loan_offer_metrics(
        tables.read("past_predictions"), compute_loan_targets(tables.transactions())
    )


def run_results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's parameters and metrics to a new run log and return its contents."""
    tables = Tables(spark, data_dir)
    run_log = Workspace.fresh(spark, "run-log").run_log
    targets = compute_loan_targets(tables.transactions())
    metrics_df = run_reports.run_metrics(
        tables.read("past_predictions"), tables.labels(), targets
    )
    run_log.record_all(tables.read("model_runs"), metrics_df)
    return run_log.read()


def score_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals and the bad capture rate for each run and candidate score cutoff."""
    return run_reports.cutoff_sweep(Tables(spark, data_dir).labelled_predictions())


def risk_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prediction count, predicted risk and observed bad rate for each run and risk band."""
    return run_reports.band_report(Tables(spark, data_dir).labelled_predictions())


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger run with its baseline on the customers scored by both."""
    tables = Tables(spark, data_dir)
    runs = tables.read("model_runs")
    predictions = tables.read("past_predictions")
    return run_reports.compare_with_baselines(runs, predictions, tables.labels())
