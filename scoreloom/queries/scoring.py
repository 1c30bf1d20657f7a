"""Queries for request validation, request scoring and portfolio scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scoreloom.functions import scores
from scoreloom.models.predictors import RAW_OUTPUTS
from scoreloom.operators import requests
from scoreloom.operators.requests import REASON, REQUEST
from scoreloom.operators.scorecard import Scorecard
from scoreloom.plans.backtest import compute_band_migration, replay_ledger
from scoreloom.plans.score import (
    publish_history,
    score_portfolio,
    score_requests,
    train_missing_models,
)
from scoreloom.plans.train import DEFAULT_SETTINGS, TrainingSettings
from scoreloom.queries.tables import Tables
from scoreloom.runtime import materialize
from scoreloom.schema import CUSTOMER_ID
from scoreloom.sources.workspace import Workspace


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's typed fields or reject reason, and write rejected requests to a rejects table."""
    requests_df = Tables(spark, data_dir).read("score_requests")
    parsed_df = materialize(
        requests.parse_requests(requests_df).drop(requests.BODY).distinct()
    )
    Workspace.fresh(spark, "validate").table("rejects").replace(
        requests.rejections(requests_df, parsed_df)
    )
    return parsed_df.select(REQUEST, REASON, *requests.REQUEST_FIELDS)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 model features for each valid request whose customer has a transaction history."""
    return Tables(spark, data_dir).request_features()


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests that cannot be scored because the customer is missing from the stored history."""
    tables = Tables(spark, data_dir)
    history_df = _create_workspace_with_history(tables).history_or_empty()
    validated_df = requests.validate_and_enrich_requests(
        tables.read("score_requests"), history_df
    )
    return validated_df.filter(col(REASON) == requests.UNKNOWN_CUSTOMER).select(
        REQUEST, CUSTOMER_ID, "amount"
    )


def credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a credit score and risk band on both the coded and documented scales."""
    predictions_df = (
        Tables(spark, data_dir)
        .read("past_predictions")
        .select("prediction_id", "probability")
        .distinct()
    )
    coded_score = scores.credit_score(col("probability"), scores.CODED_SCALE)
    documented_score = scores.credit_score(col("probability"), scores.DOCUMENTED_SCALE)
    return predictions_df.select(
        "prediction_id",
        coded_score.alias("credit_score"),
        scores.risk_band(coded_score).alias("risk_band"),
        documented_score.alias("documented_score"),
        scores.risk_band(documented_score).alias("documented_band"),
    )


def scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged prediction's raw model outputs to a six-field response or a reject reason."""
    predictions_df = (
        Tables(spark, data_dir)
        .read("past_predictions")
        .select("prediction_id", *RAW_OUTPUTS)
        .distinct()
    )
    raw = [col(name) for name in RAW_OUTPUTS]
    fields = (
        when(col(REASON).isNull(), value).alias(name)
        for name, value in scores.response_fields(*raw).items()
    )
    return predictions_df.withColumn(REASON, scores.response_error(*raw)).select(
        "prediction_id", REASON, *fields
    )


def score_requests_job(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score all requests with saved models, training them first because the model store starts empty."""
    tables = Tables(spark, data_dir)
    workspace = _create_workspace_with_history(tables)
    train_missing_models(tables.ledger(), tables.labels(), workspace, settings)
    return score_requests(
        tables.read("score_requests"), workspace.models.predictors(), workspace
    ).drop("fallback")


def score_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with an empty model store, which triggers the amount-based fallback rules."""
    tables = Tables(spark, data_dir)
    workspace = _create_workspace_with_history(tables)
    return score_requests(
        tables.read("score_requests"), workspace.models.predictors(), workspace
    ).drop("probability")


def scorecard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the stored additive scorecard."""
    tables = Tables(spark, data_dir)
    return score_requests(
        tables.read("score_requests"),
        _load_scorecard(tables),
        _create_workspace_with_history(tables),
    )


def scorecard_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's scorecard result and the fraction of the portfolio with a lower score."""
    tables = Tables(spark, data_dir)
    return score_portfolio(
        tables.ledger(), _load_scorecard(tables), Workspace.fresh(spark, "portfolio")
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that lower each scored request's score the most."""
    tables = Tables(spark, data_dir)
    return _load_scorecard(tables).reasons(tables.request_features(), REQUEST)


def replay_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scorecard by scoring each past payment against the customer's history just before it."""
    tables = Tables(spark, data_dir)
    return replay_ledger(
        tables.ledger(), _load_scorecard(tables), Workspace.fresh(spark, "replay")
    )


def band_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability, score and band from the saved classifier, before and after the feed merge."""
    tables = Tables(spark, data_dir)
    return compute_band_migration(
        tables.ledger(),
        tables.read("txn_feed"),
        tables.labels(),
        Workspace.fresh(spark, "bands"),
    )


def _load_scorecard(tables: Tables) -> Scorecard:
    return Scorecard.from_terms(tables.read("scorecard_terms"))


def _create_workspace_with_history(tables: Tables) -> Workspace:
    workspace = Workspace.fresh(tables.spark, "scoring")
    publish_history(tables.ledger(), workspace)
    return workspace
