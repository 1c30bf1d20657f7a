"""Batch scoring: produce exactly one response or reject reason per request."""

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from scoreloom.models.classifiers import train_classifier
from scoreloom.models.derivation import split_feature_stages
from scoreloom.models.learners import Logistic
from scoreloom.models.predictors import predict_each
from scoreloom.models.regressors import PREDICTED
from scoreloom.operators.columns import ensure_columns
from scoreloom.operators.features import (
    clean_transactions,
    customer_features,
    customer_history,
    labelled_customers,
)
from scoreloom.operators.requests import (
    REASON,
    REQUEST,
    select_accepted_features,
    is_accepted,
    rejections,
    validate_and_enrich_requests,
)
from scoreloom.operators.scorecard import Scorecard, with_score_percentile
from scoreloom.plans.train import DEFAULT_SETTINGS, TrainingSettings, train_loans
from scoreloom.runtime import materialize, run_concurrently, scratch_scope
from scoreloom.sources.stored import StoredTables
from scoreloom.sources.workspace import Workspace

RESPONSES, REJECTS = "responses", "rejects"


class Scorer(Protocol):
    """Interface for scoring requests, implemented by trained models, the amount rules and scorecards."""

    def respond(self, rows: DataFrame, key: str) -> DataFrame:
        """Score rows containing the 17 features; return the key, response columns and optional ``reject_reason``."""


def publish_history(raw_df: DataFrame, workspace: Workspace) -> None:
    """Overwrite the stored customer history with one computed from the raw transactions."""
    workspace.history.replace(customer_history(raw_df))


def train_missing_models(
    raw_df: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> None:
    """Train and save any scoring models the workspace is missing: an untuned logistic classifier and the regressors."""
    classifier, *regressors = workspace.models.load_for_scoring()

    def train_risk_classifier() -> None:
        customers = materialize(labelled_customers(clean_transactions(raw_df), labels))
        workspace.models.save(Logistic.name, train_classifier(customers, Logistic()))

    training_tasks = [] if classifier else [train_risk_classifier]
    if not all(regressors):
        training_tasks.append(partial(train_loans, raw_df, workspace, settings))
    run_concurrently(workspace.spark, training_tasks)


def score_requests(
    requests: DataFrame, scorer: Scorer, workspace: Workspace
) -> DataFrame:
    """Deduplicate requests, score them against the stored history and overwrite the workspace's ``answers``."""
    with scratch_scope(workspace.spark):
        workspace.answers.replace_all(
            build_scoring_tables(requests, workspace.scoring_history(), scorer)
        )
    return read_scoring_results(workspace.answers)


def build_scoring_tables(
    requests: DataFrame, history: DataFrame, scorer: Scorer, drop_copies: bool = True
) -> dict[str, DataFrame]:
    """Build the responses and rejects tables to publish in one commit. Shared by batch and streaming scoring."""
    validated_df = materialize(
        validate_and_enrich_requests(requests, history, drop_copies)
    )
    scored_df = ensure_columns(
        scorer.respond(select_accepted_features(validated_df), REQUEST),
        {REASON: "string"},
    )
    scored_df = materialize(scored_df)
    reject_reasons = validated_df.select(REQUEST, REASON).union(
        scored_df.select(REQUEST, REASON)
    )
    return {
        RESPONSES: scored_df.filter(is_accepted()).drop(REASON),
        REJECTS: rejections(requests, reject_reasons),
    }


def read_scoring_results(result_tables: StoredTables) -> DataFrame:
    """Read batch or streaming results as one row per request, with either its reject reason or its response."""
    rejects, responses = result_tables.read_all(
        {REJECTS: f"{REQUEST} bigint, {REASON} string", RESPONSES: None}
    )
    return rejects.unionByName(responses, allowMissingColumns=True)


def predict_loans(transactions: DataFrame, workspace: Workspace) -> DataFrame:
    """Add the derived features and predictions of both saved loan regressors to raw transactions.

    Features are derived once, unless the two regressors were saved with different column names.
    """
    applied_params, pending_models = None, {}
    for target, output_col in PREDICTED.items():
        feature_pipeline, model = split_feature_stages(workspace.models.load(target))
        if applied_params != (
            stage_params := [stage.explainParams() for stage in feature_pipeline.stages]
        ):
            transactions = feature_pipeline.transform(
                predict_each(pending_models, transactions)
            )
            applied_params = stage_params
            pending_models = {}
        pending_models[output_col] = model
    return predict_each(pending_models, transactions)


def score_portfolio(
    raw_df: DataFrame, scorecard: Scorecard, workspace: Workspace
) -> DataFrame:
    """Score every customer on their latest features and overwrite the workspace's ``customer_scores``."""
    scored_df = materialize(
        scorecard.respond(customer_features(clean_transactions(raw_df)), "customer_id")
    )
    return workspace.table("customer_scores").replace(with_score_percentile(scored_df))
