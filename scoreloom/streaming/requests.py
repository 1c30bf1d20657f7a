"""Streaming jobs for scoring requests.

Customer history is joined per micro-batch, so that skewed customer keys can be spread across tasks. The join always
uses the history snapshot from startup. Responses are final, so a stream fails before its first batch if it cannot read
the history or a saved model.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.scores import CODED_SCALE, ScoreScale
from scoreloom.functions.times import hour_start
from scoreloom.operators.requests import REASON, REQUEST, validate_and_enrich_requests
from scoreloom.plans.score import Scorer, build_scoring_tables
from scoreloom.sources.stored import WriterProgress
from scoreloom.sources.workspace import Workspace
from scoreloom.streaming.batches import publish_batches
from scoreloom.streaming.copies import deduplicate_by_key

OUTCOMES_TABLE = "request_outcomes"
OUTCOME_SCHEMA = (
    "hour_start timestamp, outcome string, requests bigint, total_amount double"
)


def score_request_stream(
    requests: DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request once using the batch scoring logic, and append the results to ``streamed_answers``."""
    history = workspace.scoring_history()

    def write_batch(df: DataFrame, progress: WriterProgress) -> None:
        workspace.streamed_answers.append_all(
            build_scoring_tables(df, history, scorer, drop_copies=False), progress
        )

    return publish_batches(
        deduplicate_by_key(requests, REQUEST),
        workspace,
        "answers",
        write_batch,
        interval,
    )


def score_stream_with_saved_models(
    requests: DataFrame,
    workspace: Workspace,
    scale: ScoreScale = CODED_SCALE,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``score_request_stream`` with the workspace models. Fall back to amount rules only if one was never saved."""
    return score_request_stream(
        requests,
        replace(workspace.models, strict=True).predictors(scale),
        workspace,
        interval,
    )


def count_outcomes(
    requests: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of request counts by UTC hour of receipt and outcome (accepted, or the rejection reason)."""
    history = workspace.scoring_history()

    def write_batch(df: DataFrame, progress: WriterProgress) -> None:
        batch_outcomes = validate_and_enrich_requests(
            df, history, drop_copies=False
        ).select(
            hour_start(col("received_at")),
            coalesce(REASON, lit("accepted")),
            lit(1),
            "amount",
        )
        totals = (
            read_outcomes(workspace)
            .union(batch_outcomes)
            .groupBy("hour_start", "outcome")
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("total_amount").alias("total_amount"),
            )
        )
        workspace.table(OUTCOMES_TABLE).replace(totals, progress)

    return publish_batches(
        deduplicate_by_key(requests, REQUEST),
        workspace,
        OUTCOMES_TABLE,
        write_batch,
        interval,
    )


def read_outcomes(workspace: Workspace) -> DataFrame:
    """Read the hourly outcome counts. ``total_amount`` is null for invalid requests, whose amounts are unreliable."""
    return workspace.table(OUTCOMES_TABLE).read(OUTCOME_SCHEMA)
