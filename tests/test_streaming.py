"""Streaming results match batch results, even after a crash between writing a batch and committing it."""

import pytest
from scoreloom.operators.scorecard import Scorecard
from scoreloom.plans.score import (
    publish_history,
    read_scoring_results,
    score_requests,
    train_missing_models,
)
from scoreloom.queries import features_sql, scoring_sql
from scoreloom.schema import HISTORY_TYPES
from scoreloom.sources.inputs import read_stream
from scoreloom.streaming import batches
from scoreloom.streaming.copies import deduplicate_within_batches
from scoreloom.streaming.requests import (
    score_request_stream,
    score_stream_with_saved_models,
    count_outcomes,
    read_outcomes,
)
from scoreloom.streaming.transactions import (
    alert_on_outliers,
    fit_amount_fences,
    maintain_history,
    read_alerts,
)
from tests.compare import (
    assert_same_rows,
    run_sql_to_pandas,
    run_sql_to_arrow,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture
def arriving(spark, tables, tmp_path):
    """Return a factory that streams a table in two micro-batches. With ``twice``, each holds the full table."""

    def create_stream(table: str, twice: bool = False):
        df = tables.read(table)
        input_dir = str(tmp_path / "inbox")
        for batch_df in (df, df) if twice else df.randomSplit([1.0, 1.0], seed=1):
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        return read_stream(spark, input_dir, table, files_per_batch=1)

    return create_stream


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a streaming query just after its last batch is written, then restarts it."""
    publish_batch = batches.publish_batch

    def publish_then_crash(publish, name, batch, batch_id):
        publish_batch(publish, name, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("planned crash")

    def run(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planned crash"
        ):
            patch.setattr(batches, "publish_batch", publish_then_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize("twice", [False, True])
def test_requests_are_scored_exactly_once(
    tables, made_up_dir, workspace, arriving, run_with_crash, twice
):
    publish_history(tables.ledger(), workspace)
    requests = arriving("score_requests", twice)
    scorecard = Scorecard.from_terms(tables.read("scorecard_terms"))
    run_with_crash(lambda: score_request_stream(requests, scorecard, workspace))
    assert_same_rows(
        read_scoring_results(workspace.streamed_answers),
        run_sql_to_arrow(scoring_sql.SCORECARD_RESULTS, made_up_dir),
    )


def test_requests_are_counted_exactly_once(
    tables, made_up_dir, workspace, arriving, run_with_crash
):
    publish_history(tables.ledger(), workspace)
    requests = arriving("score_requests")
    run_with_crash(lambda: count_outcomes(requests, workspace))
    expected = (
        run_sql_to_pandas(scoring_sql.ENRICHED_REQUESTS, made_up_dir)
        .reject_reason.fillna("accepted")
        .value_counts()
    )
    assert (
        to_pandas(read_outcomes(workspace)).groupby("outcome").requests.sum().to_dict()
        == expected.to_dict()
    )


def test_transactions_update_history_exactly_once(
    made_up_dir, workspace, arriving, run_with_crash
):
    transactions = arriving("payment_txns")
    run_with_crash(lambda: maintain_history(transactions, workspace))
    history = workspace.history.read().select(*HISTORY_TYPES)
    assert_same_rows(
        history, run_sql_to_arrow(features_sql.CUSTOMER_AMOUNT_STATS, made_up_dir)
    )


def test_each_outlier_raises_one_alert(tables, workspace, arriving):
    fences = fit_amount_fences(tables.ledger())
    alert_on_outliers(
        arriving("txn_feed", twice=True), fences, workspace
    ).awaitTermination()
    alerts = (
        read_alerts(workspace)
        .where("beyond_usual")
        .select("amount", "customer_id", "direction")
    )
    assert collect_sorted_tuples(alerts) == [
        (-9e6, "passing through", "low"),
        (9e6, None, "high"),
    ]


def test_no_alerts_when_ledger_amounts_are_all_null(tables, workspace, arriving):
    fences = fit_amount_fences(tables.ledger().where("amount IS NULL"))
    alert_on_outliers(arriving("txn_feed"), fences, workspace).awaitTermination()
    assert read_alerts(workspace).isEmpty()


def test_deduplication_keeps_one_row_per_key_per_partition(spark):
    large_key = 2**62
    df = spark.range(0, 3000, 1, 2).selectExpr(
        f"CASE WHEN id < 3 THEN {large_key} + id WHEN id % 2 = 0 THEN 7 END AS key"
    )
    assert [
        key for (key,) in collect_sorted_tuples(deduplicate_within_batches(df, "key"))
    ] == [None, None, 7, 7, large_key, large_key + 1, large_key + 2]
