"""Command-line interface with one subcommand per job, each taking its inputs and an output workspace folder."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.scores import SCALES
from scoreloom.operators.features import clean_transactions, labelled_customers
from scoreloom.operators.scorecard import Scorecard
from scoreloom.operators.segments import LABEL_RULES
from scoreloom.plans import backtest, feed, ingest, prepare, profile, score, train
from scoreloom.runtime import build_session
from scoreloom.schema import CUSTOMER_ID, ROW_ORDER, DEFAULT_RAW_COLUMNS, RawColumns
from scoreloom.sources import csv_exports, inputs
from scoreloom.sources.workspace import Workspace
from scoreloom.streaming import requests as request_streams
from scoreloom.streaming import transactions as transaction_streams

logger = logging.getLogger(__name__)

OPTIONS = {
    "workspace": {
        "required": True,
        "help": "folder that holds the tables, models and checkpoints of all jobs",
    },
    "transactions": {"required": True, "help": "file or folder of raw transactions"},
    "format": {
        "choices": (*inputs.LEDGER_FORMATS, "exports"),
        "default": "parquet",
        "help": "format of the transactions; 'exports' are CSV files with differing headers, which are ingested first",
    },
    "exports": {"required": True, "help": "folder of raw CSV exports"},
    "labels": {
        "required": True,
        "help": "Parquet table of customer_id and is_high_risk",
    },
    "feed": {"required": True, "help": "Parquet table of delivered transactions"},
    "requests": {"required": True, "help": "file or folder of scoring requests"},
    "request-format": {
        "choices": ("parquet", "jsonl"),
        "default": "parquet",
        "help": "format of the requests",
    },
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "interval": {
        "help": "keep running with a batch per interval, such as '1 minute'; by default catch up and end"
    },
    "files-per-batch": {"type": int, "help": "most files to read in one batch"},
    "scorecard": {
        "help": "Parquet table of scorecard terms to answer with, instead of the saved models"
    },
    "terms": {"required": True, "help": "Parquet table of scorecard terms"},
    "scale": {
        "choices": tuple(SCALES),
        "default": "coded",
        "help": "600 points mean a risk of 95%% or of 5%%",
    },
    "risky-segment": {
        "choices": tuple(LABEL_RULES),
        "default": "most_engaged",
        "help": "segment to label high risk",
    },
    "holdout-by": {
        "choices": (ROW_ORDER, CUSTOMER_ID),
        "default": ROW_ORDER,
        "help": "hold out rows or whole customers",
    },
    "strict-times": {
        "action": "store_true",
        "help": "stop, and save nothing, if a payment has an invalid time",
    },
    "gzip": {
        "action": "store_true",
        "help": "compress the files, which is advisable for a large ledger",
    },
    "time-column": {
        "default": DEFAULT_RAW_COLUMNS.time,
        "help": "column of the transactions' time",
    },
    "customer-column": {
        "default": DEFAULT_RAW_COLUMNS.customer,
        "help": "column of the transactions' customer",
    },
    "amount-column": {
        "default": DEFAULT_RAW_COLUMNS.amount,
        "help": "column of the transactions' amount",
    },
    "train-missing": {
        "nargs": 2,
        "metavar": ("TRANSACTIONS", "LABELS"),
        "help": "Parquet tables from which to first build the history and the models that the workspace lacks",
    },
    "table": {
        "required": True,
        "help": "a table of the workspace, such as run_log or answers/responses",
    },
    "rows": {"type": int, "default": 50, "help": "number of rows to print"},
}


def _ingest(args: Namespace, workspace: Workspace) -> None:
    """Load raw CSV exports into one typed table, and quarantine malformed lines."""
    ingest.ingest_exports(args.exports, workspace)


def _describe_exports(args: Namespace, workspace: Workspace) -> None:
    """Summarize every numeric column of every raw CSV export."""
    lines = csv_exports.read_export_lines(workspace.spark, args.exports)
    workspace.table("export_summary").replace(
        csv_exports.describe_numeric_columns(lines)
    )


def _profile(args: Namespace, workspace: Workspace) -> None:
    """Write the data profiling report for raw transactions, and print its summary."""
    raw_df = _read_transactions(args, workspace)
    profile.profile_ledger(raw_df, workspace).show(len(raw_df.columns), truncate=False)


def _prepare(args: Namespace, workspace: Workspace) -> None:
    """Build the processed table with its proxy label, the preprocessor, the history and the feature report."""
    prepare.prepare(_read_transactions(args, workspace), workspace, args.risky_segment)


def _export(args: Namespace, workspace: Workspace) -> None:
    """Write the processed table as CSV, and print the output folder."""
    prepare.export_csv(workspace.processed.read(), workspace, args.gzip)
    print(workspace.processed_csv.latest())


def _train(args: Namespace, workspace: Workspace) -> None:
    """Prepare the data if needed, train all four models, and print their holdout metrics."""
    train.train_all(_read_transactions(args, workspace), workspace).show(truncate=False)


def _train_classifiers(args: Namespace, workspace: Workspace) -> None:
    """Tune and save both risk classifiers on known labels."""
    labels = inputs.read_parquet(workspace.spark, args.labels, "risk_labels")
    train.train_classifiers(
        labelled_customers(
            clean_transactions(_read_transactions(args, workspace)), labels
        ),
        workspace,
    )


def _train_loans(args: Namespace, workspace: Workspace) -> None:
    """Train and save the loan amount and loan duration regressors."""
    raw_df = _read_transactions(args, workspace)
    columns = RawColumns(args.time_column, args.customer_column, args.amount_column)
    train.train_loans(
        raw_df,
        workspace,
        train.DEFAULT_SETTINGS,
        args.holdout_by,
        columns,
        args.strict_times,
    )


def _predict_loans(args: Namespace, workspace: Workspace) -> None:
    """Predict a loan amount and duration for raw transactions with the saved regressors."""
    workspace.table("loan_predictions").replace(
        score.predict_loans(_read_transactions(args, workspace), workspace)
    )


def _rebuild_history(args: Namespace, workspace: Workspace) -> None:
    """Rebuild the customer history lookup table used for scoring."""
    score.publish_history(_read_transactions(args, workspace), workspace)


def _refresh_ledger(args: Namespace, workspace: Workspace) -> None:
    """Upsert new feed records into the stored ledger, and update the customer history."""
    feed_df = inputs.read_parquet(workspace.spark, args.feed, "txn_feed")
    feed.refresh_history(_read_transactions(args, workspace), feed_df, workspace)


def _score(args: Namespace, workspace: Workspace) -> None:
    """Score a batch of requests, overwriting the previous batch's responses and rejects."""
    if args.request_format == "jsonl":
        requests = inputs.read_request_lines(workspace.spark, args.requests)
    else:
        requests = inputs.read_parquet(workspace.spark, args.requests, "score_requests")
    if args.train_missing:
        raw_df = inputs.read_ledger(workspace.spark, args.train_missing[0])
        labels = inputs.read_parquet(
            workspace.spark, args.train_missing[1], "risk_labels"
        )
        score.train_missing_models(raw_df, labels, workspace, train.DEFAULT_SETTINGS)
        if not workspace.history.stored.exists():
            score.publish_history(raw_df, workspace)
    if args.scorecard:
        score.score_requests(
            requests, _load_scorecard(args.scorecard, args.scale, workspace), workspace
        )
    else:
        score.score_requests(
            requests, workspace.models.predictors(SCALES[args.scale]), workspace
        )


def _score_portfolio(args: Namespace, workspace: Workspace) -> None:
    """Score every customer with a scorecard, overwriting the customer score table."""
    score.score_portfolio(
        _read_transactions(args, workspace),
        _load_scorecard(args.terms, args.scale, workspace),
        workspace,
    )


def _backtest(args: Namespace, workspace: Workspace) -> None:
    """Backtest a scorecard on every past payment, using the point-in-time history from just before it."""
    backtest.replay_ledger(
        _read_transactions(args, workspace),
        _load_scorecard(args.terms, args.scale, workspace),
        workspace,
    )


def _report_band_migration(args: Namespace, workspace: Workspace) -> None:
    """Merge the feed, rescore all customers, and count the migrations between risk bands."""
    feed_df = inputs.read_parquet(workspace.spark, args.feed, "txn_feed")
    labels = inputs.read_parquet(workspace.spark, args.labels, "risk_labels")
    backtest.compute_band_migration(
        _read_transactions(args, workspace),
        feed_df,
        labels,
        workspace,
        SCALES[args.scale],
    )


def _stream_responses(args: Namespace, workspace: Workspace) -> None:
    """Score streaming requests with exactly-once semantics."""
    requests = _read_stream(args, workspace, "score_requests")
    if args.scorecard:
        scorecard = _load_scorecard(args.scorecard, args.scale, workspace)
        query = request_streams.score_request_stream(
            requests, scorecard, workspace, args.interval
        )
    else:
        query = request_streams.score_stream_with_saved_models(
            requests, workspace, SCALES[args.scale], args.interval
        )
    query.awaitTermination()


def _stream_outcomes(args: Namespace, workspace: Workspace) -> None:
    """Count streaming requests by hour and outcome."""
    requests = _read_stream(args, workspace, "score_requests")
    request_streams.count_outcomes(
        requests, workspace, args.interval
    ).awaitTermination()


def _stream_history(args: Namespace, workspace: Workspace) -> None:
    """Build and incrementally update the customer history from streaming transactions."""
    transactions = _read_stream(args, workspace, "payment_txns")
    transaction_streams.maintain_history(
        transactions, workspace, args.interval
    ).awaitTermination()


def _stream_alerts(args: Namespace, workspace: Workspace) -> None:
    """Flag streaming feed records whose amount is outside the outlier bounds fitted on the given transactions."""
    outlier_bounds = transaction_streams.fit_amount_fences(
        _read_transactions(args, workspace)
    )
    feed_df = _read_stream(args, workspace, "txn_feed")
    transaction_streams.alert_on_outliers(
        feed_df, outlier_bounds, workspace, args.interval
    ).awaitTermination()


def _show(args: Namespace, workspace: Workspace) -> None:
    """Print the first rows of a workspace table."""
    name, _, section = args.table.partition("/")
    readers = {
        "history": workspace.history.read,
        "ledger": workspace.ledger.read,
        "profile": lambda: profile.read_section(
            workspace, section or "profile_columns"
        ),
        transaction_streams.ALERTS_TABLE: lambda: transaction_streams.read_alerts(
            workspace
        ),
    }
    readers.get(
        name, lambda: workspace.table(name).read_all({section: None})[0]
    )().show(args.rows, truncate=False)


def _list_superseded(args: Namespace, workspace: Workspace) -> None:
    """List the folders of superseded tables and models, for a retention job."""
    for folder in workspace.superseded():
        print(folder)


_LEDGER_OPTIONS = ("transactions", "format")
_COLUMN_OPTIONS = ("time-column", "customer-column", "amount-column")
_STREAM_OPTIONS = ("inbox", "interval", "files-per-batch")
COMMANDS = {
    "ingest": (_ingest, "exports"),
    "describe-exports": (_describe_exports, "exports"),
    "profile": (_profile, *_LEDGER_OPTIONS),
    "prepare": (_prepare, *_LEDGER_OPTIONS, "risky-segment"),
    "export": (_export, "gzip"),
    "train": (_train, *_LEDGER_OPTIONS),
    "train-classifiers": (_train_classifiers, *_LEDGER_OPTIONS, "labels"),
    "train-loans": (
        _train_loans,
        *_LEDGER_OPTIONS,
        "holdout-by",
        "strict-times",
        *_COLUMN_OPTIONS,
    ),
    "predict-loans": (_predict_loans, *_LEDGER_OPTIONS),
    "history": (_rebuild_history, *_LEDGER_OPTIONS),
    "refresh": (_refresh_ledger, *_LEDGER_OPTIONS, "feed"),
    "score": (
        _score,
        "requests",
        "request-format",
        "scorecard",
        "scale",
        "train-missing",
    ),
    "score-portfolio": (_score_portfolio, *_LEDGER_OPTIONS, "terms", "scale"),
    "replay": (_backtest, *_LEDGER_OPTIONS, "terms", "scale"),
    "migrate-bands": (
        _report_band_migration,
        *_LEDGER_OPTIONS,
        "feed",
        "labels",
        "scale",
    ),
    "stream-answers": (_stream_responses, *_STREAM_OPTIONS, "scorecard", "scale"),
    "stream-outcomes": (_stream_outcomes, *_STREAM_OPTIONS),
    "stream-history": (_stream_history, *_STREAM_OPTIONS),
    "stream-alerts": (_stream_alerts, *_STREAM_OPTIONS, *_LEDGER_OPTIONS),
    "show": (_show, "table", "rows"),
    "superseded": (_list_superseded,),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Credit scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("workspace", *options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. Missing or rejected input logs a one-line error and returns 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.run(args, Workspace(build_session(), args.workspace.rstrip("/")))
    except (FileNotFoundError, train.UnreadableTimes) as error:
        logger.error("%s", error)
        return 1
    return 0


def _read_transactions(args: Namespace, workspace: Workspace) -> DataFrame:
    if args.format == "exports":
        return ingest.ingest_exports(args.transactions, workspace).as_ledger()
    return inputs.read_ledger(workspace.spark, args.transactions, args.format)


def _read_stream(args: Namespace, workspace: Workspace, table: str) -> DataFrame:
    return inputs.read_stream(workspace.spark, args.inbox, table, args.files_per_batch)


def _load_scorecard(path: str, scale: str, workspace: Workspace) -> Scorecard:
    return Scorecard.from_terms(
        inputs.read_parquet(workspace.spark, path, "scorecard_terms"), SCALES[scale]
    )
