"""Scorecard backtesting on the ledger and customer risk band migration analysis."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from scoreloom.functions.scores import CODED_SCALE, ScoreScale, credit_score, risk_band
from scoreloom.models.classifiers import train_classifier
from scoreloom.models.learners import Logistic
from scoreloom.models.predictors import predict
from scoreloom.operators.features import (
    clean_transactions,
    customer_features,
    label_customers,
    with_date_parts,
)
from scoreloom.operators.requests import REASON, UNKNOWN_CUSTOMER, is_accepted
from scoreloom.operators.running_history import HAS_HISTORY, with_prior_statistics
from scoreloom.operators.scorecard import Scorecard
from scoreloom.operators.sieve import filter_by_keys
from scoreloom.plans.feed import merge_feed
from scoreloom.runtime import materialize, scratch_scope
from scoreloom.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_ID,
    CUSTOMER_STATS,
    MONETARY_COLUMNS,
    ROW_ORDER,
    TXN_TIME,
)
from scoreloom.sources.ledger import FEED
from scoreloom.sources.workspace import Workspace

REPLAYED = "replayed_scores"
MIGRATION = "band_migration"
SCORES, MOVES = "customer_scores", "moves"


def replay_ledger(
    raw_df: DataFrame, scorecard: Scorecard, workspace: Workspace
) -> DataFrame:
    """Score each past payment against its customer's point-in-time history and overwrite ``replayed_scores``.

    A payment requires a customer, a positive amount and a valid timestamp. Only earlier transactions count as
    history; a payment with none is rejected as 'unknown_customer'.
    """
    with scratch_scope(workspace.spark):
        transactions = clean_transactions(raw_df).select(
            ROW_ORDER, CUSTOMER_ID, TXN_TIME, *MONETARY_COLUMNS, *CATEGORICAL_FEATURES
        )
        payments = with_date_parts(
            with_prior_statistics(transactions).filter(col("amount") > 0)
        )
        reject_reason = when(~col(HAS_HISTORY), UNKNOWN_CUSTOMER).alias(REASON)
        # Pack the passthrough columns into the key struct to avoid joining them back after scoring.
        keyed_df = payments.withColumn(
            "payment",
            struct(ROW_ORDER, CUSTOMER_ID, TXN_TIME, reject_reason, *CUSTOMER_STATS),
        )
        scored_df = scorecard.respond(keyed_df, "payment")
        response_columns = {
            name: when(is_accepted(), col(name))
            for name in scored_df.drop("payment").columns
        }
        return workspace.table(REPLAYED).replace(
            scored_df.select("payment.*", *response_columns).withColumns(
                response_columns
            )
        )


def compute_band_migration(
    raw_df: DataFrame,
    feed: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    scale: ScoreScale = CODED_SCALE,
) -> DataFrame:
    """Score all customers with the saved logistic classifier, before and after merging the feed.

    If no classifier can be loaded, one is trained on ``raw_df`` first. Only customers affected by the feed are
    re-aggregated. Overwrites ``band_migration`` with two tables: ``customer_scores``, which is returned, and
    ``moves``, which counts customers per pair of old and new bands.
    """
    with scratch_scope(workspace.spark):
        customers = materialize(customer_features(clean_transactions(raw_df)))
        model = _load_or_train_classifier(customers, labels, workspace)

        def score_customers(features_df: DataFrame, output_col: str) -> DataFrame:
            return predict(model, features_df, output_col).select(
                CUSTOMER_ID, output_col
            )

        merged_df = merge_feed(raw_df, feed, workspace, increments=1)
        affected_ids = materialize(
            workspace.ledger.affected_customers(after_version=0).dropna().distinct()
        )
        sort_key = struct(col("origin") == FEED, "origin_id")
        affected_transactions = clean_transactions(
            filter_by_keys(merged_df, affected_ids, CUSTOMER_ID)
        ).withColumn(ROW_ORDER, sort_key)
        rescored_df = affected_ids.join(
            score_customers(customer_features(affected_transactions), "new"),
            CUSTOMER_ID,
            "left",
        )

        joined_df = score_customers(customers, "old").join(
            rescored_df.withColumn("is_affected", lit(True)), CUSTOMER_ID, "full"
        )
        joined_df = joined_df.withColumn(
            "new", when(col("is_affected"), col("new")).otherwise(col("old"))
        )
        score_columns = {}
        for state in ("old", "new"):
            probability, score = col(state), credit_score(col(state), scale)
            score_columns |= {
                f"{state}_probability": probability,
                f"{state}_score": score,
                f"{state}_band": risk_band(score),
            }
        scored_df = joined_df.dropna(how="all", subset=["old", "new"])
        customer_scores = materialize(
            scored_df.withColumns(score_columns).select(CUSTOMER_ID, *score_columns)
        )

        migration_counts = customer_scores.groupBy("old_band", "new_band").agg(
            count("*").alias("customers")
        )
        workspace.tables(MIGRATION).replace_all(
            {SCORES: customer_scores, MOVES: migration_counts}
        )
        return workspace.tables(MIGRATION).read_all({SCORES: customer_scores.schema})[0]


def _load_or_train_classifier(
    customers: DataFrame, labels: DataFrame, workspace: Workspace
) -> PipelineModel:
    if loaded := workspace.models.first_readable(Logistic.name):
        return loaded[1]
    workspace.models.save(
        Logistic.name,
        train_classifier(materialize(label_customers(customers, labels)), Logistic()),
    )
    return workspace.models.load(Logistic.name)
