"""Accessors for the input tables in a data folder and the derived tables shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import features, requests
from scoreloom.operators.enrichment import Enrichment
from scoreloom.operators.run_reports import labelled_predictions
from scoreloom.sources.inputs import read_table


@dataclass(frozen=True)
class Tables:
    """Input and derived tables for one data folder."""

    spark: SparkSession
    data_dir: str

    def read(self, table_name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, table_name)

    def ledger(self) -> DataFrame:
        """Read the raw transactions."""
        return self.read("payment_txns")

    def labels(self) -> DataFrame:
        """Read the known customer risk labels."""
        return self.read("risk_labels")

    def transactions(self) -> DataFrame:
        """Return transactions with non-finite numbers set to null and timestamps parsed."""
        return features.clean_transactions(self.ledger())

    def enriched(self) -> DataFrame:
        """Return transactions enriched with all 17 features."""
        return features.enrich(self.transactions())

    def enrichment(self) -> Enrichment:
        """Return transactions and their materialized customer statistics, for queries that fit and then transform."""
        return Enrichment.of(self.transactions())

    def customer_ids(self) -> DataFrame:
        """Return the distinct non-null customer IDs in the ledger."""
        return (
            self.ledger()
            .select("customer_id")
            .filter("customer_id IS NOT NULL")
            .distinct()
        )

    def customers(self) -> DataFrame:
        """Return one row per customer with the 17 features and the label."""
        return features.labelled_customers(self.transactions(), self.labels())

    def request_features(self, history_df: DataFrame | None = None) -> DataFrame:
        """Return deduplicated scorable requests with their 17 features, using the ledger's history by default."""
        history_df = (
            features.customer_history(self.ledger())
            if history_df is None
            else history_df
        )
        return requests.select_accepted_features(
            requests.validate_and_enrich_requests(
                self.read("score_requests"), history_df
            )
        )

    def labelled_predictions(self) -> DataFrame:
        """Return logged predictions that can be evaluated, deduplicated and joined to customer labels."""
        return labelled_predictions(self.read("past_predictions"), self.labels())
