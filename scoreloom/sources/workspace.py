"""Directory layout for all job outputs under a single root."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import hadoop_path, new_scratch_path, create_small_dataframe
from scoreloom.schema import CUSTOMER_ID, HISTORY_TYPES, to_ddl
from scoreloom.sources.ledger import StoredLedger
from scoreloom.sources.model_store import ModelStore
from scoreloom.sources.run_log import RunLog
from scoreloom.sources.stored import (
    MANIFESTS,
    CommitFolder,
    KeyedTable,
    StoredTable,
    StoredTables,
)

logger = logging.getLogger(__name__)

CSV_TABLES = ("processed_csv", "iv_report")


@dataclass(frozen=True)
class Workspace:
    """An output directory for tables and models shared between jobs."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def table(self, name: str) -> StoredTable:
        """Return the table with the given name."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            "csv" if name in CSV_TABLES else "parquet",
        )

    def tables(self, name: str) -> StoredTables:
        """Return the named group of tables, which are always committed together."""
        return StoredTables(self.spark, f"{self.folder}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.folder}/checkpoints/{stream_name}"

    @property
    def processed(self) -> StoredTable:
        """Transactions with their features and proxy label."""
        return self.table("processed")

    @property
    def processed_csv(self) -> StoredTable:
        """A CSV copy of the processed transactions, for tools that cannot read Parquet."""
        return self.table("processed_csv")

    @property
    def iv_report(self) -> StoredTable:
        """The numeric features ranked by information value."""
        return self.table("iv_report")

    @property
    def segmentation(self) -> StoredTable:
        """The fitted scaling parameters and centroids of the customer segments."""
        return self.table("segmentation")

    @property
    def answers(self) -> StoredTables:
        """The ``responses`` and ``rejects`` tables from the latest batch scoring run."""
        return self.tables("answers")

    @property
    def streamed_answers(self) -> StoredTables:
        """The ``responses`` and ``rejects`` tables from the request stream, kept separate from batch jobs."""
        return self.tables("streamed_answers")

    @property
    def history(self) -> KeyedTable:
        """Transaction amount statistics per customer."""
        return KeyedTable(self.table("history"), [CUSTOMER_ID])

    @property
    def ledger(self) -> StoredLedger:
        """The transaction ledger with feed updates applied."""
        return StoredLedger(self.table("ledger"))

    @property
    def models(self) -> ModelStore:
        """The saved preprocessor, classifiers and regressors."""
        return ModelStore(self.spark, f"{self.folder}/models")

    @property
    def run_log(self) -> RunLog:
        """The metrics and parameters of all training runs."""
        return RunLog(self.table("run_log"))

    def superseded(self) -> list[str]:
        """List superseded table and model directories. Deleting them is left to a retention job."""
        output_dirs = set()
        for pattern in ("*", "models/*"):
            fs, manifest_glob = hadoop_path(
                self.spark, f"{self.folder}/{pattern}/{MANIFESTS}"
            )
            output_dirs.update(
                status.getPath().getParent().toString()
                for status in fs.globStatus(manifest_glob) or ()
            )
        return [
            path
            for directory in sorted(output_dirs)
            for path in CommitFolder(self.spark, directory).superseded()
        ]

    def scoring_history(self) -> DataFrame:
        """Read the current customer history. Raise if it is unreadable, since all scores would be wrong without it."""
        return self.history.read().select(*HISTORY_TYPES)

    def history_or_empty(self) -> DataFrame:
        """Read the customer history for reporting. If it is missing or unreadable, log a warning and return no rows."""
        try:
            return self.scoring_history()
        except Exception as error:
            logger.warning(
                "The customer history cannot be read, so every customer is unknown: %s",
                error,
            )
            return create_small_dataframe(self.spark, [], to_ddl(HISTORY_TYPES))
