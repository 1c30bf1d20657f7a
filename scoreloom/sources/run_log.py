"""Append-only log of each run's metrics and parameters."""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from scoreloom.runtime import create_small_dataframe
from scoreloom.schema import to_ddl
from scoreloom.sources.stored import StoredTable

ENTRY_TYPES = {
    "run_id": "bigint",
    "experiment": "string",
    "run_name": "string",
    "kind": "string",
    "entry_name": "string",
    "metric_value": "double",
    "param_value": "string",
}


@dataclass(frozen=True)
class RunLog:
    """A table with one row per run metric or parameter. Each run is written atomically and only once."""

    stored: StoredTable

    def read(self) -> DataFrame:
        """Read all logged entries."""
        return self.stored.read(to_ddl(ENTRY_TYPES))

    def record(
        self,
        experiment: str,
        run_name: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> int:
        """Log a completed run and return its generated id. Metrics that are None are skipped."""
        run = (uuid4().int >> 65, experiment, run_name)
        entries = [
            (*run, "param", name, None, str(value)) for name, value in params.items()
        ]
        entries += [
            (*run, "metric", name, float(value), None)
            for name, value in metrics.items()
            if value is not None
        ]
        self.stored.append(
            create_small_dataframe(
                self.stored.spark, entries, to_ddl(ENTRY_TYPES)
            ).coalesce(1)
        )
        return run[0]

    def record_all(self, runs: DataFrame, metrics: DataFrame) -> None:
        """Append the runs that are not yet logged, with their ``params`` and matching rows from ``metrics``."""
        new_df = runs.join(self.read().select("run_id"), "run_id", "left_anti")
        keys = ["run_id", "experiment", "run_name"]
        params = new_df.select(
            *keys, inline("params").alias("entry_name", "param_value")
        ).dropna(subset="entry_name")
        new_metrics = new_df.select(*keys).join(metrics, "run_id")
        entries = params.withColumn("kind", lit("param")).unionByName(
            new_metrics.withColumn("kind", lit("metric")), allowMissingColumns=True
        )
        self.stored.append(entries.select(*ENTRY_TYPES))
