"""Ingestion of a folder of raw CSV exports into a typed table and a quarantine table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scoreloom.operators.ranking import with_position
from scoreloom.runtime import cached, create_small_dataframe
from scoreloom.schema import LEDGER_TYPES, ROW_ORDER
from scoreloom.sources.csv_exports import (
    FILE,
    LINE,
    REASON,
    RECORD,
    list_hidden_exports,
    parse_exports,
    read_export_lines,
)
from scoreloom.sources.workspace import Workspace

logger = logging.getLogger(__name__)

HIDDEN_FILE = "hidden_file"


class IngestResult(NamedTuple):
    """DataFrames that read the two published tables. Both include each record's source file and position in it."""

    transactions: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per record, with either its reject reason or its transaction columns."""
        rejected_df = self.quarantine.select(FILE, RECORD, REASON)
        return rejected_df.unionByName(self.transactions, allowMissingColumns=True)

    def as_ledger(self) -> DataFrame:
        """Return the accepted records as raw transactions, with ``row_order`` assigned by file name, then position."""
        numbered_df = with_position(self.transactions, [], [FILE, RECORD])
        return numbered_df.withColumn(ROW_ORDER, col("position") + 1).select(
            *LEDGER_TYPES
        )


def ingest_exports(input_dir: str, workspace: Workspace) -> IngestResult:
    """Overwrite the workspace's ``ingested`` table with valid records and its ``quarantine`` with rejected lines.

    Hidden files, which Spark skips by name, are logged and each quarantined as one 'hidden_file' row with a null line.
    """
    is_valid = col(REASON).isNull()
    parsed_df = parse_exports(read_export_lines(workspace.spark, input_dir)).withColumn(
        LINE, when(~is_valid, col(LINE))
    )
    if hidden_files := list_hidden_exports(workspace.spark, input_dir):
        logger.warning(
            "Rename these exports, which are not read while they begin with '_' or '.': %s",
            hidden_files,
        )
    skipped_df = create_small_dataframe(
        workspace.spark,
        [(name, HIDDEN_FILE) for name in hidden_files],
        f"{FILE} string, {REASON} string",
    )
    with cached(parsed_df) as records:
        rejected_df = records.filter(~is_valid).select(FILE, RECORD, LINE, REASON)
        return IngestResult(
            workspace.table("ingested").replace(
                records.filter(is_valid).drop(LINE, REASON)
            ),
            workspace.table("quarantine").replace(
                rejected_df.unionByName(skipped_df, allowMissingColumns=True)
            ),
        )
