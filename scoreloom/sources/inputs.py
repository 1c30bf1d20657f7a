"""Batch and streaming readers for the input tables. Schemas are declared, never inferred from the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.operators.columns import ensure_columns
from scoreloom.runtime import require_input
from scoreloom.schema import (
    INPUT_TABLES,
    LEDGER_TYPES,
    ROW_ORDER,
    to_ddl,
    quote_identifier,
)
from scoreloom.sources.csv_tables import read_transaction_csv, with_file_order

LEDGER_FORMATS = ("parquet", "csv", "multiline-csv")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the table's schema from ``INPUT_TABLES``."""
    require_input(spark, path)
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(path)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's schema from ``INPUT_TABLES``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
        .options(**options)
        .parquet(source_dir)
    )


def read_ledger(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw transactions in one of the ``LEDGER_FORMATS``.

    Declared columns come first and are null if missing, followed by any extra columns. If the files have no
    ``row_order`` column, it is generated from file order.
    """
    require_input(spark, path)
    if file_format == "parquet":
        declared_fields = {
            field.name: field for field in StructType.fromDDL(to_ddl(LEDGER_TYPES))
        }
        fields = [
            declared_fields.get(field.name, field)
            for field in spark.read.parquet(path).schema
        ]
        df = spark.read.schema(StructType(fields)).parquet(path)
    elif file_format in LEDGER_FORMATS:
        df = read_transaction_csv(
            spark, path, multi_line=file_format == "multiline-csv"
        )
    else:
        raise ValueError(
            f"Transactions are read as one of {LEDGER_FORMATS}, not {file_format!r}"
        )
    if ROW_ORDER not in df.columns:
        df = with_file_order(df, ROW_ORDER)
    extra_columns = [
        quote_identifier(name) for name in df.columns if name not in LEDGER_TYPES
    ]
    return ensure_columns(df, LEDGER_TYPES).select(*LEDGER_TYPES, *extra_columns)


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from JSON Lines files, assigning request ids from 1 in file order."""
    require_input(spark, path)
    requests = with_file_order(
        spark.read.text(path).withColumnRenamed("value", "body_json"), "request_id"
    )
    return ensure_columns(requests, INPUT_TABLES["score_requests"]).select(
        *INPUT_TABLES["score_requests"]
    )
