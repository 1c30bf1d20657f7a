"""Options and readers for CSV tables whose files share one header and round-trip losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lower,
    raise_error,
    regexp_replace,
    struct,
    when,
)

from scoreloom.operators.ranking import with_position_in_read_order
from scoreloom.schema import LEDGER_TYPES, SOURCE_COLUMN_NAMES, quote_identifier

# Spark's defaults trim whitespace, escape with backslashes, end a record at any line break and drop microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# A fixed line separator preserves carriage returns inside values. Multiline CSV files are not splittable, so each
# is kept small enough for one task.
INTERNAL_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "quoteAll": "true",
    "maxRecordsPerFile": "1000000",
}
# Multiline CSV files are already unsplittable, so gzip does not reduce parallelism.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Null markers that other tools write for missing numbers, in lowercase.
NUMERIC_NULL_VALUES = ("", "n/a", "na", "nan", "none", "null")


def file_split() -> Column:
    """Return the file path and byte offset of a row's input split, as a struct that sorts in file order."""
    return struct("_metadata.file_path", "_metadata.file_block_start")


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number ordered by file path and then position, without a shuffle.

    ``df`` must be read directly from files.
    """
    numbered_df = with_position_in_read_order(df, [], file_split())
    return numbered_df.select(
        (col("position") + 1).alias(name), *map(quote_identifier, df.columns)
    )


def read_transaction_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read transactions from CSV files that share one header, which may use source or internal column names.

    Unknown columns are kept as strings. Malformed records raise an error; use ``csv_exports`` to quarantine them
    instead. Set ``multi_line`` if values contain line breaks, at the cost of making the files unsplittable.
    """
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    rename_map = {source: name for name, source in SOURCE_COLUMN_NAMES.items()}
    df = spark.read.options(**options).csv(path).withColumnsRenamed(rename_map)
    numeric_types = {
        name: dtype
        for name, dtype in LEDGER_TYPES.items()
        if dtype != "string" and name in df.columns
    }
    return df.withColumns(
        {name: _parse_number(col(name), dtype) for name, dtype in numeric_types.items()}
    )


def _parse_number(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``, mapping null markers to null and raising on invalid values.

    Integers may end in ``.0`` because some tools store nullable integer columns as floats.
    """
    number = (
        text if data_type == "double" else regexp_replace(text, r"\.0\z", "")
    ).try_cast(data_type)
    parse_error = raise_error(format_string(f"Cannot read '%s' as {data_type}", text))
    return when(~lower(text).isin(*NUMERIC_NULL_VALUES), coalesce(number, parse_error))
