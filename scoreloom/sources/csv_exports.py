"""Read and parse raw CSV exports with malformed lines and inconsistent headers, column order and quoting.

Spark's CSV reader applies one header to all files and does not track record positions. Exports are therefore read as
text, one record per line, and each line is parsed against the header of its own file. Large files are split across
tasks like any text file.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    replace,
    size,
    url_decode,
    when,
)

from scoreloom.functions.csv_fields import clean_line, split_fields
from scoreloom.functions.numbers import INTEGER, parse_decimal, parse_integer
from scoreloom.operators.columns import pushdown_barrier
from scoreloom.operators.joins import skew_safe_join, materialize_for_join
from scoreloom.operators.profile import describe_groups
from scoreloom.operators.ranking import with_position_in_read_order
from scoreloom.runtime import hadoop_path, materialize, require_input
from scoreloom.schema import SOURCE_COLUMN_NAMES, TRANSACTION_TYPES
from scoreloom.sources.csv_tables import file_split

FILE = "file_name"
LINE = "line_text"
RECORD = "record_no"
REASON = "reject_reason"

# Ordered from narrowest to widest.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_NUMBER_PARSERS = {"double": parse_decimal, "int": parse_integer}


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of all exports in a folder. In each export, ``record_no`` starts at 0 (the header).

    The folder holds either one file per export, or one ``file_name=<name>`` partition of ordered part files per export.
    """
    require_input(spark, folder)
    text_df = spark.read.text(folder, lineSep="\n")
    file_name = url_decode(_escape_plus("_metadata.file_name"))
    if FILE in text_df.columns:
        # Without an explicit schema, partition type inference would read the export name '007' as the number 7.
        text_df = spark.read.schema(f"value string, {FILE} string").text(
            folder, lineSep="\n"
        )
        file_name = coalesce(FILE, lit(""))
    lines_df = text_df.select(
        file_name.alias(FILE), col("value").alias(LINE), file_split().alias("split")
    )
    numbered_df = with_position_in_read_order(
        _drop_empty_lines(lines_df), [FILE], col("split")
    )
    return numbered_df.select(FILE, col("position").alias(RECORD), LINE)


def list_hidden_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty data files that Spark skips because their names start with an underscore or a dot."""
    file_system, pattern = hadoop_path(
        spark, f"{folder.rstrip('/')}/{{[_.]*,{FILE}=*/[_.]*}}"
    )
    files = (
        status
        for status in file_system.globStatus(pattern) or ()
        if status.isFile() and status.getLen()
    )
    return sorted(
        name
        for status in files
        if not _METADATA_FILE_PATTERN.fullmatch(name := status.getPath().getName())
    )


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse the lines after each header, adding ``reject_reason`` and the fourteen typed transaction columns.

    A line is rejected as 'bad_shape' if its field count differs from the header's, or else as 'bad_number' if a
    non-empty numeric field cannot be parsed. Rejected lines have null transaction columns. Missing columns and empty
    fields are also null.
    """
    header_positions = (
        array_position("header", SOURCE_COLUMN_NAMES[name]).cast("int") - 1
        for name in TRANSACTION_TYPES
    )
    layouts_df = _extract_headers(lines_df.filter(col(RECORD) == 0), RECORD).select(
        FILE, size("header").alias("width"), array(*header_positions).alias("positions")
    )
    records_df = skew_safe_join(
        lines_df.filter(col(RECORD) > 0), materialize_for_join(layouts_df), FILE
    )
    raw_df = records_df.withColumn("fields", split_fields(col(LINE))).select(
        *lines_df.columns,
        (size("fields") != col("width")).alias("bad_shape"),
        *(
            nullif(get("fields", col("positions")[index]), lit("")).alias(name)
            for index, name in enumerate(TRANSACTION_TYPES)
        ),
    )

    numeric_cols = {
        name: _NUMBER_PARSERS[dtype](col(name))
        for name, dtype in TRANSACTION_TYPES.items()
        if dtype != "string"
    }
    reason = when(col("bad_shape"), "bad_shape")
    for name, number in numeric_cols.items():
        reason = reason.when(col(name).isNotNull() & number.isNull(), "bad_number")
    is_valid = col(REASON).isNull()
    typed_cols = [
        when(is_valid, numeric_cols.get(name, col(name))).alias(name)
        for name in TRANSACTION_TYPES
    ]
    return raw_df.withColumn(REASON, reason).select(
        *lines_df.columns, pushdown_barrier(col(REASON), *typed_cols)
    )


def infer_column_types(lines_df: DataFrame, order: str = RECORD) -> DataFrame:
    """Return the non-empty cell count and narrowest compatible type for each column of each file.

    Every line whose field count matches its header is included, so a single non-numeric value makes a column 'text'.
    """
    headers_df, cells_df = _split_headers_and_cells(lines_df, order)
    non_empty_count = count_if(col("cell") != "").alias("filled")
    column_stats_df = cells_df.groupBy(FILE, "index").agg(
        non_empty_count, F.max("kind").alias("kind")
    )
    inferred_type = get(lit(list(INFERRED_TYPES)), col("kind")).alias("inferred_type")
    return column_stats_df.join(headers_df, FILE).select(
        *_column_key(), "filled", inferred_type
    )


def describe_numeric_columns(lines_df: DataFrame, order: str = RECORD) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each file's numeric columns.

    A column is numeric if ``infer_column_types`` infers 'integer' or 'decimal', regardless of its name. Empty cells
    and values that overflow a double are skipped.
    """
    headers_df, cells_df = _split_headers_and_cells(lines_df, order)
    number = parse_decimal(col("cell")).alias("number")
    column_id = concat_ws(":", "index", FILE).alias("column")
    counts_df = materialize(
        cells_df.groupBy(FILE, "index", column_id, "kind", number).agg(
            count("*").alias("rows")
        )
    )

    types_df = counts_df.groupBy(FILE, "index", "column").agg(
        F.max("kind").alias("widest")
    )
    numeric_df = materialize(
        types_df.filter(
            col("widest").isin(*map(INFERRED_TYPES.index, ("integer", "decimal")))
        )
    )
    values_df = skew_safe_join(
        counts_df.select("column", "number", "rows").dropna(),
        numeric_df,
        "column",
        "left_semi",
    )
    stats_df = describe_groups(values_df, ["column"])
    summary_df = (
        numeric_df.join(stats_df, "column", "left")
        .fillna(0, "value_count")
        .join(headers_df, FILE)
    )
    return summary_df.select(*_column_key(), *stats_df.drop("column").columns)


def _split_headers_and_cells(
    lines_df: DataFrame, order: str
) -> tuple[DataFrame, DataFrame]:
    """Return each file's header and the exploded cells of the lines whose field count matches it.

    Each cell has its column ``index``, its text and its ``kind``, an index into ``INFERRED_TYPES``.
    """
    lines_df = _drop_empty_lines(lines_df)
    headers_df = materialize_for_join(_extract_headers(lines_df, order))
    layouts_df = headers_df.select(FILE, "header_at", size("header").alias("width"))
    split_df = skew_safe_join(lines_df, layouts_df, FILE).withColumn(
        "fields", split_fields(col(LINE))
    )
    # Treat the header as a row of empty cells so that columns with no records still appear in the output.
    fields = when(col(order) == col("header_at"), array_repeat(lit(""), "width"))
    valid_fields = fields.when(size("fields") == col("width"), col("fields"))
    cell = col("cell")
    type_index = (
        when(cell == "", 0)
        .when(cell.rlike(INTEGER), 1)
        .when(cell.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return headers_df, split_df.select(
        FILE, posexplode(valid_fields).alias("index", "cell")
    ).withColumn("kind", type_index)


def _column_key() -> list[Column]:
    name = get("header", col("index")).alias("column_name")
    return [col(FILE), (col("index") + 1).alias("column_no"), name]


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(LINE, clean_line(col(LINE))).filter(col(LINE) != "")


def _extract_headers(lines_df: DataFrame, order: str) -> DataFrame:
    first_lines_df = lines_df.groupBy(FILE).agg(
        F.min(order).alias("header_at"), min_by(LINE, order).alias(LINE)
    )
    return first_lines_df.select(
        FILE, "header_at", split_fields(col(LINE)).alias("header")
    )


def _escape_plus(column_name: str) -> Column:
    """Escape literal plus signs in percent-encoded file names so URL decoding does not turn them into spaces."""
    return replace(col(column_name), lit("+"), lit("%2B"))
