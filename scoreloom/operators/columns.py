"""Column utilities for adding missing columns, selecting columns by type and cleaning numeric values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from scoreloom.functions.numbers import finite_or_null
from scoreloom.schema import FEATURE_TYPES, FEATURES, quote_identifier


def ensure_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Append each missing column as typed nulls, leaving existing columns unchanged."""
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in df.columns
        }
    )


def select_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the 17 model features in order. Missing features and non-finite values are null."""
    return nullify_non_finite(
        ensure_columns(df, FEATURE_TYPES).select(*passthrough_cols, *FEATURES)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(quote_identifier(name))
            for name in _names_of_type(df, DoubleType, FloatType)
        }
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown copies the expressions a filter references, which could parse the same string many times. Spark
    does not push such filters through a generator, so the columns are emitted by a single-row generator.
    """
    return inline(array(struct(*columns)))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return _names_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return _names_of_type(df, StringType)


def _names_of_type(df: DataFrame, *data_types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]
