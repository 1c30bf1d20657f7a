"""Numeric parsing and cleaning. Missing values are always null; NaN and infinities are converted to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

DIGITS = r"\A[0-9]+\z"
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null if invalid. Whitespace is not trimmed."""
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 32-bit integer, or null if invalid. Whitespace is not trimmed."""
    return when(text.rlike(INTEGER), text.try_cast("int"))


def parse_digits(text: Column) -> Column:
    """Parse a digits-only code as a double, or null if invalid."""
    return when(text.rlike(DIGITS), finite_or_null(text.try_cast("double")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct value.

    Variance is unreliable here because floating-point error can make it nonzero for identical values.
    """
    return F.min(value) < F.max(value)
