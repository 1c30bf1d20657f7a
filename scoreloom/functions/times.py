"""Timestamp parsing and date part extraction, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    hour,
    left,
    length,
    lit,
    month,
    pmod,
    right,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    year,
)

# In microseconds.
HOUR = 3_600_000_000
DAY = 24 * HOUR

_LOCAL_TIME = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_USUAL_ZONE = r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"
# Spark's cast does not support UTC offsets this large.
_FAR_OFFSET = r"[+-](?:1[89]|2[0-3]):[0-5]\d"


def parse_time(text: Column) -> Column:
    """Parse a string as a timestamp, or null if invalid.

    The format is ``YYYY-MM-DD``, a ``T`` or one space, ``HH:MM:SS``, an optional fraction of up to six digits and an
    optional ``Z``, ``+HH:MM`` or ``-HH:MM``. A missing offset means UTC. A plain cast would accept many other formats
    and fall back to the session time zone.
    """

    def parse_as_utc(local_time: Column) -> Column:
        return concat(local_time, lit("Z")).try_cast("timestamp")

    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return (
        when(text.rlike(rf"{_LOCAL_TIME}{_USUAL_ZONE}\z"), text.try_cast("timestamp"))
        .when(text.rlike(rf"{_LOCAL_TIME}\z"), parse_as_utc(text))
        .when(
            text.rlike(rf"{_LOCAL_TIME}{_FAR_OFFSET}\z"),
            parse_as_utc(left(text, length(text) - 6)) - offset,
        )
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_floor_divide(unix_micros(timestamp), DAY).cast("int"))


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, month and year features from a timestamp."""
    date = utc_date(timestamp)
    return {
        "txn_hour": (pmod(unix_micros(timestamp), lit(DAY)) / HOUR).cast("int"),
        "txn_day": dayofmonth(date),
        "txn_month": month(date),
        "txn_year": year(date),
    }


def full_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps, e.g. 0 from 23:00 to 01:00 the next day."""
    return _floor_divide(unix_micros(end) - unix_micros(start), DAY)


def day_after(timestamp: Column) -> Column:
    """Add 24 hours to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + DAY)


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a timezone-naive timestamp to the hour, interpreting it as UTC."""
    return timestamp_micros(
        unix_date(timestamp_ntz.cast("date")) * DAY + hour(timestamp_ntz) * HOUR
    )


def _floor_divide(micros: Column, unit: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))
