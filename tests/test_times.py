"""Timestamp strings are parsed strictly and normalized to UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, lit, unix_micros

from scoreloom.functions.times import date_parts, parse_time, full_days_between
from scoreloom.runtime import create_small_dataframe
from tests.compare import collect_sorted_tuples

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
VALID_TIMESTAMPS = [
    "2024-05-17T02:18:49Z",
    "2024-05-17 02:18:49+00:00",
    "2024-03-10 02:30:00",
    "2024-02-29T23:59:59.5-02:30",
    "2025-01-01T00:00:00.000001+14:00",
    "2024-11-03T10:00:00-23:59",
    "1969-12-31T23:59:59.999999",
    "1582-10-10 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-05-17",
    "2024-5-17T02:18:49Z",
    " 2024-05-17T02:18:49Z",
    "2024-05-17T02:18:49Z\n",
    "2024-05-17t02:18:49z",
    "2024-05-17T02:18:49.1234567Z",
    "2024-05-17T02:18:49+0300",
    "2024-05-17T02:18:49+03:60",
    "2023-02-29T00:00:00Z",
    "2024-05-17T24:00:00Z",
    "2024-05-17T23:59:60Z",
    "0000-01-01 00:00:00",
]


def test_valid_timestamps_parse_to_instant_and_utc_date_parts(spark):
    def build_expected_row(text: str) -> tuple:
        parsed_time = datetime.fromisoformat(text)
        utc_time = (
            parsed_time.astimezone(UTC)
            if parsed_time.tzinfo
            else parsed_time.replace(tzinfo=UTC)
        )
        return (
            text,
            (utc_time - EPOCH) // timedelta(microseconds=1),
            utc_time.hour,
            utc_time.day,
            utc_time.month,
            utc_time.year,
        )

    timestamp = parse_time(col("text"))
    df = create_small_dataframe(spark, zip(VALID_TIMESTAMPS), "text string")
    parsed_df = df.select(
        "text", unix_micros(timestamp), *date_parts(timestamp).values()
    )
    assert collect_sorted_tuples(parsed_df, "text") == sorted(
        map(build_expected_row, VALID_TIMESTAMPS)
    )


def test_invalid_timestamps_parse_to_null(spark):
    df = create_small_dataframe(spark, zip(INVALID_TIMESTAMPS), "text string")
    assert collect_sorted_tuples(df.filter(parse_time(col("text")).isNotNull())) == []


def test_full_days_between_counts_24_hour_periods_not_calendar_days(spark):
    df = create_small_dataframe(
        spark, [("2024-01-02 01:00:00",), ("2024-01-02 23:00:00",)], "end string"
    )
    days = full_days_between(
        parse_time(lit("2024-01-01 23:00:00")), parse_time(col("end"))
    )
    assert collect_sorted_tuples(df.select(days.alias("days"))) == [(0,), (1,)]
