"""Parse raw JSON scoring requests into typed rows with model features.

Invalid requests produce rejected rows and never raise an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get_json_object, lit, when

from scoreloom.functions import json_fields
from scoreloom.functions.numbers import parse_decimal
from scoreloom.functions.times import parse_time
from scoreloom.operators.columns import pushdown_barrier
from scoreloom.operators.features import with_date_parts
from scoreloom.operators.joins import skew_safe_join
from scoreloom.operators.sieve import Sieve
from scoreloom.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_ID,
    CUSTOMER_STATS,
    FEATURES,
    MONETARY_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TXN_TIME,
    RAW_TXN_TIME,
)

REQUEST = "request_id"
BODY = "body_json"
REASON = "reject_reason"
REQUEST_FIELDS = (CUSTOMER_ID, *MONETARY_COLUMNS, TXN_TIME, *CATEGORICAL_FEATURES)
UNKNOWN_CUSTOMER = "unknown_customer"
_STRING_FIELDS = (CUSTOMER_ID, RAW_TXN_TIME, *CATEGORICAL_FEATURES)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the eleven request fields. The fields are all null for a rejected request.

    The reason is the first failed check: 'malformed', 'no_customer', 'bad_amount' (not a positive number),
    'bad_value' (present but not numeric) or 'bad_time'. The value and categorical fields are optional. JSON keys must
    match exactly, unknown keys are ignored, and the last occurrence of a duplicate key is used.
    """
    body, parsed = col(BODY), col("_parsed")
    numeric_fields = {
        name: json_fields.get_member(parsed, SOURCE_COLUMN_NAMES[name])
        for name in MONETARY_COLUMNS
    }
    field_exprs = {
        "_is_object": json_fields.is_single_json_object(body, parsed),
        "_has_value": numeric_fields["txn_value"].isNotNull(),
        **{name: parse_decimal(text) for name, text in numeric_fields.items()},
        **{
            name: json_fields.get_member_text(body, parsed, SOURCE_COLUMN_NAMES[name])
            for name in _STRING_FIELDS
        },
    }
    json_keys = [
        SOURCE_COLUMN_NAMES[name] for name in (*MONETARY_COLUMNS, *_STRING_FIELDS)
    ]
    fields_df = requests.withColumn(
        "_parsed", json_fields.parse_object(body, json_keys)
    ).withColumns(field_exprs)
    fields_df = fields_df.withColumn(
        TXN_TIME, parse_time(col(RAW_TXN_TIME))
    ).withColumn(
        REASON,
        when(~col("_is_object"), "malformed")
        .when(col(CUSTOMER_ID).isNull(), "no_customer")
        .when(coalesce("amount", lit(0.0)) <= 0, "bad_amount")
        .when(col("_has_value") & col("txn_value").isNull(), "bad_value")
        .when(col(TXN_TIME).isNull(), "bad_time"),
    )
    output_cols = [
        when(is_accepted(), col(name)).alias(name) for name in REQUEST_FIELDS
    ]
    return fields_df.select(
        *requests.columns, pushdown_barrier(col(REASON), *output_cols)
    )


def validate_and_enrich_requests(
    requests: DataFrame, history: DataFrame, drop_copies: bool = True
) -> DataFrame:
    """Parse requests and add their 17 features. Valid requests without history are rejected as 'unknown_customer'.

    Customer statistics come from ``history`` and are not updated with the request's own amount. If the requests are
    already deduplicated, disable ``drop_copies`` to avoid a shuffle. Request bodies are dropped before any shuffle.
    """
    customer_stats_df = history.select(
        CUSTOMER_ID, *CUSTOMER_STATS, lit(True).alias("_known")
    )
    customer_ids_df = requests.select(
        get_json_object(BODY, f"$.{SOURCE_COLUMN_NAMES[CUSTOMER_ID]}").alias(
            CUSTOMER_ID
        )
    )
    parsed_df = parse_requests(requests).drop(BODY)
    joined_df = skew_safe_join(
        parsed_df.distinct() if drop_copies else parsed_df,
        customer_stats_df,
        CUSTOMER_ID,
        key_source=customer_ids_df,
    )
    reason = coalesce(REASON, when(col("_known").isNull(), UNKNOWN_CUSTOMER))
    return with_date_parts(joined_df.withColumn(REASON, reason).drop("_known"))


def select_accepted_features(validated_df: DataFrame) -> DataFrame:
    """Select the request ID, customer ID and 17 features of the requests that passed validation."""
    return validated_df.filter(is_accepted()).select(REQUEST, CUSTOMER_ID, *FEATURES)


def rejections(requests: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated raw requests that are marked as rejected in the materialized ``validated_df``.

    Requests are prefiltered to avoid shuffling the bodies of accepted ones.
    """
    reasons_df = validated_df.filter(~is_accepted()).select(REQUEST, REASON)
    candidates_df, _ = Sieve.of(reasons_df, REQUEST).split(
        requests.select(REQUEST, "received_at", BODY)
    )
    return candidates_df.distinct().join(reasons_df, REQUEST)


def is_accepted() -> Column:
    """Return whether a parsed or validated request has no reject reason."""
    return col(REASON).isNull()
