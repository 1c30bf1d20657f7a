"""Column names, feature groups and input table schemas."""

from collections.abc import Mapping
from typing import NamedTuple

ROW_ORDER = "row_order"
TRANSACTION_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
RAW_TXN_TIME = "transaction_start_time"
TXN_TIME = "txn_time"
LABEL = "is_high_risk"

MONETARY_COLUMNS = ("amount", "txn_value")
CUSTOMER_STATS = ("total_txn_amount", "avg_txn_amount", "count_txn", "std_txn_amount")
DATE_PARTS = ("txn_hour", "txn_day", "txn_month", "txn_year")
NUMERIC_FEATURES = (*MONETARY_COLUMNS, *CUSTOMER_STATS, *DATE_PARTS)
CATEGORICAL_FEATURES = (
    "currency_code",
    "country_code",
    "product_category",
    "pricing_strategy",
    "channel_id",
    "provider_id",
    "product_id",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Maps each transaction column to its name in CSV headers and JSON requests.
SOURCE_COLUMN_NAMES = {
    "transaction_id": "TransactionId",
    "customer_id": "CustomerId",
    "amount": "Amount",
    "txn_value": "Value",
    "transaction_start_time": "TransactionStartTime",
    "currency_code": "CurrencyCode",
    "country_code": "CountryCode",
    "product_category": "ProductCategory",
    "pricing_strategy": "PricingStrategy",
    "channel_id": "ChannelId",
    "provider_id": "ProviderId",
    "product_id": "ProductId",
    "fraud_result": "FraudResult",
    "memo": "Memo",
}

TRANSACTION_TYPES = {
    TRANSACTION_ID: "string",
    CUSTOMER_ID: "string",
    **dict.fromkeys(MONETARY_COLUMNS, "double"),
    RAW_TXN_TIME: "string",
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    "fraud_result": "int",
    "memo": "string",
}
LEDGER_TYPES = {ROW_ORDER: "bigint", **TRANSACTION_TYPES}
CUSTOMER_STAT_TYPES = {**dict.fromkeys(CUSTOMER_STATS, "double"), "count_txn": "bigint"}
HISTORY_TYPES = {CUSTOMER_ID: "string", **CUSTOMER_STAT_TYPES}
FEATURE_TYPES = {
    **dict.fromkeys(MONETARY_COLUMNS, "double"),
    **CUSTOMER_STAT_TYPES,
    **dict.fromkeys(DATE_PARTS, "int"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
}

# Timestamps are stored without a time zone and interpreted as UTC.
INPUT_TABLES = {
    "payment_txns": LEDGER_TYPES,
    "txn_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "txn_feed": {
        "delivery_id": "bigint",
        "batch_no": "int",
        "arrived_at": "timestamp_ntz",
        **TRANSACTION_TYPES,
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body_json": "string",
    },
    "risk_labels": {CUSTOMER_ID: "string", LABEL: "int"},
    "past_predictions": {
        "prediction_id": "bigint",
        "run_id": "bigint",
        CUSTOMER_ID: "string",
        "probability": "double",
        "raw_amount": "double",
        "raw_duration": "double",
    },
    "model_runs": {
        "run_id": "bigint",
        "experiment": "string",
        "run_name": "string",
        "baseline_run_id": "bigint",
        "started_at": "timestamp_ntz",
        "params": "array<struct<param: string, setting: string>>",
    },
    "scorecard_terms": {
        "term_id": "bigint",
        "feature": "string",
        "above": "double",
        "up_to": "double",
        "category": "string",
        "log_odds": "double",
    },
}


class RawColumns(NamedTuple):
    """Names of the three raw transaction columns that features are derived from."""

    time: str = RAW_TXN_TIME
    customer: str = CUSTOMER_ID
    amount: str = "amount"


DEFAULT_RAW_COLUMNS = RawColumns()


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
