"""Small synthetic input tables of customers, payments and requests, including deliberately malformed records.

High-risk customers make smaller, less frequent payments, giving models a signal to learn. One payout account is a
hot key with a third of all rows. Amounts are multiples of 0.25, so floating-point sums are exact in any order.
"""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import create_small_dataframe
from scoreloom.schema import (
    CATEGORICAL_FEATURES,
    INPUT_TABLES,
    SOURCE_COLUMN_NAMES,
    RAW_TXN_TIME,
    to_ddl,
)

NUM_CUSTOMERS = 400
HOT_CUSTOMER = "payouts"
APRIL_START = datetime(2025, 4, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
_ARROW_TYPES["timestamp_ntz"] = pa.timestamp("us")
_ARROW_TYPES[INPUT_TABLES["model_runs"]["params"]] = pa.list_(
    pa.struct({"param": pa.string(), "setting": pa.string()})
)

EDGE_CASE_TRANSACTIONS = [
    {},
    {"amount": 5.0, RAW_TXN_TIME: "2025-03-31T23:59:59.999999Z"},
    {"customer_id": "", "amount": 1.0, RAW_TXN_TIME: "2024-02-29 12:00:00"},
    {
        "customer_id": "C1",
        "amount": nan,
        "txn_value": inf,
        RAW_TXN_TIME: "2024-03-10T02:30:00-03:30",
    },
    {"customer_id": " c1", "amount": -inf, "product_category": ""},
    {"customer_id": "timeless", "amount": 7.0, RAW_TXN_TIME: "2023-02-29T00:00:00Z"},
    {"customer_id": "timeless", "amount": 8.0, RAW_TXN_TIME: ""},
    {
        "customer_id": "refunded",
        "amount": -40.0,
        RAW_TXN_TIME: "2024-12-31T23:30:00.5-01:00",
    },
    {
        "customer_id": "refunded",
        "amount": 0.0,
        "pricing_strategy": "promo",
        "memo": ' a, "b" \\ \r\nc\n',
    },
    {"customer_id": "refunded", "amount": -0.0, "pricing_strategy": "007", "memo": ""},
    *[
        {
            "customer_id": "steady",
            "transaction_id": "again",
            "amount": 12.25,
            RAW_TXN_TIME: "2024-06-01 00:00:00",
        }
    ]
    * 3,
    *(
        {"customer_id": name, "product_category": name}
        for name in ("\u00e9", "e\u0301", "\uffee", "\U0001f4b3")
    ),
]

_VALID_FIELDS = (
    '"CustomerId": "c1", "Amount": 10, "TransactionStartTime": "2025-04-01T10:00:00Z"'
)
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    f"[{{{_VALID_FIELDS}}}]",
    f"{{{_VALID_FIELDS}",
    f"{{{_VALID_FIELDS}}} and more",
    f'{{{_VALID_FIELDS}, "Value": "many"}}',
    f'{{{_VALID_FIELDS}, "Value": null, "CountryCode": 256, "ChannelId": true, "ProductId": 1.5, "Extra": [1]}}',
    f'{{\n  {_VALID_FIELDS},\n  "ProductCategory": "never seen", "ProviderId": "true"\n}}',
    '{"customerid": "c1", "Amount": 10}',
    '{"CustomerId": "c1", "Amount": 0}',
    '{"CustomerId": "c1", "Amount": "1e3", "TransactionStartTime": "yesterday"}',
    '{"CustomerId": "C1", "Amount": "12.5", "TransactionStartTime": "1999-12-31 23:00:00-05:00"}',
    '{"CustomerId": "c2", "Amount": 2e19, "TransactionStartTime": "2025-04-01T10:00:00Z"}',
    '{"CustomerId": "c1 ", "Amount": 1e12, "TransactionStartTime": "2025-04-01T10:00:00Z"}',
]


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the input table's schema, filling missing columns with null."""
    column_types = INPUT_TABLES[table_name]
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in column_types] for row in rows],
        to_ddl(column_types),
    )


def with_row_order(rows: Iterable[Mapping]) -> list[dict]:
    """Add an increasing, non-consecutive ``row_order`` to the transactions."""
    return [{**row, "row_order": 3 * index} for index, row in enumerate(rows, start=1)]


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, column_types in INPUT_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(7)
    risk_by_customer = {
        f"c{index}": int(rng.random() < 0.3) for index in range(NUM_CUSTOMERS)
    }
    ledger = _generate_ledger(rng, risk_by_customer)
    labels = {
        **dict(list(risk_by_customer.items())[10:]),
        HOT_CUSTOMER: 1,
        "never paid": 1,
        "steady": 2,
    }
    return {
        "payment_txns": ledger,
        "risk_labels": [
            {"customer_id": customer_id, "is_high_risk": label}
            for customer_id, label in labels.items()
        ],
        "txn_feed": _generate_feed(rng, ledger),
        "txn_export_lines": _generate_export_lines(rng),
        "score_requests": _generate_requests(rng, risk_by_customer),
        "past_predictions": _generate_predictions(rng, risk_by_customer),
        "model_runs": _generate_runs(),
        "scorecard_terms": _generate_terms(),
    }


def _generate_payment(
    rng: random.Random, customer_id: str | None, risky: int = 0
) -> dict:
    amount = rng.randrange(-40, 400 if risky else 1600) * 2.25
    txn_time = APRIL_START - timedelta(
        days=2 + 60 * risky, seconds=rng.randrange(400 * 86_400)
    )
    return {
        "transaction_id": f"t{rng.getrandbits(40)}",
        "customer_id": customer_id,
        "amount": amount,
        "txn_value": abs(amount) if rng.random() < 0.9 else None,
        RAW_TXN_TIME: txn_time.isoformat(rng.choice("T "))
        + rng.choice(["Z", "", "+03:00"]),
        **{
            name: rng.choice(["1", "1", "2", "2", "10", None])
            for name in CATEGORICAL_FEATURES
        },
        "fraud_result": int(rng.random() < 0.02),
    }


def _generate_ledger(
    rng: random.Random, risk_by_customer: Mapping[str, int]
) -> list[dict]:
    rows = [
        _generate_payment(rng, customer_id, risky)
        for customer_id, risky in risk_by_customer.items()
        for _ in range(rng.randint(1, 3 if risky else 7))
    ]
    payouts = [
        _generate_payment(rng, HOT_CUSTOMER, risky=1) for _ in range(len(rows) // 2)
    ]
    rows += [{**payout, "amount": -payout["amount"]} for payout in payouts]
    rows += [
        *EDGE_CASE_TRANSACTIONS,
        *(_generate_payment(rng, None) for _ in range(20)),
    ]
    rng.shuffle(rows)
    return with_row_order(rows)


def _generate_feed(rng: random.Random, ledger: list[dict]) -> list[dict]:
    rows = [
        _generate_payment(rng, f"c{rng.randrange(NUM_CUSTOMERS + 20)}")
        for _ in range(60)
    ]
    for original in [*rng.sample(ledger, 20), *rng.sample(rows, 10)]:
        rows.append(
            {
                **_generate_payment(rng, original.get("customer_id")),
                "transaction_id": original.get("transaction_id"),
            }
        )
    rows += [
        {"transaction_id": "again", "customer_id": "c2", "amount": nan},
        {"transaction_id": "moved", "customer_id": "passing through", "amount": -9e6},
        {"transaction_id": "moved", "customer_id": None, "amount": 9e6},
        {"transaction_id": None, "customer_id": "only without an id", "amount": 3.0},
    ]
    deliveries = [
        {
            **row,
            "delivery_id": delivery_id,
            "batch_no": rng.randint(1, 6),
            "arrived_at": APRIL_START,
        }
        for delivery_id, row in enumerate(rows)
    ]
    return [*deliveries, *deliveries[-6:]]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def generate_csv_lines(columns: list[str], quoting: int) -> list[str]:
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
        writer.writerow(SOURCE_COLUMN_NAMES.get(name, name) for name in columns)
        payments = (
            {**_generate_payment(rng, " c1 "), "memo": 'said "hi", left'}
            for _ in range(30)
        )
        writer.writerows([row.get(name) for name in columns] for row in payments)
        return buffer.getvalue().splitlines()

    files = {
        "march + april%20.csv": generate_csv_lines(
            list(SOURCE_COLUMN_NAMES), csv.QUOTE_MINIMAL
        ),
        "007": generate_csv_lines(
            ["memo", "BranchCode", "amount", "customer_id"], csv.QUOTE_ALL
        ),
        "marks.csv": [
            "Memo,Fee,Fee",
            "\ufeff\ufeffone mark stays,1,1e999",
            "b,2.5,",
            "c,2.5,-1e999",
            "d,-4,",
        ],
        "header only.csv": ["Amount,Memo"],
        "broken.csv": [
            *(
                "",
                "\r",
                "\ufeffCustomerId,Amount,FraudResult\r",
                "c1,1e3,0\r",
                "",
                "c1,1e3,0",
                "c2,,",
                "c3,12",
            ),
            *(
                "c4,1,0,extra",
                "c5,ten,0",
                "c6,NaN,0",
                "c7, 5,0",
                "c8,5,0.5",
                "CustomerId,Amount,FraudResult",
            ),
        ],
    }
    return [
        {
            "line_id": line_index * len(files) + file_index,
            "file_name": file_name,
            "line_text": line,
        }
        for file_index, (file_name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ][::-1]


def _generate_requests(
    rng: random.Random, risk_by_customer: Mapping[str, int]
) -> list[dict]:
    bodies = list(EDGE_CASE_BODIES)
    for customer_id in [
        *rng.sample(sorted(risk_by_customer), 200),
        *[HOT_CUSTOMER] * 20,
        "stranger",
    ]:
        payment = _generate_payment(
            rng, customer_id, risk_by_customer.get(customer_id, 0)
        )
        bodies.append(
            json.dumps(
                {SOURCE_COLUMN_NAMES[name]: value for name, value in payment.items()}
            )
        )
    requests = [
        {
            "request_id": request_id,
            "received_at": APRIL_START + timedelta(minutes=rng.randrange(300)),
            "body_json": body,
        }
        for request_id, body in enumerate(bodies)
    ]
    return [*requests, *requests[::9]]


def _generate_predictions(
    rng: random.Random, risk_by_customer: Mapping[str, int]
) -> list[dict]:
    predictions = [
        (
            run_id,
            customer_id,
            (rng.randrange(60) + 40 * risk_by_customer[customer_id]) / 100,
            rng.uniform(-50, 9000),
            rng.uniform(0, 400),
        )
        for run_id in (1, 2, 99)
        for customer_id in rng.choices(sorted(risk_by_customer), k=300)
    ]
    predictions += [
        (1, "c20", risk, 2.675, 2.5) for risk in (None, nan, -0.1, 1.1, 0.0, 0.5, 1.0)
    ]
    predictions += [
        (2, "c21", 0.3, *offer)
        for offer in ((None, 1.0), (1.0, nan), (inf, 1.0), (1.0, 1e19), (-0.125, -3.5))
    ]
    predictions += [
        (3, customer_id, 0.25, 36.75, 0.0)
        for customer_id in ("steady", "steady", "stranger")
    ]
    columns = list(INPUT_TABLES["past_predictions"])
    rows = [
        dict(zip(columns, (index, *prediction), strict=True))
        for index, prediction in enumerate(predictions)
    ]
    return [*rows, *rows[::50]]


def _generate_runs() -> list[dict]:
    settings = [{"param": "c", "setting": "1"}] * 2 + [
        {"param": "note"},
        {"setting": "nameless"},
    ]
    common_fields = {
        "experiment": "risk",
        "run_name": "same name",
        "started_at": APRIL_START,
    }
    return [
        {
            "run_id": run_id,
            "baseline_run_id": baseline_run_id,
            "params": params,
            **common_fields,
        }
        for run_id, baseline_run_id, params in (
            (1, None, settings),
            (2, 1, None),
            (3, 1, []),
            (4, 2, settings[:1]),
        )
    ]


def _generate_terms() -> list[dict]:
    terms = [
        {"feature": "intercept", "log_odds": 0.5},
        {"feature": "amount", "up_to": 450.0, "log_odds": 1.25},
        {"feature": "amount", "above": 10.0, "up_to": 900.0, "log_odds": 0.5},
        {"feature": "count_txn", "above": 3.0, "log_odds": -1.5},
        {"feature": "txn_value", "log_odds": 0.25},
        {"feature": "txn_hour", "above": 20.0, "log_odds": nan},
        {"feature": "channel_id", "category": "1", "log_odds": 0.25},
        {"feature": "product_id", "category": "10", "log_odds": 2.0},
        {"feature": "product_id", "category": "10", "log_odds": 0.125},
        {"feature": "provider_id", "log_odds": 9.0},
        {"feature": "shoe_size", "log_odds": 9.0},
    ]
    return [{**term, "term_id": term_id} for term_id, term in enumerate(terms)]
