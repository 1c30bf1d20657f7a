"""DuckDB SQL equivalents of the ``features`` queries, run against views named after the input tables."""

from scoreloom.schema import CATEGORICAL_FEATURES, FEATURES

CATEGORY_LIST = ", ".join(CATEGORICAL_FEATURES)
FEATURE_LIST = ", ".join(FEATURES)
DATE_PARTS = """hour(txn_time)::INT AS txn_hour, day(txn_time)::INT AS txn_day,
    month(txn_time)::INT AS txn_month, year(txn_time)::INT AS txn_year"""
FINITE_MONEY = "if(isfinite(amount), amount, NULL) AS amount, if(isfinite(txn_value), txn_value, NULL) AS txn_value"

VALID_TIME = r"""CASE WHEN regexp_full_match(transaction_start_time,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
        AND transaction_start_time NOT LIKE '0000%'
    THEN try_cast(regexp_replace(transaction_start_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(transaction_start_time, '\+(\d\d:\d\d)$', 1) || ':00' AS TIME)::VARCHAR,
            '00:00:00')::INTERVAL
        + coalesce(try_cast(regexp_extract(transaction_start_time, '-(\d\d:\d\d)$', 1) || ':00' AS TIME)::VARCHAR,
            '00:00:00')::INTERVAL END"""

FINITE_LEDGER = f"SELECT * REPLACE ({FINITE_MONEY}) FROM payment_txns"
TRANSACTIONS = f"SELECT *, {VALID_TIME} AS txn_time FROM ({FINITE_LEDGER})"

AMOUNT_STATISTICS = """coalesce(sum(amount), 0) AS total_txn_amount, avg(amount) AS avg_txn_amount,
    count(amount) AS count_txn, if(min(amount) < max(amount), stddev_samp(amount), 0) AS std_txn_amount"""


def _last_non_null_sql(columns) -> str:
    return ", ".join(
        f"arg_max({name}, row_order) FILTER ({name} IS NOT NULL) AS {name}"
        for name in columns
    )


PARSED_TIMES = f"SELECT row_order, txn_time, {DATE_PARTS} FROM ({TRANSACTIONS})"

INVALID_PAYMENT_TIMES = f"""
SELECT row_order, customer_id, amount, transaction_start_time FROM ({TRANSACTIONS})
WHERE amount > 0 AND transaction_start_time <> '' AND txn_time IS NULL"""

FEATURE_LAYOUT = f"""
SELECT row_order, amount, txn_value, NULL::DOUBLE AS total_txn_amount, NULL::DOUBLE AS avg_txn_amount,
    NULL::BIGINT AS count_txn, NULL::DOUBLE AS std_txn_amount, NULL::INT AS txn_hour, NULL::INT AS txn_day,
    NULL::INT AS txn_month, NULL::INT AS txn_year, {CATEGORY_LIST}
FROM ({FINITE_LEDGER})"""

CUSTOMER_AMOUNT_STATS = f"""
SELECT customer_id, {AMOUNT_STATISTICS} FROM ({FINITE_LEDGER}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_ENRICHED = f"SELECT *, {DATE_PARTS} FROM ({TRANSACTIONS}) LEFT JOIN ({CUSTOMER_AMOUNT_STATS}) USING (customer_id)"

ENRICHED_TRANSACTIONS = (
    f"SELECT row_order, customer_id, txn_time, {FEATURE_LIST} FROM ({_ENRICHED})"
)

CUSTOMER_LAST_KNOWN = f"""
SELECT customer_id,
    {_last_non_null_sql(["transaction_id", "amount", "txn_value", "txn_time", *CATEGORICAL_FEATURES, "fraud_result", "memo"])}
FROM ({TRANSACTIONS}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LABELLED_TRANSACTIONS = """
SELECT row_order, transaction_id, t.customer_id, if(l.is_high_risk = 1, 1, 0) AS is_high_risk,
    l.customer_id IS NOT NULL AS has_label
FROM payment_txns t LEFT JOIN risk_labels l ON t.customer_id = l.customer_id"""

CUSTOMER_TRAINING_SET = f"""
SELECT * REPLACE (round(std_txn_amount, 4) AS std_txn_amount, if(is_high_risk = 1, 1, 0) AS is_high_risk)
FROM (SELECT customer_id, {_last_non_null_sql(FEATURES)} FROM ({_ENRICHED}) WHERE customer_id IS NOT NULL GROUP BY ALL)
LEFT JOIN risk_labels USING (customer_id)"""

LOAN_TARGETS = f"""
SELECT customer_id, sum(amount) AS loan_amount,
    (epoch_us(max(txn_time)) - epoch_us(min(txn_time))) // 86400000000 AS loan_duration
FROM ({TRANSACTIONS}) WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY customer_id"""

LOAN_TRAINING_SET = f"""
SELECT row_order, customer_id, amount, loan_amount, loan_duration
FROM ({FINITE_LEDGER}) JOIN ({LOAN_TARGETS}) USING (customer_id) WHERE loan_duration IS NOT NULL"""

EXPORTED_TRANSACTIONS = f"""
SELECT row_order, nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
    amount, txn_value, txn_time, {", ".join(f"nullif({name}, '') AS {name}" for name in CATEGORICAL_FEATURES)},
    fraud_result, nullif(memo, '') AS memo, txn_hour, txn_day, txn_month, txn_year,
    total_txn_amount, avg_txn_amount, count_txn, std_txn_amount, if(is_high_risk = 1, 1, 0) AS is_high_risk
FROM ({_ENRICHED}) LEFT JOIN risk_labels USING (customer_id)"""

_CUSTOMER_LABELS = f"""
SELECT DISTINCT customer_id, is_high_risk FROM ({LABELLED_TRANSACTIONS}) WHERE customer_id IS NOT NULL"""

CLASS_WEIGHTS = f"""
SELECT *, count(*) OVER () / (count(DISTINCT is_high_risk) OVER () * count(*) OVER (PARTITION BY is_high_risk))
    AS class_weight
FROM ({_CUSTOMER_LABELS})"""

STRATIFIED_FOLDS = f"""
SELECT *, (ntile(5) OVER (PARTITION BY is_high_risk ORDER BY customer_id) - 1)::INT AS fold FROM ({_CUSTOMER_LABELS})"""
