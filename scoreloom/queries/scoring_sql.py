"""DuckDB SQL equivalents of the ``scoring`` queries that do not use a trained model."""

from scoreloom.queries.features_sql import (
    CUSTOMER_AMOUNT_STATS,
    CUSTOMER_TRAINING_SET,
    DATE_PARTS,
    FEATURE_LIST,
    VALID_TIME,
)
from scoreloom.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_STATS,
    NUMERIC_FEATURES,
    SOURCE_COLUMN_NAMES,
)


def credit_score_sql(probability: str, odds_factor: str = "* 19") -> str:
    """Build SQL that converts a probability to a credit score. The default odds factor gives the coded scale."""
    clamped = f"least(greatest({probability}, 1e-6), 1 - 1e-6)"
    points = (
        f"round_even(600 + 50 * log2((1 - {clamped}) / {clamped} {odds_factor}), 0)"
    )
    return f"if({probability} BETWEEN 0 AND 1, least(greatest({points}, 300), 850)::INT, NULL)"


def risk_band_sql(score: str) -> str:
    """Build SQL that maps a credit score to its risk band."""
    return f"""CASE WHEN {score} >= 750 THEN 'Very Low Risk' WHEN {score} >= 650 THEN 'Low Risk'
        WHEN {score} >= 550 THEN 'Medium Risk' WHEN {score} >= 450 THEN 'High Risk'
        WHEN {score} < 450 THEN 'Very High Risk' END"""


def _round_half_even_sql(value: str, decimals: int) -> str:
    """Build SQL that applies half-even rounding to the shortest decimal representation of a double."""
    scaled = f"try_cast({value}::VARCHAR AS DECIMAL(33, 20)) * {10**decimals}"
    rounded = f"if(abs({scaled} % 1) = 0.5, 2 * round({scaled} * 0.5), round({scaled}))"
    return f"coalesce({rounded}::DOUBLE / {10**decimals}, {value})"


def _json_string_sql(name: str) -> str:
    field = f"body -> '{SOURCE_COLUMN_NAMES[name]}'"
    return f"if(json_type({field}) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), ({field}) ->> '$', NULL) AS {name}"


def _json_number_sql(name: str) -> str:
    text = f"(body ->> '{SOURCE_COLUMN_NAMES[name]}')"
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_decimal} AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL) AS {name}"


def _matching_terms_sql(source_sql: str, key: str) -> str:
    """Build a query that returns one row per input row and matching scorecard term."""
    numeric_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES)
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in CATEGORICAL_FEATURES
    )
    return f"""
    SELECT {key}, feature, log_odds
    FROM (SELECT *, CASE feature {numeric_cases} END AS number, CASE feature {categorical_cases} END AS text FROM ({source_sql}), scorecard_terms)
    WHERE isfinite(log_odds) AND (feature = 'intercept' OR text = category
        OR (number IS NOT NULL AND coalesce(above < number, true) AND coalesce(number <= up_to, true)))"""


def _scorecard_results_sql(source_sql: str, key: str) -> str:
    return f"""
    SELECT {key}, probability, (probability > 0.5)::INT AS is_high_risk, {credit_score_sql("probability")} AS credit_score,
        {risk_band_sql("credit_score")} AS risk_band
    FROM (
        SELECT {key}, 1 / (1 + exp(-coalesce(sum(log_odds), 0))) AS probability
        FROM ({source_sql}) LEFT JOIN ({_matching_terms_sql(source_sql, key)}) USING ({key}) GROUP BY {key})"""


_REQUEST_FIELDS = (
    "customer_id",
    "amount",
    "txn_value",
    "txn_time",
    *CATEGORICAL_FEATURES,
)

VALIDATED_REQUESTS = f"""
WITH bodies AS (SELECT DISTINCT request_id, if(json_valid(body_json), body_json, NULL) AS body FROM score_requests),
members AS (
    SELECT request_id, body, {_json_number_sql("amount")}, {_json_number_sql("txn_value")},
        {", ".join(map(_json_string_sql, ("customer_id", "transaction_start_time", *CATEGORICAL_FEATURES)))}
    FROM bodies),
judged AS (
    SELECT *, {VALID_TIME} AS txn_time,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount'
            WHEN json_type(body -> 'Value') <> 'NULL' AND txn_value IS NULL THEN 'bad_value'
            WHEN txn_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM members)
SELECT request_id, reject_reason,
    {", ".join(f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in _REQUEST_FIELDS)}
FROM judged"""

ENRICHED_REQUESTS = f"""
SELECT * REPLACE (coalesce(reject_reason, if(count_txn IS NULL, 'unknown_customer', NULL)) AS reject_reason),
    {DATE_PARTS}
FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({CUSTOMER_AMOUNT_STATS}) USING (customer_id)"""

REQUEST_FEATURES = f"""
SELECT request_id, customer_id, {FEATURE_LIST} FROM ({ENRICHED_REQUESTS}) WHERE reject_reason IS NULL"""

UNKNOWN_CUSTOMERS = f"""
SELECT request_id, customer_id, amount FROM ({ENRICHED_REQUESTS}) WHERE reject_reason = 'unknown_customer'"""

CREDIT_SCORES = f"""
SELECT DISTINCT prediction_id, {credit_score_sql("probability")} AS credit_score, {risk_band_sql("credit_score")} AS risk_band,
    {credit_score_sql("probability", "/ 19")} AS documented_score, {risk_band_sql("documented_score")} AS documented_band
FROM past_predictions"""

_RESPONSE = f"""{_round_half_even_sql("probability", 4)} AS risk_probability, (probability > 0.5)::INT AS is_high_risk,
    {credit_score_sql("probability")} AS credit_score, {risk_band_sql("credit_score")} AS risk_band,
    {_round_half_even_sql("raw_amount", 2)} AS loan_amount, try_cast(round_even(raw_duration, 0) AS BIGINT) AS loan_duration"""

SCORING_RESPONSES = f"""
WITH judged AS (
    SELECT DISTINCT *,
        CASE WHEN NOT coalesce(probability BETWEEN 0 AND 1, false) THEN 'bad_probability'
            WHEN NOT coalesce(isfinite(raw_amount), false) OR try_cast(raw_duration AS BIGINT) IS NULL THEN 'bad_offer'
        END AS reject_reason
    FROM past_predictions)
SELECT * FROM (SELECT prediction_id, reject_reason FROM judged)
LEFT JOIN (SELECT prediction_id, {_RESPONSE} FROM judged WHERE reject_reason IS NULL) USING (prediction_id)"""

_REJECT_REASONS = f"SELECT request_id, reject_reason FROM ({ENRICHED_REQUESTS})"

FALLBACK_RESULTS = f"""
WITH offered AS (
    SELECT request_id, least(greatest(0.01::DOUBLE + amount / 10000, 0.0001), 0.99) AS probability,
        0.8::DOUBLE * amount AS raw_amount, 0.8::DOUBLE * amount AS raw_duration,
        coalesce(reject_reason, if(try_cast(raw_duration AS BIGINT) IS NULL, 'bad_offer', NULL)) AS reject_reason
    FROM ({ENRICHED_REQUESTS}))
SELECT * FROM (SELECT request_id, reject_reason FROM offered)
LEFT JOIN (SELECT request_id, {_RESPONSE}, true AS fallback FROM offered WHERE reject_reason IS NULL)
    USING (request_id)"""

_PAST_PAYMENTS = f"""
SELECT row_order, customer_id, txn_time, if(count(*) OVER past = 0, 'unknown_customer', NULL) AS reject_reason,
    if(reject_reason IS NULL, coalesce(sum(amount) OVER past, 0), NULL) AS total_txn_amount,
    avg(amount) OVER past AS avg_txn_amount, if(reject_reason IS NULL, count(amount) OVER past, NULL) AS count_txn,
    if(reject_reason IS NULL, coalesce(stddev_samp(amount) OVER past, 0), NULL) AS std_txn_amount,
    amount, txn_value, {DATE_PARTS}, {", ".join(CATEGORICAL_FEATURES)}
FROM (
    SELECT {VALID_TIME} AS txn_time,
        * REPLACE (if(isfinite(amount), amount, NULL) AS amount, if(isfinite(txn_value), txn_value, NULL) AS txn_value)
    FROM payment_txns)
WHERE customer_id IS NOT NULL AND txn_time IS NOT NULL
WINDOW past AS (PARTITION BY customer_id ORDER BY epoch_us(txn_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY amount > 0"""

REPLAYED_PAYMENTS = f"""
WITH payments AS MATERIALIZED ({_PAST_PAYMENTS})
SELECT row_order, customer_id, txn_time, reject_reason, {", ".join(CUSTOMER_STATS)}, scored.* EXCLUDE (row_order)
FROM payments LEFT JOIN ({_scorecard_results_sql("FROM payments WHERE reject_reason IS NULL", "row_order")}) scored
    USING (row_order)"""

SCORECARD_RESULTS = f"""
SELECT * FROM ({_REJECT_REASONS}) LEFT JOIN ({_scorecard_results_sql(REQUEST_FEATURES, "request_id")}) USING (request_id)"""

SCORECARD_PORTFOLIO = f"""
SELECT *, (rank() OVER (ORDER BY credit_score) - 1) / count(*) OVER () AS share_below
FROM ({_scorecard_results_sql(CUSTOMER_TRAINING_SET, "customer_id")})"""

SCORE_CONTRIBUTIONS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, feature)::INT AS place, feature,
    total AS log_odds, 50 * total / ln(2) AS points_lost
FROM (
    SELECT request_id, feature, sum(log_odds) AS total FROM ({_matching_terms_sql(REQUEST_FEATURES, "request_id")})
    WHERE feature <> 'intercept' GROUP BY ALL)
WHERE total > 0 QUALIFY place <= 3"""
