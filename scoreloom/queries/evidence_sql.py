"""DuckDB SQL equivalents of the ``evidence`` queries, computed exactly."""

from scoreloom.queries.encoding_sql import unpivot_sql, vocabulary_sql
from scoreloom.queries.features_sql import (
    CUSTOMER_TRAINING_SET,
    ENRICHED_TRANSACTIONS,
    LABELLED_TRANSACTIONS,
    STRATIFIED_FOLDS,
)
from scoreloom.queries.scoring_sql import REQUEST_FEATURES
from scoreloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_WOE_EXPRESSIONS = """total - bad AS good,
    if(all_bad > 0, greatest(bad / all_bad, 1e-6), NULL) AS bad_pct,
    if(all_good > 0, greatest(good / all_good, 1e-6), NULL) AS good_pct,
    ln(good_pct / bad_pct) AS woe, coalesce((good_pct - bad_pct) * woe, 0) AS iv"""
_IN_BIN = (
    "value <= upper_edge AND (value > lower_edge OR (bin = 0 AND value = lower_edge))"
)
_ROUNDED_STDDEV = "REPLACE (round(std_txn_amount, 4) AS std_txn_amount)"


def _binning_ctes_sql(source_sql: str) -> str:
    """Build the per-fold ``filled``, ``weighed`` and ``features`` CTEs. The source must have a ``fold`` column."""
    return f"""
    WITH cells AS ({unpivot_sql(source_sql, NUMERIC_FEATURES, "DOUBLE", "fold", "customer_id", "is_high_risk")}),
    filled AS MATERIALIZED (
        SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY fold, feature)) AS value) FROM cells),
    series AS (
        SELECT fold, feature_no, feature, list(value ORDER BY value) AS sorted, count(*) AS n, median(value) AS fill,
            sum(is_high_risk) AS all_bad, n - all_bad AS all_good
        FROM filled WHERE value IS NOT NULL GROUP BY fold, feature_no, feature),
    edges AS (
        SELECT DISTINCT fold, feature,
            sorted[tenths // 10 + 1]
                + (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) * (tenths % 10) / 10 AS edge
        FROM (SELECT *, unnest(range(11)) * (n - 1) AS tenths FROM series)),
    bins AS (
        SELECT fold, feature, (row_number() OVER up - 1)::INT AS bin, edge AS lower_edge,
            lead(edge) OVER up AS upper_edge
        FROM edges WINDOW up AS (PARTITION BY fold, feature ORDER BY edge) QUALIFY upper_edge IS NOT NULL),
    counted AS (
        SELECT fold, feature, bin, lower_edge, upper_edge, count(*) FILTER ({_IN_BIN}) AS total,
            count(*) FILTER ({_IN_BIN} AND is_high_risk = 1) AS bad
        FROM bins JOIN filled USING (fold, feature) GROUP BY ALL),
    weighed AS MATERIALIZED (SELECT counted.*, {_WOE_EXPRESSIONS} FROM counted JOIN series USING (fold, feature)),
    features AS MATERIALIZED (
        SELECT *, iv >= 0.02 AS selected,
            if(selected, count(*) FILTER (selected) OVER (PARTITION BY fold ORDER BY feature_no) - 1, NULL)::INT AS slot
        FROM (
            SELECT fold, feature_no, feature, n, fill, count(bin)::INT AS bins, coalesce(sum(iv), 0) AS iv
            FROM series LEFT JOIN weighed USING (fold, feature) GROUP BY fold, feature_no, feature, n, fill))"""


def _pivot_woe_sql(features, woe_sql: str) -> str:
    columns = ", ".join(
        f"coalesce(max(woe) FILTER (feature = '{name}'), 0) AS {name}_woe"
        for name in features
    )
    return f"SELECT request_id, {columns} FROM ({REQUEST_FEATURES}) LEFT JOIN ({woe_sql}) USING (request_id) GROUP BY 1"


_CUSTOMER_BINNING_CTES = _binning_ctes_sql(
    f"SELECT *, 0 AS fold FROM ({CUSTOMER_TRAINING_SET})"
)

QUANTILE_BINS = f"{_CUSTOMER_BINNING_CTES} SELECT feature, bin, lower_edge, upper_edge, total AS customers FROM weighed"

BIN_WOE = f"{_CUSTOMER_BINNING_CTES} SELECT feature, bin, total, bad, good, bad_pct, good_pct, woe, iv FROM weighed"

SELECTED_FEATURES = (
    f"{_CUSTOMER_BINNING_CTES} SELECT feature, iv, selected, slot FROM features"
)

CATEGORY_WOE = f"""
SELECT feature, category, total, bad, {_WOE_EXPRESSIONS}
FROM (
    SELECT *, sum(bad) OVER (PARTITION BY feature) AS all_bad, sum(total - bad) OVER (PARTITION BY feature) AS all_good
    FROM (
        SELECT feature, value AS category, count(*) AS total, sum(is_high_risk)::BIGINT AS bad
        FROM ({unpivot_sql(CUSTOMER_TRAINING_SET, CATEGORICAL_FEATURES, "VARCHAR", "is_high_risk")}) GROUP BY ALL))
WHERE category IS NOT NULL"""

_TRANSACTION_SAMPLE = f"""
SELECT * {_ROUNDED_STDDEV}, 0 AS fold
FROM ({ENRICHED_TRANSACTIONS}) JOIN (SELECT row_order, is_high_risk FROM ({LABELLED_TRANSACTIONS})) USING (row_order)"""

IV_RANKING = f"""{_binning_ctes_sql(_TRANSACTION_SAMPLE)}
SELECT feature, bins, iv, row_number() OVER (ORDER BY round(iv, 12) DESC, feature)::INT AS place FROM features"""

_FOLD_SAMPLES = f"""
SELECT * FROM (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS fold
    FROM ({CUSTOMER_TRAINING_SET})
    JOIN (SELECT customer_id, fold AS own_fold FROM ({STRATIFIED_FOLDS})) USING (customer_id))
WHERE fold <> own_fold"""

IV_BY_FOLD = f"{_binning_ctes_sql(_FOLD_SAMPLES)} SELECT fold, feature, n AS train_customers, bins, iv, selected FROM features"

_REQUEST_NUMERIC_VALUES = unpivot_sql(
    f"SELECT * {_ROUNDED_STDDEV} FROM ({REQUEST_FEATURES})",
    NUMERIC_FEATURES,
    "DOUBLE",
    "request_id",
)
_REQUEST_BINS = f"""
SELECT request_id, feature, woe
FROM (
    SELECT request_id, feature, coalesce(value, fill) AS value
    FROM ({_REQUEST_NUMERIC_VALUES}) JOIN features USING (feature))
JOIN weighed USING (feature) WHERE {_IN_BIN}"""

REQUEST_BIN_WOE = (
    f"{_CUSTOMER_BINNING_CTES} {_pivot_woe_sql(NUMERIC_FEATURES, _REQUEST_BINS)}"
)

_REQUEST_CATEGORIES = f"""
SELECT request_id, feature, woe FROM ({unpivot_sql(REQUEST_FEATURES, CATEGORICAL_FEATURES, "VARCHAR", "request_id")})
JOIN (SELECT feature, category AS value, woe FROM ({CATEGORY_WOE})) USING (feature, value)"""

REQUEST_CATEGORY_WOE = _pivot_woe_sql(CATEGORICAL_FEATURES, _REQUEST_CATEGORIES)

CLASSIFIER_MATRIX = f"""{_CUSTOMER_BINNING_CTES}
SELECT customer_id, slot, feature, NULL::VARCHAR AS category, woe AS encoded
FROM filled JOIN weighed USING (feature) JOIN features USING (feature) WHERE selected AND {_IN_BIN}
UNION ALL
SELECT customer_id, (position + (SELECT count(slot) FROM features))::INT, feature, category, 1
FROM ({unpivot_sql(CUSTOMER_TRAINING_SET, CATEGORICAL_FEATURES, "VARCHAR", "customer_id")})
JOIN ({vocabulary_sql(CUSTOMER_TRAINING_SET)}) USING (feature) WHERE coalesce(value = category, is_fill)"""

REQUEST_DRIFT = f"""{_CUSTOMER_BINNING_CTES},
arriving AS (
    SELECT feature, value < sorted[1] OR value > sorted[-1] AS is_outside, coalesce(value, fill) AS value
    FROM ({_REQUEST_NUMERIC_VALUES}) JOIN series USING (feature)),
placed AS (
    SELECT feature, is_arrival, if(value < list_min(cuts), -1, len([cut FOR cut IN cuts IF cut < value])) AS bin,
        count(*) OVER (PARTITION BY feature, is_arrival) AS size
    FROM (SELECT feature, value, false AS is_arrival FROM filled UNION ALL SELECT feature, value, true FROM arriving)
    JOIN (SELECT feature, list(edge) AS cuts FROM edges GROUP BY feature) USING (feature)),
shares AS (
    SELECT feature, greatest(sum(1 / size) FILTER (NOT is_arrival), 1e-6) AS expected,
        greatest(sum(1 / size) FILTER (is_arrival), 1e-6) AS seen
    FROM placed WHERE feature IN (SELECT feature FROM arriving) GROUP BY feature, bin)
SELECT feature, count(value) AS arrivals, count(*) FILTER (is_outside) AS out_of_range,
    (SELECT coalesce(sum((seen - expected) * ln(seen / expected)), 0) FROM shares WHERE shares.feature = f.feature)
        AS stability_index
FROM features f LEFT JOIN arriving USING (feature) GROUP BY feature"""
