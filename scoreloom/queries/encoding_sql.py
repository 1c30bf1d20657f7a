"""DuckDB SQL equivalents of the ``encoding`` queries, computed exactly."""

from scoreloom.queries.features_sql import CATEGORY_LIST, ENRICHED_TRANSACTIONS
from scoreloom.queries.scoring_sql import REQUEST_FEATURES
from scoreloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def unpivot_sql(source_sql: str, features, value_type: str, *id_columns: str) -> str:
    """Build SQL that unpivots features to long format: ``id_columns``, ``feature_no``, ``feature`` and ``value``."""
    values = ", ".join(f"{name}::{value_type}" for name in features)
    return f"""
    SELECT {"".join(f"{name}, " for name in id_columns)}unnest(range({len(features)})) AS feature_no,
        unnest({list(features)}) AS feature, unnest([{values}]) AS value
    FROM ({source_sql})"""


def vocabulary_sql(source_sql: str) -> str:
    """Build SQL that lists each category, its one-hot index (``position``) and whether it is the feature's mode."""
    return f"""
    SELECT feature, value AS category, row_number() OVER (ORDER BY feature_no, value) - 1 AS position,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1 AS is_fill
    FROM ({unpivot_sql(source_sql, CATEGORICAL_FEATURES, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY feature_no, feature, value"""


def _feature_matrix_sql(source_sql: str, key_column: str) -> str:
    z_score_exprs = (
        f"(SELECT (coalesce({name}, fill_value) - mean) / scale FROM state WHERE feature = '{name}') AS {name}_z"
        for name in NUMERIC_FEATURES
    )
    slot_exprs = (
        f"(SELECT slot FROM state WHERE feature = '{name}' AND coalesce(category = {name}, is_fill)) AS {name}_slot"
        for name in CATEGORICAL_FEATURES
    )
    return f"""
    WITH state AS MATERIALIZED ({PREPROCESSOR_STATE})
    SELECT {key_column}, {", ".join([*z_score_exprs, *slot_exprs])}, (SELECT count(*)::INT FROM state) AS width FROM ({source_sql})"""


MEDIAN_FILLED = f"""
SELECT row_order, {", ".join(f"coalesce({c}, median({c}::DOUBLE) OVER ()) AS {c}" for c in NUMERIC_FEATURES)}
FROM ({ENRICHED_TRANSACTIONS})"""

_MODE_FILL_TEMPLATE = "coalesce({0}, (SELECT category FROM known WHERE feature = '{0}' AND is_fill)) AS {0}"
MODE_FILLED = f"""
WITH known AS ({vocabulary_sql("FROM payment_txns")})
SELECT row_order, {", ".join(map(_MODE_FILL_TEMPLATE.format, CATEGORICAL_FEATURES))} FROM payment_txns"""

_Z_SCORE_TEMPLATE = """if(min({0}) OVER () < max({0}) OVER (),
    ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER (), {0} * 0) AS {0}_z"""
Z_SCORES = f"SELECT row_order, {', '.join(map(_Z_SCORE_TEMPLATE.format, NUMERIC_FEATURES))} FROM ({ENRICHED_TRANSACTIONS})"

_SLOT_TEMPLATE = "(SELECT position::INT FROM known WHERE feature = '{0}' AND category = {0}) AS {0}_slot"
ONE_HOT_SLOTS = f"""
WITH known AS ({vocabulary_sql(f"SELECT {CATEGORY_LIST} FROM payment_txns")})
SELECT row_order, {", ".join(map(_SLOT_TEMPLATE.format, CATEGORICAL_FEATURES))}, (SELECT count(*)::INT FROM known) AS width
FROM payment_txns"""

PREPROCESSOR_STATE = f"""
WITH numbers AS (
    SELECT row_number() OVER (ORDER BY feature_no) - 1 AS position, feature, median(value) AS fill_value,
        avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM ({unpivot_sql(MEDIAN_FILLED, NUMERIC_FEATURES, "DOUBLE")}) WHERE value IS NOT NULL GROUP BY feature_no, feature)
SELECT position::INT AS slot, feature, NULL::VARCHAR AS category, fill_value, mean, scale, NULL::BOOLEAN AS is_fill
FROM numbers
UNION ALL
SELECT (position + (SELECT count(*) FROM numbers))::INT, feature, category, NULL, NULL, NULL, is_fill
FROM ({vocabulary_sql("FROM payment_txns")})"""

PLAIN_MATRIX = _feature_matrix_sql(ENRICHED_TRANSACTIONS, "row_order")

REQUEST_MATRIX = _feature_matrix_sql(REQUEST_FEATURES, "request_id")
