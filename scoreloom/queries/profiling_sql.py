"""DuckDB SQL equivalents of the ``profiling`` queries on the ledger, computed exactly."""

from scoreloom.plans.profile import COUNTED_COLUMNS, DESCRIBED_COLUMNS, PLOTTED_COLUMNS
from scoreloom.queries.encoding_sql import unpivot_sql
from scoreloom.queries.features_sql import FINITE_LEDGER
from scoreloom.schema import TRANSACTION_TYPES

_CODES_AS_NUMBERS = rf"""
SELECT * REPLACE (
    if(regexp_full_match(country_code, '\d+'), try_cast(country_code AS DOUBLE), NULL) AS country_code,
    if(regexp_full_match(pricing_strategy, '\d+'), try_cast(pricing_strategy AS DOUBLE), NULL) AS pricing_strategy)
FROM ({FINITE_LEDGER})"""

_PLOT_VALUES = f"""
SELECT row_order, customer_id, feature AS column_name, value,
    quantile_cont(value, 0.25) OVER own AS q1, median(value) OVER own AS median,
    quantile_cont(value, 0.75) OVER own AS q3, 1.5 * (q3 - q1) AS reach
FROM ({unpivot_sql(_CODES_AS_NUMBERS, PLOTTED_COLUMNS, "DOUBLE", "row_order", "customer_id")})
WHERE value IS NOT NULL WINDOW own AS (PARTITION BY feature)"""


def _per_column_sql(select_template: str, columns, source_sql: str) -> str:
    queries = (
        f"SELECT '{name}' AS column_name, {select_template.format(name)} FROM ({source_sql})"
        for name in columns
    )
    return " UNION ALL ".join(queries)


FIRST_ROWS = f"""
SELECT row_order, row_number() OVER (ORDER BY row_order)::INT AS place, * EXCLUDE (row_order)
FROM ({FINITE_LEDGER}) QUALIFY place <= 5"""

COLUMN_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        '{"text" if data_type == "string" else "numeric"}' AS kind, count(*) AS row_count,
        count({name}) AS non_null_count, row_count - non_null_count AS null_count,
        null_count / nullif(row_count, 0) AS null_share
    FROM ({FINITE_LEDGER})"""
    for position, (name, data_type) in enumerate(TRANSACTION_TYPES.items(), start=1)
)

NUMERIC_SUMMARY = _per_column_sql(
    """count({0}) AS value_count, avg({0}) AS mean, stddev_samp({0}) AS std, min({0})::DOUBLE AS min_value,
    quantile_cont({0}::DOUBLE, 0.25) AS q1, median({0}::DOUBLE) AS median, quantile_cont({0}::DOUBLE, 0.75) AS q3,
    max({0})::DOUBLE AS max_value""",
    DESCRIBED_COLUMNS,
    _CODES_AS_NUMBERS,
)

DUPLICATE_COUNTS = f"""
SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
    row_count - distinct_rows AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_groups
FROM (SELECT * EXCLUDE (row_order), count(*) AS copies FROM ({FINITE_LEDGER}) GROUP BY ALL)"""

HISTOGRAMS = f"""
WITH plotted AS ({_PLOT_VALUES}),
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM plotted GROUP BY column_name)
SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
    count(*) FILTER (least(floor(30 * (value - lo) / (hi - lo)), 29) = bin) AS value_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) JOIN plotted USING (column_name)
GROUP BY column_name, bin, lo, hi"""

BOX_PLOTS = f"""
SELECT column_name, q1, median, q3, min(value) FILTER (value >= q1 - reach) AS lower_whisker,
    max(value) FILTER (value <= q3 + reach) AS upper_whisker, count(*) FILTER (value < q1 - reach) AS below_count,
    count(*) FILTER (value > q3 + reach) AS above_count
FROM ({_PLOT_VALUES}) GROUP BY column_name, q1, median, q3"""

VALUE_COUNTS = f"""
SELECT feature AS column_name, value AS category, count(*) AS value_count,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INT AS place
FROM ({unpivot_sql("FROM payment_txns", COUNTED_COLUMNS, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY feature, value"""

DISTINCT_COUNTS = _per_column_sql(
    "count(DISTINCT {0}) AS distinct_count", COUNTED_COLUMNS, FINITE_LEDGER
)

CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM ({_CODES_AS_NUMBERS}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in PLOTTED_COLUMNS
    for b in PLOTTED_COLUMNS
)

FENCES = f"""
SELECT column_name, fence_rule, q1, q3, q1 - reach AS lower_fence, upper_fence,
    count(*) FILTER (value < q1 - reach OR value > upper_fence) AS outlier_count
FROM (SELECT *, unnest(['coded', 'usual']) AS fence_rule, unnest([q1, q3]) + reach AS upper_fence FROM ({_PLOT_VALUES}))
GROUP BY column_name, fence_rule, q1, q3, reach, upper_fence"""

OUTLIERS = f"""
SELECT column_name, row_order, customer_id, value AS observed, if(value < q1 - reach, 'low', 'high') AS direction,
    value < q1 - reach OR value > q3 + reach AS beyond_usual
FROM ({_PLOT_VALUES}) WHERE value < q1 - reach OR value > q1 + reach"""

PROFILE_SUMMARY = f"""
SELECT column_name, row_count, null_count, distinct_count,
    (SELECT duplicate_rows FROM ({DUPLICATE_COUNTS})) AS duplicate_rows,
    mean, std, min_value, median, max_value, outlier_count
FROM ({COLUMN_OVERVIEW})
JOIN ({_per_column_sql("count(DISTINCT {0}) AS distinct_count", TRANSACTION_TYPES, FINITE_LEDGER)}) USING (column_name)
LEFT JOIN (FROM ({NUMERIC_SUMMARY}) WHERE column_name IN {PLOTTED_COLUMNS}) USING (column_name)
LEFT JOIN (SELECT column_name, outlier_count FROM ({FENCES}) WHERE fence_rule = 'coded') USING (column_name)"""
