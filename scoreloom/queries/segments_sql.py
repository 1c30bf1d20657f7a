"""DuckDB SQL equivalents of the ``segments`` queries that do not use clustering."""

from scoreloom.queries.features_sql import TRANSACTIONS


def _average_rank_sql(measure: str, direction: str) -> str:
    min_rank = f"rank() OVER (ORDER BY {measure} {direction} NULLS LAST)"
    return f"if({measure} IS NULL, NULL, {min_rank} + (count(*) OVER (PARTITION BY {measure}) - 1) / 2) AS {measure}_rank"


CUSTOMER_RFM = f"""
SELECT customer_id, snapshot_time, (epoch_us(snapshot_time) - epoch_us(max(txn_time))) // 86400000000 AS recency,
    count(txn_time) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM (SELECT *, max(txn_time) OVER () + INTERVAL 24 HOUR AS snapshot_time FROM ({TRANSACTIONS}))
WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot_time"""

RFM_RANK_SCORE = f"""
SELECT *, recency_rank + frequency_rank + monetary_rank AS risk_score
FROM (
    SELECT customer_id, {_average_rank_sql("recency", "DESC")}, {_average_rank_sql("frequency", "ASC")},
        {_average_rank_sql("monetary", "ASC")}
    FROM ({CUSTOMER_RFM}))"""

MONTHLY_RFM = f"""
WITH timed AS (SELECT *, strftime(txn_time, '%Y-%m') AS txn_month FROM ({TRANSACTIONS}) WHERE txn_time IS NOT NULL),
months AS (SELECT txn_month AS snapshot_month, max(txn_time) + INTERVAL 24 HOUR AS snapshot FROM timed GROUP BY ALL)
SELECT snapshot_month, customer_id, (epoch_us(snapshot) - epoch_us(max(txn_time))) // 86400000000 AS recency,
    count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM timed JOIN months ON txn_month <= snapshot_month
WHERE customer_id IS NOT NULL GROUP BY snapshot_month, snapshot, customer_id"""
