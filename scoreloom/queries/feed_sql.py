"""DuckDB SQL equivalents of the ``feed`` queries."""

from scoreloom.queries.features_sql import AMOUNT_STATISTICS, FINITE_MONEY

MERGED_LEDGER = f"""
SELECT * REPLACE ({FINITE_MONEY})
FROM (
    SELECT 'ledger' AS origin, row_order AS origin_id, * EXCLUDE (row_order)
    FROM payment_txns ANTI JOIN txn_feed USING (transaction_id)
    UNION ALL
    SELECT DISTINCT 'feed', * EXCLUDE (batch_no, arrived_at) FROM txn_feed
    QUALIFY transaction_id IS NULL OR delivery_id = max(delivery_id) OVER (PARTITION BY transaction_id))"""

REFRESHED_HISTORY = f"""
SELECT customer_id, {AMOUNT_STATISTICS},
    CASE WHEN opening_rows IS NULL THEN 'new'
        WHEN bool_or(origin = 'feed') OR count(*) < opening_rows THEN 'touched'
        ELSE 'untouched' END AS history_status
FROM ({MERGED_LEDGER})
LEFT JOIN (SELECT customer_id, count(*) AS opening_rows FROM payment_txns GROUP BY customer_id) USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id, opening_rows"""
