"""DuckDB SQL equivalents of the ``evaluation`` queries, computed exactly."""

from scoreloom.queries.features_sql import LOAN_TARGETS
from scoreloom.queries.scoring_sql import risk_band_sql, credit_score_sql

_LABELLED_PREDICTIONS = f"""
SELECT DISTINCT prediction_id, run_id, customer_id, probability, is_high_risk = 1 AS bad,
    {credit_score_sql("probability")} AS score, {risk_band_sql("score")} AS risk_band
FROM past_predictions JOIN risk_labels USING (customer_id) WHERE probability BETWEEN 0 AND 1"""


def _roc_auc_sql(source_sql: str, probability_column: str) -> str:
    """Build SQL that computes each run's ROC AUC using the rank-sum formula."""
    return f"""
    SELECT run_id, count(*) FILTER (bad) AS positives, count(*) FILTER (NOT bad) AS negatives,
        (sum(place) FILTER (bad) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT run_id, bad, rank() OVER (PARTITION BY run_id ORDER BY {probability_column})
            + (count(*) OVER (PARTITION BY run_id, {probability_column}) - 1) / 2 AS place
        FROM ({source_sql}))
    GROUP BY run_id"""


CLASSIFICATION_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS pos_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS pos_recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT run_id, count(*) FILTER (probability >= 0.5 AND bad) AS tp,
        count(*) FILTER (probability >= 0.5 AND NOT bad) AS fp, count(*) FILTER (probability < 0.5 AND bad) AS fn,
        count(*) FILTER (probability < 0.5 AND NOT bad) AS tn
    FROM ({_LABELLED_PREDICTIONS}) GROUP BY run_id)"""

ROC_AUC = _roc_auc_sql(_LABELLED_PREDICTIONS, "probability")

REGRESSION_METRICS = f"""
SELECT run_id, target, count(*) AS pairs, avg((predicted - actual) ** 2) AS mse,
    if(min(actual) < max(actual), 1 - mse / var_pop(actual), (mse = 0)::DOUBLE) AS r2
FROM (
    SELECT run_id, unnest(['loan_amount', 'loan_duration']) AS target,
        unnest([loan_amount, loan_duration]) AS actual, unnest([raw_amount, raw_duration]) AS predicted
    FROM (SELECT DISTINCT * FROM past_predictions) JOIN ({LOAN_TARGETS}) USING (customer_id))
WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id, target"""

RUN_LOG = f"""
SELECT run_id, experiment, run_name, 'param' AS kind, entry.param AS entry_name, NULL::DOUBLE AS metric_value,
    entry.setting AS param_value
FROM (SELECT *, unnest(params) AS entry FROM model_runs) WHERE entry.param IS NOT NULL
UNION ALL
SELECT run_id, experiment, run_name, 'metric', name, figure, NULL
FROM model_runs JOIN (
    SELECT run_id, unnest(['accuracy', 'precision', 'recall', 'f1']) AS name,
        unnest([accuracy, pos_precision, pos_recall, f1]) AS figure
    FROM ({CLASSIFICATION_METRICS})
    UNION ALL SELECT run_id, 'roc_auc', roc_auc FROM ({ROC_AUC})
    UNION ALL SELECT run_id, target || unnest(['_mse', '_r2']), unnest([mse, r2]) FROM ({REGRESSION_METRICS})
) USING (run_id) WHERE figure IS NOT NULL"""

CUTOFF_SWEEP = f"""
WITH judged AS ({_LABELLED_PREDICTIONS})
SELECT run_id, cutoff, count(*) FILTER (score >= cutoff) AS approved,
    count(*) FILTER (score >= cutoff AND bad) AS approved_bad, approved / count(*) AS approval_rate,
    approved_bad / approved AS bad_rate,
    coalesce(count(*) FILTER (score < cutoff AND bad) / nullif(count(*) FILTER (bad), 0), 0) AS bad_caught
FROM judged JOIN (SELECT DISTINCT run_id, score AS cutoff FROM judged) USING (run_id) GROUP BY run_id, cutoff"""

RISK_BAND_REPORT = f"""
SELECT run_id, risk_band, count(*) AS predictions, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS run_share,
    avg(probability) AS mean_probability, avg(score) AS mean_score, count(*) FILTER (bad) AS bad,
    avg(bad::INT) AS bad_rate
FROM ({_LABELLED_PREDICTIONS}) GROUP BY run_id, risk_band"""

BASELINE_COMPARISON = f"""
WITH latest AS (
    SELECT * FROM ({_LABELLED_PREDICTIONS})
    QUALIFY row_number() OVER (PARTITION BY run_id, customer_id ORDER BY prediction_id DESC) = 1),
shared AS (
    SELECT r.run_id, c.bad, c.probability AS challenger, b.probability AS baseline,
        c.risk_band <> b.risk_band AS band_changed
    FROM model_runs r JOIN latest c ON c.run_id = r.run_id
    JOIN latest b ON b.run_id = r.baseline_run_id AND b.customer_id = c.customer_id)
SELECT run_id, baseline_run_id, count(bad) AS shared_customers, max(c.roc_auc) AS challenger_auc,
    max(b.roc_auc) AS baseline_auc, count(*) FILTER ((challenger > 0.5) <> (baseline > 0.5)) AS flag_changes,
    count(*) FILTER (band_changed) AS band_changes
FROM model_runs LEFT JOIN shared USING (run_id)
LEFT JOIN ({_roc_auc_sql("FROM shared", "challenger")}) c USING (run_id)
LEFT JOIN ({_roc_auc_sql("FROM shared", "baseline")}) b USING (run_id)
WHERE baseline_run_id IS NOT NULL GROUP BY run_id, baseline_run_id"""
