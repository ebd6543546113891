"""SQL implementations of the batch scoring jobs."""

import re

from swipewatch.plans import common_sql as sql
from swipewatch.plans import evaluation_sql, thresholds_sql

SCORE_TRANSACTIONS = f"""
SELECT id, time_seconds, {sql.HOUR} AS hour_of_day, amount, {sql.BUCKET} AS amount_bucket, {sql.NIGHT} AS is_night,
    class, split, round(probability, 6) AS fraud_prob, (probability >= 0.5)::INT AS pred_05,
    (probability >= 0.46)::INT AS pred_optimal
FROM {sql.SPLIT_ROWS} JOIN ({sql.saved_model_scores("card_transactions")}) USING (id)"""

PUBLISHED_MODEL_REPORT = f"""
WITH model_scores AS (
    SELECT id AS txn_id, 'saved_model' AS model, fraud_prob FROM ({SCORE_TRANSACTIONS}) WHERE split = 'test'
)
SELECT * FROM ({evaluation_sql.MODEL_FULL_REPORT})"""


_REPORT_KEYS = {
    evaluation_sql: {
        "confusion_at_default": [],
        "confusion_at_optimal": [],
        "false_positives_by_bucket": ["amount_bucket"],
        "missed_fraud_by_bucket": ["amount_bucket"],
        "cost_default_versus_optimal": ["threshold"],
        "score_distribution": ["score_bucket"],
        "high_confidence_predictions": ["actual_class"],
    },
    thresholds_sql: {
        "false_positives_by_hour": ["hour_of_day"],
        "review_queue_composition": ["amount_bucket", "actual"],
        "threshold_sweep_10": ["threshold"],
        "break_even_thresholds": ["threshold"],
        "score_percentile_table": ["percentile"],
    },
}
_STORED_DECISIONS = {"0.5": "pred_05", "0.46": "pred_optimal"}


def _unpivot_report(name: str, query: str, key_cols: list[str]) -> str:
    """Replace a report query's threshold comparisons with the stored predictions and unpivot it to long format."""
    rewritten_query = re.sub(
        r"fraud_prob >= (0\.5|0\.46)\b(?:::DOUBLE)?",
        lambda match: f"id IN (SELECT id FROM published WHERE {_STORED_DECISIONS[match[1]]} = 1)",
        query,
    )
    row_key = f"concat_ws('|', {', '.join(key_cols)})" if key_cols else "'all'"
    return f"""
    SELECT '{name}' AS report, * FROM (
        SELECT {row_key} AS row_key, COLUMNS(* EXCLUDE ({", ".join(["model", *key_cols])}))::DOUBLE FROM ({rewritten_query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE row_key)))"""


_LONG_REPORTS = [
    _unpivot_report(name, getattr(module, name.upper()), key_cols)
    for module, keys_by_report in _REPORT_KEYS.items()
    for name, key_cols in keys_by_report.items()
]

REPORT_PUBLISHED_PREDICTIONS = f"""
WITH published AS MATERIALIZED (SELECT * FROM ({SCORE_TRANSACTIONS}) WHERE split = 'test'),
model_scores AS (SELECT id AS txn_id, 'saved_model' AS model, fraud_prob FROM published)
{" UNION ALL ".join(_LONG_REPORTS)}"""
