"""The final results of the streaming jobs in plain SQL."""

from swipewatch.plans import common_sql as sql

_USABLE = (
    f"(SELECT * FROM {sql.MESSAGES} WHERE {sql.VALID_TIME} AND {sql.VALID_AMOUNT})"
)

STREAM_INGEST_FEED = f"""
SELECT id, 'stored' AS status, card_id, time_seconds, amount, class, {sql.HOUR} AS hour_of_day, {sql.DAY} AS day
FROM {sql.VALID_MESSAGES}
UNION ALL BY NAME
SELECT id, {sql.REJECTION_REASON} AS status, card_id FROM {sql.MESSAGES} WHERE status IS NOT NULL"""

STREAM_FRAUD_BURSTS = f"""
SELECT floor(time_seconds / 600)::INT AS bin_10min, {sql.volume_and_rate(2)}, {sql.mean_amount()} AS avg_amount
FROM {sql.VALID_MESSAGES} WHERE arrival_seconds - time_seconds <= 3600 GROUP BY 1 HAVING fraud_count >= 2"""

STREAM_HOURLY_FRAUD = sql.hourly_timeline(sql.VALID_MESSAGES)

STREAM_CARD_VELOCITY = f"""
SELECT own.id, own.card_id, count(*) FILTER (past.time_seconds >= own.time_seconds - 3600) AS txn_count_last_1hr,
    coalesce(sum(past.amount) FILTER (past.time_seconds >= own.time_seconds - 3600), 0)::DECIMAL(20, 2)
        AS amount_sum_last_1hr,
    count(past.id) AS txn_count_last_24hr, min(own.time_seconds - past.time_seconds) AS seconds_since_last_txn
FROM {_USABLE} own LEFT JOIN {_USABLE} past
    ON past.card_id = own.card_id AND (past.arrival_seconds, past.id) < (own.arrival_seconds, own.id)
    AND past.time_seconds BETWEEN own.time_seconds - 86400 AND own.time_seconds
WHERE own.card_id IS NOT NULL GROUP BY 1, 2"""

STREAM_SCORE_FEED = f"""
SELECT id, round(probability, 6) AS fraud_prob,
    CASE WHEN probability >= 0.9 THEN 'block' WHEN probability >= 0.46 THEN 'review'
        WHEN probability >= 0 THEN 'clear' ELSE 'unscored' END AS decision
FROM {sql.MESSAGES} LEFT JOIN ({sql.saved_model_scores(_USABLE)}) USING (id)"""

STREAM_CONFUSION_MONITOR = f"""
SELECT model, floor(time_seconds / 3600)::INT AS hour_index, {sql.confusion_counts("fraud_prob >= 0.5")},
    {sql.COST} AS total_cost
FROM {sql.SCORED} GROUP BY 1, 2"""
