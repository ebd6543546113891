"""The feature jobs in plain SQL."""

from swipewatch.plans import common_sql as sql

_WINDOW_FEATURES = """txn_count_last_1hr, txn_count_last_24hr, amount_sum_last_1hr, avg_amount_last_1hr,
    amount_vs_1hr_avg"""
_VELOCITY_FEATURES = f"seconds_since_last_txn, {_WINDOW_FEATURES}"

BUILD_TRANSACTION_FEATURES = f"""
SELECT id, card_id, time_seconds, {sql.HOUR} AS hour_of_day, {sql.DAY} AS day, amount, class, {sql.COMPONENTS},
    ln(1 + amount::DOUBLE) AS amount_log,
    (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS amount_zscore,
    percent_rank() OVER (ORDER BY amount) AS amount_percentile, {sql.BUCKET} AS amount_bucket,
    {sql.NIGHT} AS is_night, {sql.BUSINESS_HOURS} AS is_business_hours, {_VELOCITY_FEATURES}
FROM ({sql.velocity_features("card_transactions")})"""

APPEND_FEED_FEATURES = f"""
WITH everything AS (
    SELECT id, time_seconds, amount, false AS is_new FROM card_transactions
    UNION ALL
    SELECT id, time_seconds, amount, true FROM {sql.VALID_MESSAGES} ANTI JOIN card_transactions USING (id)
)
SELECT id, time_seconds, amount, {_VELOCITY_FEATURES} FROM ({sql.velocity_features("everything")}) WHERE is_new"""

BUILD_FEATURES_ROW_WINDOWS = f"""
SELECT id, amount,
    (rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2) / count(*) OVER ()
        AS amount_percentile,
    {sql.BUCKET_NAMES}[1 + (amount > 10)::INT + (amount > 100)::INT + (amount > 1000)::INT] AS amount_bucket,
    count(*) OVER short - 1 AS txn_count_last_1hr,
    count(*) OVER (ORDER BY time_seconds, id ROWS 86399 PRECEDING) - 1 AS txn_count_last_24hr,
    (sum(amount) OVER short - amount)::DECIMAL(20, 2) AS amount_sum_last_1hr,
    {sql.mean_dollars(f"sum({sql.CENTS}) OVER short", "count(*) OVER short")} AS avg_amount_last_1hr,
    {sql.ratio(sql.CENTS, "(avg_amount_last_1hr * 100)::BIGINT", 4)} AS amount_vs_1hr_avg
FROM card_transactions WINDOW short AS (ORDER BY time_seconds, id ROWS 3599 PRECEDING)"""

CARD_VELOCITY_FEATURES = f"""
SELECT own.id, own.card_id, {_VELOCITY_FEATURES}
FROM card_transactions own
LEFT JOIN ({sql.velocity_features("card_transactions", "PARTITION BY card_id")}) USING (id, card_id)"""

FEATURE_MEANS_BY_CLASS = f"""
SELECT class, count(*) AS txn_count, avg(amount_log) AS amount_log, avg(amount_zscore) AS amount_zscore,
    avg(is_night) AS is_night, avg(txn_count_last_1hr) AS txn_count_last_1hr,
    avg(amount_vs_1hr_avg) AS amount_vs_1hr_avg, avg(seconds_since_last_txn) AS seconds_since_last_txn
FROM ({BUILD_TRANSACTION_FEATURES}) GROUP BY class"""

FEATURE_PREVIEW = f"""
SELECT id, time_seconds, hour_of_day, amount, amount_log, amount_zscore, amount_bucket, is_night,
    {_VELOCITY_FEATURES}, class
FROM ({BUILD_TRANSACTION_FEATURES}) ORDER BY time_seconds, id LIMIT 10"""

AMOUNT_PERCENTILE_BY_HOUR = f"""
SELECT id, hour_of_day, amount, percent_rank() OVER by_amount AS hour_percentile,
    20 * (rank() OVER by_amount - 1) >= 19 * greatest(count(*) OVER (PARTITION BY hour_of_day) - 1, 1) AS is_top_5_pct
FROM (SELECT *, {sql.HOUR} AS hour_of_day FROM card_transactions)
WINDOW by_amount AS (PARTITION BY hour_of_day ORDER BY amount)"""
