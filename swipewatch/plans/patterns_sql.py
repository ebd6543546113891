"""SQL implementations of the fraud-pattern reports."""

from swipewatch.plans import common_sql as sql

FRAUD_SUMMARY = f"""
SELECT count(*) AS total_transactions, sum(class)::BIGINT AS total_fraud, nullif({sql.LEGIT_COUNT}, 0) AS total_legit,
    {sql.percent(sql.FRAUD_COUNT, "count(*)", 4)} AS fraud_rate_pct,
    {sql.mean_amount("class = 1")} AS avg_fraud_amount, {sql.mean_amount("class = 0")} AS avg_legit_amount,
    (sum(amount) FILTER (class = 1))::DECIMAL(20, 2) AS total_fraud_dollars
FROM card_transactions"""

FRAUD_RATE_BY_HOUR = f"""
WITH hours AS (
    SELECT {sql.HOUR} AS hour_of_day, {sql.volume_and_rate()}, {sql.mean_amount()} AS avg_amount
    FROM card_transactions GROUP BY 1
), neighbours AS (
    SELECT *, lag(fraud_count, 1, 0) OVER w AS f0, lag(total_txns, 1, 1) OVER w::HUGEINT AS n0,
        lead(fraud_count, 1, 0) OVER w AS f2, lead(total_txns, 1, 1) OVER w::HUGEINT AS n2,
        count(*) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS rates
    FROM hours WINDOW w AS (ORDER BY hour_of_day)
)
SELECT * EXCLUDE (f0, n0, f2, n2, rates),
    {sql.percent("(f0 * n2 + f2 * n0) * total_txns + fraud_count * n0 * n2", "n0 * total_txns * n2 * rates", 3)}
        AS fraud_rate_3hr_rolling_avg
FROM neighbours"""

FRAUD_RATE_BY_AMOUNT_BUCKET = f"""
SELECT {sql.BUCKET} AS amount_bucket, {sql.BUCKET_ORDER} AS bucket_order, {sql.volume_and_rate()},
    {sql.mean_amount()} AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    {sql.FRAUD_DOLLARS} AS total_fraud_dollars
FROM card_transactions GROUP BY 1, 2"""

FRAUD_NIGHT_VERSUS_DAY = f"""
SELECT {sql.NIGHT} AS is_night, if(is_night = 1, 'Night (00:00-05:59)', 'Day   (06:00-23:59)') AS time_segment,
    {sql.volume_and_rate()}, {sql.FRAUD_DOLLARS} AS fraud_dollars, {sql.mean_amount("class = 1")} AS avg_fraud_amount
FROM card_transactions GROUP BY 1"""

FRAUD_BY_LOCAL_HOUR = f"""
SELECT coalesce(clock_hour, -1) AS local_hour, (clock_hour < 6)::INT AS is_night, {sql.volume_and_rate()},
    {sql.FRAUD_DOLLARS} AS fraud_dollars
FROM (
    SELECT *, ((floor((time_seconds + 60 * utc_offset_minutes) / 3600) % 24 + 24) % 24)::INT AS clock_hour
    FROM card_transactions LEFT JOIN cards USING (card_id))
GROUP BY clock_hour"""

FRAUD_BY_AMOUNT_DECILE = f"""
SELECT amount_decile, {sql.volume_and_rate()}, min(amount) AS decile_min, max(amount) AS decile_max,
    {sql.mean_amount()} AS avg_amount
FROM (SELECT *, ntile(10) OVER (ORDER BY amount, id)::INT AS amount_decile FROM card_transactions)
GROUP BY 1"""

FRAUD_HOURLY_TIMELINE = sql.hourly_timeline("card_transactions")

FRAUD_BURSTS = f"""
SELECT floor(time_seconds / 600)::INT AS bin_10min, {sql.volume_and_rate(2)}, {sql.mean_amount()} AS avg_amount
FROM card_transactions GROUP BY 1 HAVING fraud_count >= 2 ORDER BY fraud_rate_pct DESC, bin_10min LIMIT 20"""

NIGHT_HIGH_AMOUNT_RULE = f"""
SELECT {sql.count("by_rule")} AS flagged_transactions, (sum(class) FILTER (by_rule))::BIGINT AS fraud_caught,
    {sql.percent("fraud_caught", "flagged_transactions", 2)} AS precision_pct,
    {sql.percent("fraud_caught", sql.FRAUD_COUNT, 2)} AS recall_pct
FROM {sql.RULE_FLAGS}"""

_ANOMALY_RULES = {
    "zscore_beyond_3": "abs(z) > 3",
    "zscore_tails": "z > 2 OR z < -1",
    "ratio_above_5": "amount * hour_rows > 5 * hour_amount",
    "ratio_above_10": "amount * hour_rows > 10 * hour_amount",
    "micro": "amount < 10",
    "night": f"{sql.NIGHT} = 1",
}
_RULE_MATRICES = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, {sql.confusion_counts(f'coalesce({rule}, false)')} FROM measured"
    for name, rule in _ANOMALY_RULES.items()
)

ANOMALY_RULE_BENCHMARK = f"""
WITH measured AS (
    SELECT *, (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z,
        count(*) OVER last_hour AS hour_rows, sum(amount) OVER last_hour AS hour_amount
    FROM card_transactions WINDOW last_hour AS (ORDER BY time_seconds RANGE 3600 PRECEDING)
)
SELECT rule, tp + fp AS flagged, tp AS fraud_caught, {sql.percent("tp", "tp + fp", 2)} AS precision_pct,
    {sql.percent("tp", "tp + fn", 2)} AS recall_pct, {sql.COST} AS total_cost
FROM ({_RULE_MATRICES})"""

CARD_TESTING_RUNS = f"""
WITH charges AS (
    SELECT *, time_seconds - lag(time_seconds) OVER (PARTITION BY card_id ORDER BY time_seconds, id) AS gap
    FROM card_transactions WHERE amount < 10 AND card_id IS NOT NULL
), numbered AS (
    SELECT *, {sql.count("gap > 60")} OVER (PARTITION BY card_id ORDER BY time_seconds, id) AS run FROM charges
)
SELECT card_id, first(id ORDER BY time_seconds, id) AS first_id, min(time_seconds) AS start_seconds,
    max(time_seconds) AS end_seconds, count(*) AS txn_count, sum(amount)::DECIMAL(20, 2) AS amount_sum,
    {sql.FRAUD_COUNT} AS fraud_count
FROM numbered GROUP BY card_id, run HAVING txn_count >= 3"""

PROBE_THEN_CASH_OUT = """
SELECT cash.id, cash.card_id, cash.amount, cash.class, count(*) AS probe_count,
    last(probe.id ORDER BY probe.time_seconds, probe.id) AS last_probe_id,
    min(cash.time_seconds - probe.time_seconds) AS seconds_since_probe
FROM card_transactions cash JOIN card_transactions probe
    ON probe.card_id = cash.card_id
    AND probe.time_seconds >= cash.time_seconds - 3600 AND probe.time_seconds < cash.time_seconds
WHERE cash.amount >= 100 AND probe.amount < 10
GROUP BY ALL"""

CARD_TAKEOVER_SPIKES = f"""
WITH days AS (
    SELECT card_id, {sql.DAY} AS day, count(*) AS txn_count, sum(amount)::DECIMAL(20, 2) AS amount_sum,
        {sql.FRAUD_COUNT} AS fraud_count
    FROM card_transactions WHERE card_id IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT coalesce(sum(txn_count), 0) FROM days WHERE card_id = today.card_id AND day < today.day)
        AS earlier
    FROM days today
)
SELECT card_id, day, txn_count, earlier / day AS usual_daily_count, amount_sum, fraud_count
FROM compared WHERE day >= 1 AND txn_count >= 10 AND txn_count * day >= 5 * earlier"""
