"""SQL implementations of the threshold reports."""

from swipewatch.plans import common_sql as sql

_PERCENTILES = f"""(
    SELECT *, ntile(100) OVER (PARTITION BY model ORDER BY fraud_prob DESC, id)::INT AS percentile FROM {sql.SCORED})"""
_MODEL_TOTAL = "sum(count(*)) OVER (PARTITION BY model)"

THRESHOLD_SWEEP_10 = f"""
SELECT model, (step / 100)::DECIMAL(3, 2) AS threshold, {sql.confusion_counts(f"{sql.SCORE_MILLIONTHS} >= step * 10000")},
    {sql.percent("tp", "tp + fp", 1)} AS precision_pct, {sql.percent("tp", "tp + fn", 1)} AS recall_pct,
    tp + fp AS review_queue_size, {sql.COST} AS total_cost_dollars
FROM (SELECT *, unnest([5] || range(10, 100, 10)) AS step FROM {sql.SCORED}) GROUP BY model, step"""

THRESHOLD_SWEEP_200 = f"""
SELECT model, threshold, coalesce({sql.ratio("tp", "tp + fp", 4)}, 0) AS precision,
    coalesce({sql.ratio("tp", "tp + fn", 4)}, 0) AS recall, {sql.F1} AS f1, tp, fp, fn, tn, {sql.COST} AS total_cost,
    coalesce({sql.percent("tp", "tp + fn", 2)}, 0) AS fraud_caught_pct
FROM ({sql.grid_curve("model")})"""

OPTIMAL_THRESHOLDS = f"""
SELECT DISTINCT ON (model, objective)
    model, objective, threshold, tp, fp, fn, tn, {sql.F1} AS f1, {sql.COST} AS total_cost
FROM (SELECT *, unnest(['f1', 'cost']) AS objective FROM ({sql.grid_curve("model")}))
ORDER BY if(objective = 'f1', -{sql.EXACT_F1}, {sql.COST}), threshold"""

BREAK_EVEN_THRESHOLDS = f"""
WITH candidates AS (
    SELECT DISTINCT model, round(fraud_prob::DECIMAL(7, 6), 2)::DECIMAL(3, 2) AS threshold FROM {sql.SCORED}
), matrices AS (
    SELECT model, threshold, {sql.confusion_counts("fraud_prob::DECIMAL(7, 6) >= threshold")}
    FROM {sql.SCORED} JOIN candidates USING (model) GROUP BY 1, 2
)
SELECT model, threshold, tp, fp, fn, {sql.COST} AS total_cost, {sql.percent("tp", "tp + fn", 1)} AS recall_pct,
    {sql.percent("tp", "tp + fp", 1)} AS precision_pct
FROM matrices QUALIFY row_number() OVER (PARTITION BY model ORDER BY total_cost, threshold) <= 10"""

NIGHT_DAY_THRESHOLDS = f"""
WITH curve AS (SELECT *, {sql.COST} AS total_cost FROM ({sql.grid_curve("model, is_night")})),
shared AS (SELECT DISTINCT ON (model) * FROM ({sql.grid_curve("model")}) ORDER BY {sql.COST}, threshold)
SELECT own.*, shared.threshold AS shared_threshold, there.total_cost AS cost_at_shared,
    there.total_cost - own.total_cost AS saving
FROM (SELECT DISTINCT ON (model, is_night) * FROM curve ORDER BY total_cost, threshold) own
JOIN shared ON shared.model = own.model
JOIN curve there ON (there.model, there.is_night, there.threshold) = (own.model, own.is_night, shared.threshold)"""

FALSE_POSITIVES_BY_HOUR = f"""
SELECT model, {sql.HOUR} AS hour_of_day, count(*) AS legit_flagged, {sql.mean_score(4)} AS avg_score,
    {sql.percent("count(*)", _MODEL_TOTAL, 2)} AS pct_of_all_fps
FROM {sql.SCORED} WHERE class = 0 AND fraud_prob >= 0.5 GROUP BY 1, 2"""

REVIEW_QUEUE_COMPOSITION = f"""
SELECT model, {sql.BUCKET} AS amount_bucket, {sql.CLASS_NAME} AS actual, count(*) AS txn_count,
    {sql.mean_score(3)} AS avg_score, {sql.mean_amount()} AS avg_amount,
    {sql.percent("count(*)", _MODEL_TOTAL, 1)} AS pct_of_queue
FROM {sql.SCORED} WHERE fraud_prob >= 0.46 GROUP BY 1, 2, 3"""

SCORE_PERCENTILE_TABLE = f"""
SELECT model, percentile, {sql.ratio(f"min({sql.SCORE_MILLIONTHS})", "1000000", 4)} AS min_score_at_percentile,
    {sql.FRAUD_COUNT} AS fraud_in_bucket, {sql.LEGIT_COUNT} AS legit_in_bucket,
    sum({sql.FRAUD_COUNT}) OVER so_far::BIGINT AS cum_fraud_caught,
    sum({sql.LEGIT_COUNT}) OVER so_far::BIGINT AS cum_legit_flagged
FROM {_PERCENTILES} WHERE percentile <= 20 GROUP BY 1, 2
WINDOW so_far AS (PARTITION BY model ORDER BY percentile)"""

REVIEW_TIERS = f"""
SELECT model, id, fraud_prob, percentile,
    CASE WHEN percentile = 1 THEN 'auto_block' WHEN percentile <= 5 THEN 'expedited' ELSE 'normal' END AS tier
FROM {_PERCENTILES}"""
