"""DuckDB reference queries for the dashboard jobs."""

from swipewatch.plans import common_sql as sql
from swipewatch.plans import evaluation_sql, thresholds_sql

_REQUESTS = """(
    SELECT request_id, coalesce(model, 'RF_class_weight') AS model, coalesce(threshold, 0.50) AS wanted,
        coalesce(fn_cost, 500) AS fn_cost, coalesce(fp_cost, 5) AS fp_cost
    FROM dashboard_requests)"""
_SWEEPS = f"(SELECT * EXCLUDE (total_cost) FROM ({thresholds_sql.THRESHOLD_SWEEP_200}))"
_EXPERIMENTS = f"""(
    SELECT * EXCLUDE (fn_cost, fp_cost) FROM ({evaluation_sql.MODEL_FULL_REPORT}) JOIN model_runs USING (model))"""

DASHBOARD_THRESHOLD_READOUT = f"""
SELECT request_id, model, threshold AS snapped_threshold, tp, fp, fn, tn, precision, recall, f1,
    tp + fp AS review_queue, 100 * (tp + fp) / (tp + fp + fn + tn) AS review_rate_pct, total_cost,
    (tp + fn) * fn_cost - total_cost AS savings,
    first_value(threshold) OVER by_cost AS min_cost_threshold, first_value(total_cost) OVER by_cost AS min_cost
FROM (SELECT *, fn * fn_cost + fp * fp_cost AS total_cost FROM {_REQUESTS} JOIN {_SWEEPS} USING (model))
WINDOW by_cost AS (PARTITION BY request_id ORDER BY total_cost, threshold)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(threshold - wanted), threshold) = 1"""

DASHBOARD_COST_CURVES = f"""
SELECT model, fn_cost, fp_cost, threshold, precision, recall, f1, fn * fn_cost + fp * fp_cost AS total_cost,
    row_number() OVER (PARTITION BY model, fn_cost, fp_cost ORDER BY total_cost, threshold) = 1 AS is_min_cost
FROM (SELECT DISTINCT model, fn_cost, fp_cost FROM {_REQUESTS}) JOIN {_SWEEPS} USING (model)"""

DASHBOARD_MODEL_COMPARISON = f"""
SELECT fn_cost, fp_cost, model, imbalance, pr_auc, f1_at_05, f1_optimal, optimal_threshold,
    fn_optimal * fn_cost + fp_optimal * fp_cost AS cost_recomputed,
    row_number() OVER (setting ORDER BY pr_auc DESC, run_order, model)::INT AS pr_auc_rank,
    row_number() OVER (setting ORDER BY cost_recomputed, run_order, model)::INT AS cost_rank,
    pr_auc = max(pr_auc) OVER setting AS best_pr_auc, f1_at_05 = max(f1_at_05) OVER setting AS best_f1_at_05,
    f1_optimal = max(f1_optimal) OVER setting AS best_f1_optimal,
    cost_recomputed = min(cost_recomputed) OVER setting AS best_cost, starts_with(model, 'LR') AS is_logistic
FROM (SELECT DISTINCT fn_cost, fp_cost, unnest((SELECT list(model) FROM model_runs)) AS model FROM {_REQUESTS})
JOIN {_EXPERIMENTS} USING (model)
WINDOW setting AS (PARTITION BY fn_cost, fp_cost)"""

DASHBOARD_IMBALANCE_TRADEOFF = f"""
WITH logistic AS (SELECT * FROM {_EXPERIMENTS} WHERE starts_with(model, 'LR'))
SELECT model, imbalance, pr_auc, f1_optimal, cost_at_optimal_t,
    round(pr_auc - (SELECT max(pr_auc) FROM logistic WHERE imbalance = 'none'), 4) AS pr_auc_gain,
    (SELECT max(cost_at_optimal_t) FROM logistic WHERE imbalance = 'none') - cost_at_optimal_t AS cost_saving
FROM logistic"""

DASHBOARD_CONFUSION_GRID = f"""
SELECT model, objective, threshold, unnest(['Fraud', 'Legit', 'Fraud', 'Legit']) AS actual,
    unnest(['Fraud', 'Fraud', 'Legit', 'Legit']) AS predicted, unnest([tp, fp, fn, tn]) AS txn_count
FROM ({thresholds_sql.OPTIMAL_THRESHOLDS})"""

DASHBOARD_BUSINESS_IMPACT = f"""
SELECT *, {sql.percent("tp", "greatest(tp + fn, 1)", 1)} AS fraud_caught_pct,
    {sql.percent("tp", "greatest(tp + fp, 1)", 1)} AS precision_pct,
    100 * (tp + fp) / (tp + fp + fn + tn) AS review_rate_pct, 500 * fn AS missed_fraud_loss,
    500 * (tp + fn) AS cost_without_model, 500 * tp - 5 * fp AS savings
FROM ({thresholds_sql.OPTIMAL_THRESHOLDS})"""

DASHBOARD_FRAUD_PATTERNS = f"""
WITH members AS (
    SELECT unnest(['hour', 'bucket', 'night']) AS panel,
        unnest([printf('%02d', {sql.HOUR}), {sql.BUCKET}, if({sql.NIGHT} = 1, 'night', 'day')]) AS segment, class
    FROM card_transactions
    UNION ALL
    SELECT 'bucket', unnest({sql.BUCKET_NAMES}), NULL
)
SELECT panel, segment, count(class) AS total, {sql.FRAUD_COUNT} AS fraud, {sql.LEGIT_COUNT} AS legit,
    100 * fraud / nullif(total, 0) AS fraud_rate_pct,
    (SELECT 100 * avg(class) FROM card_transactions) AS baseline_rate_pct,
    if(panel = 'hour', 1000 * fraud > 3 * total, NULL) AS is_elevated
FROM members GROUP BY 1, 2"""

DASHBOARD_AMOUNT_HISTOGRAM = """
WITH scaled AS (
    SELECT class, x, min(x) OVER () = max(x) OVER () AS flat, min(x) OVER () - 0.5 * flat::INT AS low,
        (max(x) OVER () + 0.5 * flat::INT - low) / 60 AS width
    FROM (SELECT class, ln(1 + amount::DOUBLE) AS x FROM card_transactions)
), bins AS (SELECT DISTINCT class, low, width, unnest(range(60))::INT AS bin FROM scaled)
SELECT class, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end, count(x) AS txn_count,
    count(x) / (sum(count(x)) OVER (PARTITION BY class) * width) AS density
FROM bins LEFT JOIN (SELECT class, x, least(floor(round((x - low) / width, 10)), 59) AS bin FROM scaled)
    USING (class, bin)
GROUP BY class, bin, low, width"""
