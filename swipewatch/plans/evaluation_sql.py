"""The model evaluation reports in plain SQL."""

from swipewatch.plans import common_sql as sql


def _confusion_matrix_at(threshold: str) -> str:
    return f"(SELECT model, {sql.confusion_counts(f'fraud_prob >= {threshold}::DOUBLE')} FROM {sql.SCORED} GROUP BY 1)"


_CONFUSION_COLUMNS = f"""model, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
    tn AS true_negatives, {sql.percent("tp", "tp + fp", 2)} AS precision_pct,
    {sql.percent("tp", "tp + fn", 2)} AS recall_pct"""
_PCT_AT_NIGHT = sql.percent(f"sum({sql.NIGHT})", "count(*)", 1)
_ROUNDED_PR_AUC = "round(pr_auc::DECIMAL(18, 12), 4)::DOUBLE"

SCORE_VERIFICATION = f"""
SELECT model, count(*) AS scored_rows, {sql.FRAUD_COUNT} AS test_fraud,
    {sql.count("class = 1 AND fraud_prob >= 0.5")} AS caught_05,
    {sql.count("class = 1 AND fraud_prob >= 0.46")} AS caught_optimal,
    {sql.percent("caught_05", "test_fraud", 1)} AS caught_05_pct,
    {sql.percent("caught_optimal", "test_fraud", 1)} AS caught_optimal_pct
FROM {sql.SCORED} GROUP BY 1"""

CONFUSION_AT_DEFAULT = f"""
SELECT {_CONFUSION_COLUMNS}, {sql.percent("fp", "fp + tn", 4)} AS false_positive_rate_pct FROM {_confusion_matrix_at("0.5")}"""

CONFUSION_AT_OPTIMAL = (
    f"SELECT {_CONFUSION_COLUMNS} FROM {_confusion_matrix_at('0.46')}"
)

FALSE_POSITIVES_BY_BUCKET = f"""
SELECT model, {sql.BUCKET} AS amount_bucket, count(*) AS legit_flagged, {sql.mean_score(4)} AS avg_model_score,
    {sql.ratio(f"min({sql.SCORE_MILLIONTHS})", "1000000", 4)} AS min_score,
    {sql.ratio(f"max({sql.SCORE_MILLIONTHS})", "1000000", 4)} AS max_score, {sql.mean_amount()} AS avg_amount
FROM {sql.SCORED} WHERE class = 0 AND fraud_prob >= 0.5 GROUP BY 1, 2"""

MISSED_FRAUD_BY_BUCKET = f"""
SELECT model, {sql.BUCKET} AS amount_bucket, count(*) AS missed_fraud, {sql.mean_score(4)} AS avg_model_score,
    {sql.mean_amount()} AS avg_amount, max(amount) AS max_amount, {_PCT_AT_NIGHT} AS pct_at_night
FROM {sql.SCORED} WHERE class = 1 AND fraud_prob < 0.5 GROUP BY 1, 2"""

SCORE_DISTRIBUTION = f"""
SELECT model, round(fraud_prob::DECIMAL(7, 6), 1)::DECIMAL(2, 1) AS score_bucket, {sql.FRAUD_COUNT} AS fraud_count,
    {sql.LEGIT_COUNT} AS legit_count, count(*) AS total, {sql.percent("fraud_count", "total", 1)} AS pct_fraud_in_bucket
FROM {sql.SCORED} GROUP BY 1, 2"""

COST_DEFAULT_VERSUS_OPTIMAL = f"""
SELECT model, threshold, tp, fp, fn, tn, tp + fp AS flagged_for_review,
    {sql.percent("tp + fp", "tp + fp + fn + tn", 3)} AS pct_transactions_reviewed,
    {sql.COST} AS total_cost_dollars, {sql.percent("tp", "tp + fn", 1)} AS fraud_recall_pct
FROM (
    SELECT *, '0.50 (default)' AS threshold FROM {_confusion_matrix_at("0.5")}
    UNION ALL
    SELECT *, '0.46 (F1-optimal)' FROM {_confusion_matrix_at("0.46")})"""

HIGH_CONFIDENCE_PREDICTIONS = f"""
SELECT model, {sql.CLASS_NAME} AS actual_class, count(*) AS txn_count, {sql.mean_score(4)} AS avg_score,
    {sql.mean_amount()} AS avg_amount, {_PCT_AT_NIGHT} AS pct_at_night
FROM {sql.SCORED} WHERE fraud_prob >= 0.9 GROUP BY 1, 2"""

AVERAGE_PRECISION = sql.pr_auc(sql.SCORED, "model")

MODEL_PERFORMANCE_OVER_TIME = f"""
WITH timed AS (SELECT *, floor(time_seconds / 21600)::INT AS period_6hr FROM {sql.SCORED})
SELECT * EXCLUDE (distinct_scores), {sql.COST} AS total_cost
FROM ({sql.pr_auc("timed", "model, period_6hr")})
JOIN (SELECT model, period_6hr, {sql.confusion_counts("fraud_prob >= 0.5")} FROM timed GROUP BY 1, 2)
    USING (model, period_6hr)"""

RULE_VERSUS_MODEL = f"""
SELECT model, class, {sql.count("by_rule AND fraud_prob >= 0.5")} AS both_flag,
    {sql.count("by_rule AND fraud_prob < 0.5")} AS rule_only,
    {sql.count("NOT by_rule AND fraud_prob >= 0.5")} AS model_only,
    {sql.count("NOT by_rule AND fraud_prob < 0.5")} AS neither
FROM {sql.SCORED} JOIN {sql.RULE_FLAGS} USING (id, class) GROUP BY 1, 2"""

MODEL_FULL_REPORT = f"""
WITH curve AS ({sql.grid_curve("model")}), priced AS (SELECT *, {sql.F1} AS f1, {sql.COST} AS cost FROM curve)
SELECT model, {_ROUNDED_PR_AUC} AS pr_auc, half.f1 AS f1_at_05, best.f1 AS f1_optimal,
    best.threshold AS optimal_threshold, half.cost AS cost_at_05, best.cost AS cost_at_optimal_t,
    cheapest.cost AS min_cost, cheapest.threshold AS cost_opt_threshold,
    half.tp AS tp_default, half.fp AS fp_default, half.fn AS fn_default, half.tn AS tn_default,
    best.tp AS tp_optimal, best.fp AS fp_optimal, best.fn AS fn_optimal, best.tn AS tn_optimal,
    500 AS fn_cost, 5 AS fp_cost
FROM ({AVERAGE_PRECISION})
JOIN (SELECT *, {sql.F1} AS f1, {sql.COST} AS cost FROM {_confusion_matrix_at("0.5")}) half USING (model)
JOIN (SELECT DISTINCT ON (model) * FROM priced ORDER BY {sql.EXACT_F1} DESC, threshold) best USING (model)
JOIN (SELECT DISTINCT ON (model) * FROM priced ORDER BY cost, threshold) cheapest USING (model)"""

SELECT_BEST_MODEL = f"""
SELECT model AS best_model, imbalance, {_ROUNDED_PR_AUC} AS pr_auc, 500 AS fn_cost, 5 AS fp_cost
FROM ({AVERAGE_PRECISION}) JOIN model_runs USING (model) ORDER BY 3 DESC, run_order, model LIMIT 1"""
