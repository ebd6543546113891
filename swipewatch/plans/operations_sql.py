"""SQL implementations of the model monitoring jobs."""

from swipewatch.plans import common_sql as sql

_NEW_ROWS = (
    f"(SELECT * FROM {sql.VALID_MESSAGES} ANTI JOIN card_transactions USING (id))"
)
_DRIFT_FEATURES = [*sql.COMPONENT_NAMES, "amount"]
_PERIODS = f"(SELECT * FROM {sql.SPLIT_ROWS} UNION ALL BY NAME SELECT *, 'new' AS split FROM {_NEW_ROWS})"

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT split = 'train' AS old, unnest({_DRIFT_FEATURES}) AS feature, unnest([{", ".join(_DRIFT_FEATURES)}]::DOUBLE[]) AS x
    FROM {_PERIODS} WHERE split <> 'test'
), shares AS (
    SELECT *, count(x) FILTER (old) OVER up_to / nullif(count(x) FILTER (old) OVER whole, 0)
        - count(x) FILTER (NOT old) OVER up_to / nullif(count(x) FILTER (NOT old) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (old) AS train_values, count(x) FILTER (NOT old) AS new_values,
    {sql.count("old AND x IS NULL")} AS train_nulls, {sql.count("NOT old AND x IS NULL")} AS new_nulls,
    avg(x) FILTER (old) AS train_mean, avg(x) FILTER (NOT old) AS new_mean, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({_DRIFT_FEATURES}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""

BACKTEST_COST_THRESHOLDS = f"""
WITH scored AS (
    SELECT split, class, round(probability, 6) AS fraud_prob
    FROM {_PERIODS} JOIN ({sql.saved_model_scores(_PERIODS)}) USING (id)
), curves AS (
    SELECT split, {sql.ratio("199 + 98 * step", "19900", 4)}::DECIMAL(5, 4) AS threshold,
        {sql.confusion_counts(f"{sql.SCORE_MILLIONTHS} * 199 >= (199 + 98 * step) * 10000")},
        {sql.count("class = 1 AND fraud_prob < 0.5")} AS fn_05,
        {sql.count("class = 0 AND fraud_prob >= 0.5")} AS fp_05
    FROM (SELECT split, unnest(range(200)) AS step FROM (VALUES ('test'), ('new')) periods (split))
    LEFT JOIN scored USING (split)
    GROUP BY split, step
), priced AS (
    SELECT *, fn * fn_cost + fp * fp_cost AS cost
    FROM (SELECT DISTINCT coalesce(fn_cost, 500) AS fn_cost, coalesce(fp_cost, 5) AS fp_cost FROM dashboard_requests),
        curves
), cheapest AS (
    SELECT DISTINCT ON (fn_cost, fp_cost, split) * FROM priced ORDER BY cost, threshold
)
SELECT fn_cost, fp_cost, chosen.threshold AS chosen_threshold, chosen.cost AS test_cost,
    later.tp, later.fp, later.fn, later.tn, later.cost AS total_cost,
    later.fn_05 * fn_cost + later.fp_05 * fp_cost AS cost_at_05,
    hindsight.threshold AS hindsight_threshold, hindsight.cost AS hindsight_cost
FROM cheapest chosen JOIN priced later USING (fn_cost, fp_cost) JOIN cheapest hindsight USING (fn_cost, fp_cost)
WHERE chosen.split = 'test' AND later.split = 'new' AND hindsight.split = 'new'
    AND later.threshold = chosen.threshold"""
