"""The exploratory reports in plain SQL."""

from swipewatch.plans import common_sql as sql

_COMPONENT_VALUES = f"""(
    SELECT class, unnest({sql.COMPONENT_NAMES}) AS feature, unnest([{sql.COMPONENTS}]) AS x FROM card_transactions)"""

EDA_CLASS_BALANCE = f"""
SELECT class, {sql.CLASS_NAME} AS class_name, count(*) AS txn_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    sum(count(*)) OVER () / count(*) - 1 AS others_per_row
FROM card_transactions GROUP BY class"""

EDA_AMOUNT_DESCRIBE = """
SELECT class, count(*) AS txn_count, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
    min(amount) AS min_amount, quantile_cont(amount::DOUBLE, 0.25) AS q25, quantile_cont(amount::DOUBLE, 0.5) AS q50,
    quantile_cont(amount::DOUBLE, 0.75) AS q75, max(amount) AS max_amount
FROM card_transactions GROUP BY class"""

EDA_AMOUNT_BOXPLOT = f"""
WITH amounts AS (SELECT class, {sql.CENTS}::DOUBLE AS x FROM card_transactions), fences AS (
    SELECT class, quantile_cont(x, 0.25) AS lower, quantile_cont(x, 0.5) AS middle, quantile_cont(x, 0.75) AS upper,
        lower - 1.5 * (upper - lower) AS bottom, upper + 1.5 * (upper - lower) AS top
    FROM amounts GROUP BY class
)
SELECT class, lower / 100 AS q1, middle / 100 AS median, upper / 100 AS q3,
    least(min(x) FILTER (x >= bottom), lower) / 100 AS whisker_low,
    greatest(max(x) FILTER (x <= top), upper) / 100 AS whisker_high,
    {sql.count("x < bottom")} AS outliers_low, {sql.count("x > top")} AS outliers_high
FROM amounts JOIN fences USING (class) GROUP BY class, lower, middle, upper"""

EDA_AMOUNT_HISTOGRAMS = f"""
WITH members AS (
    SELECT series, bins, {sql.CENTS} + shift AS x
    FROM card_transactions
    JOIN (VALUES ('legit_80', 0, 80, 1), ('fraud_80', 1, 80, 1), ('fraud_50', 1, 50, 0))
        AS s(series, class, bins, shift) USING (class)
), ranges AS (
    SELECT series, bins, count(*) AS n, if(min(x) = max(x), min(x) - 50, min(x)) AS low,
        if(min(x) = max(x), 100, max(x) - min(x)) AS span
    FROM members GROUP BY 1, 2
)
SELECT series, bin, (low + bin * span / bins) / 100 AS bin_start, (low + (bin + 1) * span / bins) / 100 AS bin_end,
    coalesce(hits, 0) AS txn_count, txn_count / (n * span / bins / 100) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
LEFT JOIN (
    SELECT series, least((x - low) * bins // span, bins - 1)::INT AS bin, count(*) AS hits
    FROM members JOIN ranges USING (series, bins) GROUP BY 1, 2
) USING (series, bin)"""

EDA_HOURLY_VOLUME = f"""
SELECT hour_of_day, {sql.LEGIT_COUNT} AS legit_count, {sql.FRAUD_COUNT} AS fraud_count,
    coalesce(100 * fraud_count / nullif(count(class), 0), 0) AS fraud_rate_pct,
    row_number() OVER (ORDER BY fraud_rate_pct DESC, hour_of_day) = 1 AS is_peak_fraud_rate,
    row_number() OVER (ORDER BY legit_count DESC, hour_of_day) = 1 AS is_peak_legit_volume
FROM (SELECT unnest(range(24))::INT AS hour_of_day) LEFT JOIN card_transactions ON hour_of_day = {sql.HOUR}
GROUP BY 1"""

EDA_FEATURE_SEPARATION = f"""
SELECT feature, avg(x) FILTER (class = 1) AS fraud_mean, avg(x) FILTER (class = 0) AS legit_mean,
    abs(fraud_mean - legit_mean) AS separation,
    row_number() OVER (ORDER BY separation DESC NULLS LAST, feature[2:]::INT)::INT AS separation_rank
FROM (SELECT unnest({sql.COMPONENT_NAMES}) AS feature) LEFT JOIN {_COMPONENT_VALUES} USING (feature)
GROUP BY feature"""

EDA_TOP_FEATURE_HISTOGRAMS = f"""
WITH members AS (
    SELECT feature, class, separation_rank, x FROM {_COMPONENT_VALUES} JOIN ({EDA_FEATURE_SEPARATION}) USING (feature)
    WHERE separation_rank <= 8 AND separation IS NOT NULL AND x IS NOT NULL
), ranges AS (
    SELECT feature, class, separation_rank, count(*) AS n, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM members GROUP BY ALL
)
SELECT feature, class, bin, separation_rank, low AS range_start, (high - low) / 80 AS bin_width,
    coalesce(hits, 0) AS txn_count, txn_count / (n * bin_width) AS density
FROM (SELECT *, unnest(range(80))::INT AS bin FROM ranges)
LEFT JOIN (
    SELECT feature, class, least(79, floor((x - low) / (high - low) * 80))::INT AS bin, count(*) AS hits
    FROM members JOIN ranges USING (feature, class) GROUP BY ALL
) USING (feature, class, bin)"""

EDA_FRAUD_CORRELATION = f"""
WITH variables AS (
    SELECT unnest({[*sql.COMPONENT_NAMES, "amount"]}) AS name, unnest(range(29)) AS place
), cells AS (
    SELECT id, unnest(range(29)) AS place, unnest([{sql.COMPONENTS}, amount::DOUBLE]) AS x
    FROM card_transactions WHERE class = 1
), measured AS (
    SELECT a.place AS later, b.place AS earlier, count(*) AS n,
        if(count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1, corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (id) WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY 1, 2
)
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(n, 0) AS pair_count, correlation
FROM variables a JOIN variables b ON a.place > b.place LEFT JOIN measured ON later = a.place AND earlier = b.place"""

EDA_REPORT = f"""
WITH hours AS ({EDA_HOURLY_VOLUME})
SELECT count(*) AS total_rows, {sql.FRAUD_COUNT} AS fraud, {sql.LEGIT_COUNT} AS legit, 100 * avg(class) AS fraud_pct,
    legit / nullif(fraud, 0) AS imbalance_ratio,
    median(amount::DOUBLE) FILTER (class = 1) AS median_fraud_amount,
    median(amount::DOUBLE) FILTER (class = 0) AS median_legit_amount,
    max(amount) FILTER (class = 1) AS max_fraud_amount,
    (SELECT hour_of_day FROM hours WHERE is_peak_fraud_rate AND fraud_count > 0) AS peak_fraud_hour,
    (SELECT fraud_rate_pct FROM hours WHERE is_peak_fraud_rate AND fraud_count > 0) AS peak_fraud_rate_pct,
    (SELECT hour_of_day FROM hours WHERE is_peak_legit_volume AND legit_count > 0) AS peak_legit_hour,
    (
        SELECT string_agg(feature, ',' ORDER BY separation_rank) FROM ({EDA_FEATURE_SEPARATION})
        WHERE separation_rank <= 10 AND separation IS NOT NULL
    ) AS top_features
FROM card_transactions"""
