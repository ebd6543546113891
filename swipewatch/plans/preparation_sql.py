"""SQL implementations of the deterministic training data preparation jobs."""

from swipewatch.plans import common_sql as sql
from swipewatch.plans import features_sql

_INPUTS = [
    *sql.COMPONENT_NAMES,
    "amount_log",
    "amount_zscore",
    "amount_percentile",
    "is_night",
    "is_business_hours",
    "txn_count_last_1hr",
    "txn_count_last_24hr",
    "amount_sum_last_1hr",
    "avg_amount_last_1hr",
    "amount_vs_1hr_avg",
    "seconds_since_last_txn",
]
_OVER_TRAIN = "FILTER (split = 'train') OVER ()"
# Subtract the training minimum to preserve precision for features with a large mean and low variance.
# Standardisation is shift-invariant, so the offset cancels out.
_IMPUTED_INPUTS = ", ".join(
    f"coalesce({name}::DOUBLE, 0) - min(coalesce({name}::DOUBLE, 0)) {_OVER_TRAIN} AS {name}"
    for name in _INPUTS
)
_STANDARDISED = ", ".join(
    f"({name} - avg({name}) {_OVER_TRAIN}) / "
    f"if(min({name}) {_OVER_TRAIN} = max({name}) {_OVER_TRAIN}, 1, stddev_pop({name}) {_OVER_TRAIN}) AS {name}"
    for name in _INPUTS
)

TIME_SPLIT = f"SELECT id, time_seconds, position, split FROM {sql.SPLIT_ROWS}"

SPLIT_PROFILE_AND_WEIGHTS = f"""
SELECT split, count(*) AS txn_count, {sql.FRAUD_COUNT} AS fraud_count, 100 * avg(class) AS fraud_rate_pct,
    min(time_seconds) AS first_seconds, max(time_seconds) AS last_seconds,
    if(split = 'train', txn_count / nullif(2 * {sql.LEGIT_COUNT}, 0), NULL) AS legit_weight,
    if(split = 'train', txn_count / nullif(2 * fraud_count, 0), NULL) AS fraud_weight,
    if(split = 'train', {sql.LEGIT_COUNT} / nullif(fraud_count, 0), NULL) AS positive_weight
FROM {sql.SPLIT_ROWS} GROUP BY split"""

STANDARDIZE_FEATURES = f"""
SELECT id, class, split, {_STANDARDISED}
FROM (
    SELECT id, class, split, {_IMPUTED_INPUTS}
    FROM ({features_sql.BUILD_TRANSACTION_FEATURES}) JOIN (SELECT id, split FROM {sql.SPLIT_ROWS}) USING (id))
QUALIFY count(*) {_OVER_TRAIN} > 0"""

FRAUD_NEAREST_NEIGHBORS = f"""
WITH frauds AS (
    SELECT id, [{", ".join(_INPUTS)}] AS vector FROM ({STANDARDIZE_FEATURES}) WHERE class = 1 AND split = 'train'
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.id, b.id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM frauds a JOIN frauds b ON a.id <> b.id)
QUALIFY neighbor_rank <= 5"""
