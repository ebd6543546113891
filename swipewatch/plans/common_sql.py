"""Pieces shared by the plain-SQL statements of the jobs.

The statements are written for DuckDB and for clarity, with global windows and self-joins that suit only small data.
They share no code with the jobs, so the tests that compare the two check the definitions as well as the plans.
"""

COMPONENT_NAMES = [f"v{number}" for number in range(1, 29)]
COMPONENTS = ", ".join(COMPONENT_NAMES)

HOUR = "floor(time_seconds % 86400 / 3600)::INT"
DAY = "floor(time_seconds / 86400)::INT"
NIGHT = "(time_seconds % 86400 < 21600)::INT"
BUSINESS_HOURS = f"({HOUR} BETWEEN 9 AND 17)::INT"
CENTS = "(amount * 100)::BIGINT"
SCORE_MILLIONTHS = "round(fraud_prob * 1e6)::BIGINT"
BUCKET_ORDER = (
    "(1 + (amount >= 10)::INT + (amount >= 100)::INT + (amount >= 1000)::INT)"
)
BUCKET_NAMES = "['micro', 'small', 'medium', 'large']"
BUCKET = f"{BUCKET_NAMES}[{BUCKET_ORDER}]"
CLASS_NAME = "['Legit', 'Fraud'][class + 1]"
COST = "(500 * fn + 5 * fp)"

VALID_TIME = "coalesce(isfinite(time_seconds) AND time_seconds >= 0, false)"
VALID_AMOUNT = "coalesce(amount >= 0, false)"
VALID_CLASS = "coalesce(class IN (0, 1), false)"
VALID = f"{VALID_TIME} AND {VALID_AMOUNT} AND {VALID_CLASS}"
REJECTION_REASON = f"""CASE WHEN NOT {VALID_CLASS} THEN 'bad_class' WHEN NOT {VALID_AMOUNT} THEN 'bad_amount'
    WHEN NOT {VALID_TIME} THEN 'bad_time' END"""


def count(condition: str) -> str:
    """The rows that meet a condition."""
    return f"count(*) FILTER ({condition})"


def rounded_quotient(top: str, bottom: str) -> str:
    """A quotient of integers rounded half up; null on a zero denominator."""
    return f"((2 * ({top})::HUGEINT + ({bottom})) // (2 * nullif({bottom}, 0)))::BIGINT"


def ratio(top: str, bottom: str, places: int) -> str:
    """A quotient of integers rounded half up to some decimal places."""
    return f"({rounded_quotient(f'({top})::HUGEINT * {10**places}', bottom)} / {10**places})"


def percent(part: str, whole: str, places: int) -> str:
    """A rounded percentage."""
    return ratio(f"100 * ({part})", whole, places)


def mean_dollars(cents: str, rows: str) -> str:
    """A mean amount to the cent."""
    return f"({rounded_quotient(cents, rows)} * 0.01)::DECIMAL(12, 2)"


def mean_amount(condition: str = "true") -> str:
    """The mean amount of the rows that meet a condition."""
    return mean_dollars(f"sum({CENTS}) FILTER ({condition})", count(condition))


def mean_score(places: int) -> str:
    """The rounded mean score."""
    return ratio(f"sum({SCORE_MILLIONTHS})", "count(*) * 1000000", places)


def volume_and_rate(places: int = 3) -> str:
    """Rows, frauds and the fraud rate."""
    return f"count(*) AS total_txns, {FRAUD_COUNT} AS fraud_count, {percent(FRAUD_COUNT, 'count(*)', places)} AS fraud_rate_pct"


def confusion_counts(flagged: str) -> str:
    """The four cells of a confusion matrix."""
    return f"""{count(f'({flagged}) AND class = 1')} AS tp, {count(f'({flagged}) AND class = 0')} AS fp,
        {count(f'NOT ({flagged}) AND class = 1')} AS fn, {count(f'NOT ({flagged}) AND class = 0')} AS tn"""


def velocity_features(table: str, partition: str = "") -> str:
    """A table's rows with the gap and the trailing-window features."""
    return f"""
    SELECT *,
        time_seconds - lag(time_seconds) OVER ({partition} ORDER BY time_seconds, id) AS seconds_since_last_txn,
        count(*) OVER last_hour - 1 AS txn_count_last_1hr,
        count(*) OVER last_day - 1 AS txn_count_last_24hr,
        (sum(amount) OVER last_hour - amount)::DECIMAL(20, 2) AS amount_sum_last_1hr,
        {mean_dollars(f"sum({CENTS}) OVER last_hour", "count(*) OVER last_hour")} AS avg_amount_last_1hr,
        {ratio(f"{CENTS} * count(*) OVER last_hour", f"sum({CENTS}) OVER last_hour", 4)} AS amount_vs_1hr_avg
    FROM {table}
    WINDOW last_hour AS ({partition} ORDER BY time_seconds RANGE 3600 PRECEDING),
        last_day AS ({partition} ORDER BY time_seconds RANGE 86400 PRECEDING)"""


def hourly_timeline(table: str) -> str:
    """A table's fraud per nearest whole hour, with the rolling count."""
    return f"""
    SELECT *, fraud_count + lag(fraud_count, 1, 0) OVER (ORDER BY hour_number) AS rolling_2hr_fraud_count
    FROM (SELECT round_even(time_seconds / 3600, 0)::INT AS hour_number, {volume_and_rate()} FROM {table} GROUP BY 1)"""


def saved_model_scores(table: str) -> str:
    """``id`` and the unrounded ``probability`` of a table's rows by the saved model."""
    components = " ".join(
        f"WHEN '{name}' THEN coalesce({name}, 0)" for name in COMPONENT_NAMES
    )
    return f"""
    SELECT id, 1 / (1 + exp(-(
        SELECT coalesce(sum(weight * (CASE feature {components}
            WHEN 'amount_log' THEN ln(1 + amount::DOUBLE) WHEN 'is_night' THEN {NIGHT}
            WHEN 'is_business_hours' THEN {BUSINESS_HOURS} WHEN 'intercept' THEN 1 END - center) / spread), 0)
        FROM saved_model))) AS probability
    FROM {table}"""


def pr_auc(table: str, keys: str) -> str:
    """Counts and the step-wise average precision per key."""
    return f"""
    SELECT {keys}, sum(n)::BIGINT AS scored_rows, sum(frauds)::BIGINT AS fraud_count, count(*) AS distinct_scores,
        coalesce(sum(frauds * share) / nullif(sum(frauds), 0), 0) AS pr_auc
    FROM (
        SELECT *, sum(frauds) OVER downwards / sum(n) OVER downwards AS share
        FROM (SELECT {keys}, fraud_prob, count(*) AS n, {FRAUD_COUNT} AS frauds FROM {table} GROUP BY ALL)
        WINDOW downwards AS (PARTITION BY {keys} ORDER BY fraud_prob DESC))
    GROUP BY {keys}"""


def grid_curve(keys: str) -> str:
    """The confusion matrix of the scored rows per key at each of the 200 thresholds."""
    return f"""
    SELECT {keys}, {ratio("199 + 98 * step", "19900", 4)}::DECIMAL(5, 4) AS threshold,
        {confusion_counts(f"{SCORE_MILLIONTHS} * 199 >= (199 + 98 * step) * 10000")}
    FROM (SELECT *, {NIGHT} AS is_night, unnest(range(200)) AS step FROM {SCORED})
    GROUP BY {keys}, step"""


FRAUD_COUNT = count("class = 1")
LEGIT_COUNT = count("class = 0")
FRAUD_DOLLARS = "coalesce(sum(amount) FILTER (class = 1), 0)::DECIMAL(20, 2)"
EXACT_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
F1 = f"coalesce({ratio('2 * tp', '2 * tp + fp + fn', 4)}, 0)"

MESSAGES = "(SELECT DISTINCT * FROM transaction_feed)"
VALID_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE {VALID})"

SCORED = """(
    SELECT model, id, fraud_prob, class, amount, time_seconds
    FROM (SELECT DISTINCT * FROM model_scores WHERE fraud_prob IS NOT NULL) JOIN card_transactions ON txn_id = id)"""

RULE_FLAGS = f"""(
    SELECT id, class, {NIGHT} = 1 AND 20 * (rank() OVER (ORDER BY amount) - 1) >= 19 * greatest(count(*) OVER () - 1, 1)
        AS by_rule
    FROM card_transactions)"""

SPLIT_ROWS = """(
    SELECT *, row_number() OVER (ORDER BY time_seconds, id) AS position,
        if(position <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
    FROM card_transactions)"""
