"""Fraud patterns by time and amount, and evaluation of simple rule-based detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.analytics.features import unranked_features
from swipewatch.functions import clock, money, outcomes
from swipewatch.functions.outcomes import is_fraud, is_legit, volume_and_rate
from swipewatch.functions.rounding import percent, round_with_tolerance
from swipewatch.operators import distribution, ordering
from swipewatch.operators.lookup import Lookup
from swipewatch.policy import DEFAULT_COSTS, HIGH_AMOUNT_RANK, Costs

BURST_SECONDS = 10 * clock.MINUTE
BURST_MIN_FRAUDS = 2
UNKNOWN_HOUR = -1

# Segment labels, padded to line up in a report.
NIGHT_LABEL = "Night (00:00-05:59)"
DAY_LABEL = "Day   (06:00-23:59)"


def summary(transactions: DataFrame) -> DataFrame:
    """Return one row of baseline metrics. Metrics that depend on a missing class are null."""
    total = F.count("*")
    fraud_count = F.count_if(is_fraud())
    legit_count = F.count_if(is_legit())
    return transactions.agg(
        total.alias("total_transactions"),
        F.when(total > 0, fraud_count).alias("total_fraud"),
        F.when(legit_count > 0, legit_count).alias("total_legit"),
        percent(fraud_count, total, 4).alias("fraud_rate_pct"),
        money.mean_amount(is_fraud()).alias("avg_fraud_amount"),
        money.mean_amount(is_legit()).alias("avg_legit_amount"),
        F.when(fraud_count > 0, money.total_amount(is_fraud())).alias(
            "total_fraud_dollars"
        ),
    )


def rate_by_hour(transactions: DataFrame) -> DataFrame:
    """Return volume and fraud rate per hour of day, with a centred rolling average over the hours present."""
    hourly_stats = transactions.groupBy(clock.hour_of_day().alias("hour_of_day")).agg(
        *volume_and_rate(), money.mean_amount().alias("avg_amount")
    )
    fraud_rate = F.col("fraud_count") * 100 / F.col("total_txns")
    rolling_avg = F.avg(fraud_rate).over(
        Window.orderBy("hour_of_day").rowsBetween(-1, 1)
    )
    return hourly_stats.withColumn(
        "fraud_rate_3hr_rolling_avg", round_with_tolerance(rolling_avg, 3)
    ).orderBy("hour_of_day")


def rate_by_bucket(transactions: DataFrame) -> DataFrame:
    """Return volume, fraud rate, amount statistics and fraud dollars per amount bucket."""
    buckets = transactions.groupBy(money.bucket_order().alias("bucket_order")).agg(
        *volume_and_rate(),
        money.mean_amount().alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        money.total_amount(is_fraud()).alias("total_fraud_dollars"),
    )
    return buckets.select(
        money.bucket_name(F.col("bucket_order")).alias("amount_bucket"), "*"
    ).orderBy("bucket_order")


def night_versus_day(transactions: DataFrame) -> DataFrame:
    """Compare volume, fraud rate and fraud dollars between night and day."""
    segments = transactions.groupBy(clock.is_night().alias("is_night")).agg(
        *volume_and_rate(),
        money.total_amount(is_fraud()).alias("fraud_dollars"),
        money.mean_amount(is_fraud()).alias("avg_fraud_amount"),
    )
    label = F.when(F.col("is_night") == 1, NIGHT_LABEL).otherwise(DAY_LABEL)
    return segments.select(
        "is_night", label.alias("time_segment"), *segments.columns[1:]
    ).orderBy(F.desc("is_night"))


def rate_by_local_hour(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return volume and fraud rate by the cardholder's local hour, using ``UNKNOWN_HOUR`` for missing UTC offsets."""
    projected = transactions.select("id", "card_id", "time_seconds", "amount", "class")
    joined = Lookup.measured(cards, ["card_id"]).attach(projected, spread_by="id")
    hourly_stats = joined.groupBy(
        clock.local_hour(F.col("utc_offset_minutes")).alias("hour")
    ).agg(*volume_and_rate(), money.total_amount(is_fraud()).alias("fraud_dollars"))
    return hourly_stats.select(
        F.coalesce("hour", F.lit(UNKNOWN_HOUR)).alias("local_hour"),
        clock.is_night(F.col("hour")).alias("is_night"),
        *hourly_stats.columns[1:],
    ).orderBy("local_hour")


def rate_by_decile(transactions: DataFrame) -> DataFrame:
    """Return fraud metrics per decile of (amount, id). Only rows near the nine decile boundaries are sorted."""
    sort_keys = ["amount", "id"]
    row_count = transactions.count()
    boundaries = ordering.get_keys_at_positions(
        transactions,
        sort_keys,
        ordering.ntile_end_positions(row_count, 10)[:-1],
        row_count,
    )
    decile = sum(
        (
            ordering.is_after_key(sort_keys, boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(1),
    )
    return (
        transactions.groupBy(decile.alias("amount_decile"))
        .agg(
            *volume_and_rate(),
            F.min("amount").alias("decile_min"),
            F.max("amount").alias("decile_max"),
            money.mean_amount().alias("avg_amount"),
        )
        .orderBy("amount_decile")
    )


def hourly_counts(transactions: DataFrame) -> DataFrame:
    """Return volume and fraud rate by time rounded to the nearest hour. Also supports streaming DataFrames."""
    return transactions.groupBy(clock.nearest_hour().alias("hour_number")).agg(
        *volume_and_rate()
    )


def with_rolling_fraud_count(hourly_stats: DataFrame) -> DataFrame:
    """Add a rolling fraud count over each hour and the previous hour present in the data.

    The window is unpartitioned, but processes only 8,760 rows per year of data.
    """
    rolling_window = Window.orderBy("hour_number").rowsBetween(-1, 0)
    return hourly_stats.withColumn(
        "rolling_2hr_fraud_count", F.sum("fraud_count").over(rolling_window)
    ).orderBy("hour_number")


def burst_aggregates() -> list[Column]:
    """Return the aggregate expressions for a ten-minute period: volume, fraud rate and mean amount."""
    return [*volume_and_rate(2), money.mean_amount().alias("avg_amount")]


def top_bursts(
    transactions: DataFrame, top_n: int = 20, min_frauds: int = BURST_MIN_FRAUDS
) -> DataFrame:
    """Return the ``top_n`` ten-minute periods by fraud rate, among those with at least ``min_frauds`` fraud rows."""
    periods = transactions.groupBy(clock.period(BURST_SECONDS).alias("bin_10min")).agg(
        *burst_aggregates()
    )
    return (
        periods.filter(F.col("fraud_count") >= min_frauds)
        .orderBy(F.desc("fraud_rate_pct"), "bin_10min")
        .limit(top_n)
    )


def night_high_amount_flag(
    transactions: DataFrame, min_rank: Fraction = HIGH_AMOUNT_RANK
) -> Column:
    """Flag night-time rows whose amount has a percent rank of at least ``min_rank`` in ``transactions``.

    The rank is resolved to the lowest qualifying amount, so the predicate works as a plain filter on any table.
    """
    amount_distribution = distribution.build_amount_distribution(transactions)
    (cutoff,) = (
        amount_distribution.filter(distribution.percent_rank_at_least(min_rank))
        .agg(money.dollars(F.min("cents"), 12))
        .first()
    )
    return (
        F.lit(False)
        if cutoff is None
        else (clock.is_night() == 1) & (F.col("amount") >= F.lit(cutoff))
    )


def night_high_amount_rule(
    transactions: DataFrame, min_rank: Fraction = HIGH_AMOUNT_RANK
) -> DataFrame:
    """Compute precision and recall of ``night_high_amount_flag``; both are null if no rows are flagged."""
    confusion_matrix = transactions.agg(
        *outcomes.confusion_counts(night_high_amount_flag(transactions, min_rank))
    )
    any_flagged = outcomes.queue_size() > 0
    return confusion_matrix.select(
        outcomes.queue_size().alias("flagged_transactions"),
        F.when(any_flagged, F.col("tp")).alias("fraud_caught"),
        outcomes.precision_pct(2).alias("precision_pct"),
        F.when(any_flagged, outcomes.recall_pct(2)).alias("recall_pct"),
    )


def anomaly_rules(transactions: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compute precision, recall and cost of six simple feature-based rules in a single aggregation."""
    zscore = F.col("amount_zscore")

    def exceeds_hourly_mean(factor: int) -> Column:
        return money.cents() > F.call_function(
            "div", F.col("cents_1hr") * factor, F.col("rows_1hr")
        )

    rules = {
        "zscore_beyond_3": F.abs(zscore) > 3,
        "zscore_tails": (zscore > 2) | (zscore < -1),
        "ratio_above_5": exceeds_hourly_mean(5),
        "ratio_above_10": exceeds_hourly_mean(10),
        "micro": F.col("amount") < money.MICRO_LIMIT,
        "night": clock.is_night() == 1,
    }
    flags = unranked_features(
        transactions.select("id", "time_seconds", "amount", "class")
    ).select(
        "class",
        *[F.coalesce(rule, F.lit(False)).alias(name) for name, rule in rules.items()],
    )
    confusion_matrices = [
        F.struct(F.lit(name).alias("rule"), *outcomes.confusion_counts(F.col(name)))
        for name in rules
    ]
    return (
        flags.agg(F.array(*confusion_matrices).alias("matrices"))
        .select(F.inline("matrices"))
        .select(
            "rule",
            outcomes.queue_size().alias("flagged"),
            F.col("tp").alias("fraud_caught"),
            outcomes.precision_pct(2).alias("precision_pct"),
            outcomes.recall_pct(2).alias("recall_pct"),
            outcomes.total_cost(*costs).alias("total_cost"),
        )
    )
