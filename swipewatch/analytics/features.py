"""Amount, time and velocity features for transactions.

Inputs need ``id``, ``time_seconds`` and a decimal ``amount``; other columns pass through.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import clock, money
from swipewatch.functions.rounding import WIDE_INTEGER, nearest_integer, product_ratio
from swipewatch.operators import distribution
from swipewatch.operators.balance import spread
from swipewatch.operators.lookup import Lookup
from swipewatch.operators.ordering import with_row_number
from swipewatch.operators.pruning import find_covering_ranges, in_ranges
from swipewatch.operators.slicing import bucketize
from swipewatch.operators.trailing import (
    PREVIOUS,
    TrailingSum,
    with_trailing_row_sum,
    with_trailing_sums,
)
from swipewatch.policy import HIGH_AMOUNT_RANK
from swipewatch.session import run_concurrently
from swipewatch.sources.workspace import materialize

AMOUNT_FEATURES = ("amount_log", "amount_zscore", "amount_percentile", "amount_bucket")
CLOCK_FEATURES = ("is_night", "is_business_hours")
WINDOW_FEATURES = (
    "txn_count_last_1hr",
    "txn_count_last_24hr",
    "amount_sum_last_1hr",
    "avg_amount_last_1hr",
    "amount_vs_1hr_avg",
)
VELOCITY_FEATURES = ("seconds_since_last_txn", *WINDOW_FEATURES)
FEATURES = (*AMOUNT_FEATURES, *CLOCK_FEATURES, *VELOCITY_FEATURES)

# The only input columns needed to compute the features.
PAYMENT_COLUMNS = ("id", "time_seconds", "amount")

# Feature table variants: time-based windows across all cards, row-based windows, and per-card windows.
DOCUMENTED, ROW_WINDOWS, PER_CARD = FEATURE_FORMS = (
    "documented",
    "row_windows",
    "per_card",
)

# The features whose class means are reported after a build.
COMPARED_FEATURES = (
    "amount_log",
    "amount_zscore",
    "is_night",
    "txn_count_last_1hr",
    "amount_vs_1hr_avg",
    "seconds_since_last_txn",
)


def amount_zscore(amount_counts: DataFrame) -> Column:
    """Return the z-score relative to ``amount_counts``; null if the sample standard deviation is zero or undefined.

    The mean and variance come from exact integer sums, so they do not depend on partitioning.
    """
    cents = F.col("cents").cast(WIDE_INTEGER)
    frequency = F.col("rows")
    count, total, sum_squares = amount_counts.agg(
        F.sum(frequency), F.sum(frequency * cents), F.sum(frequency * cents * cents)
    ).first()
    variance_numerator = count * int(sum_squares) - int(total) ** 2 if count else 0
    if variance_numerator == 0:
        return F.lit(None).cast("double")
    return (money.cents() - int(total) / count) / math.sqrt(
        variance_numerator / (count * (count - 1))
    )


def _amount_lookup(
    amount_counts: DataFrame, *rank_columns: Column, group: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of rank statistics for each distinct amount, keyed by ``group`` and ``cents``."""
    keys = [*group, "cents"]
    ranked_amounts = distribution.rank_amounts(amount_counts, group)
    return Lookup(
        ranked_amounts.select(*keys, *rank_columns), keys, amount_counts.count()
    )


def _join_by_amount(df: DataFrame, lookup: Lookup, source: DataFrame) -> DataFrame:
    """Join a per-amount lookup to ``df``. Sampling uses ``source``, which has the same amounts but is cheaper to read."""
    keyed, sample = (frame.withColumn("cents", money.cents()) for frame in (df, source))
    return lookup.attach(keyed, spread_by="id", sample_from=sample).drop("cents")


def _window_sums(row_count: Column, cents: Column) -> dict[str, TrailingSum]:
    return {
        "rows_1hr": TrailingSum(row_count, clock.HOUR),
        "cents_1hr": TrailingSum(cents, clock.HOUR),
        "rows_24hr": TrailingSum(row_count, clock.DAY),
    }


def _window_features() -> dict[str, Column]:
    """Derive ``WINDOW_FEATURES`` from window sums. Counts and the sum exclude the current row; the mean includes it."""
    row_count = F.col("rows_1hr")
    cents = F.col("cents_1hr")
    return {
        "txn_count_last_1hr": row_count - 1,
        "txn_count_last_24hr": F.col("rows_24hr") - 1,
        "amount_sum_last_1hr": money.dollars(cents - money.cents()),
        "avg_amount_last_1hr": money.mean_dollars(cents, row_count),
        "amount_vs_1hr_avg": product_ratio(money.cents(), row_count, cents, 4),
    }


def _aggregate_by_timestamp(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per timestamp. High-volume data has far fewer distinct timestamps than rows."""
    return transactions.groupBy("time_seconds").agg(
        F.count("*").alias("rows"),
        F.sum(money.cents()).alias("cents"),
        F.min("id").alias("first_id"),
    )


def _window_lookup(timestamp_totals: DataFrame) -> Lookup:
    """Build a lookup of each timestamp's window sums, minimum id and ``PREVIOUS`` timestamp."""
    timestamp_totals = materialize(timestamp_totals)
    count = timestamp_totals.count()
    sums = _window_sums(F.col("rows"), F.col("cents"))
    windowed = with_trailing_sums(
        timestamp_totals, sums, F.col("time_seconds"), row_count=count
    )
    return Lookup(windowed.drop("rows", "cents"), ["time_seconds"], count)


def with_window_sums(
    transactions: DataFrame, window_lookup: Lookup | None = None
) -> DataFrame:
    """Add ``seconds_since_last_txn`` and the raw window sums ``rows_1hr``, ``cents_1hr`` and ``rows_24hr``.

    Windows span all cards and cover every row in their time range, including ties. They are computed once
    per timestamp and joined back, so the wide rows are never sorted by time.
    """
    window_lookup = window_lookup or _window_lookup(
        _aggregate_by_timestamp(transactions)
    )
    gap = F.when(
        F.col("id") == F.col("first_id"), F.col("time_seconds") - F.col(PREVIOUS)
    ).otherwise(0.0)
    joined = window_lookup.attach(transactions, spread_by="id")
    return joined.withColumn("seconds_since_last_txn", gap).drop("first_id", PREVIOUS)


def _row_features(zscore: Column) -> dict[str, Column]:
    """Return expressions for hour, day and the features derived from a row and its window sums."""
    return {
        **clock.time_parts(),
        "amount_log": money.amount_log(),
        "amount_zscore": zscore,
        "amount_bucket": money.amount_bucket(),
        "is_night": clock.is_night(),
        "is_business_hours": clock.is_business_hours(),
        **_window_features(),
    }


def unranked_features(transactions: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day``, the window sums and all ``FEATURES`` except the percentile."""
    windowed, zscore = run_concurrently(
        transactions.sparkSession,
        lambda: with_window_sums(transactions),
        lambda: amount_zscore(distribution.count_by_amount(transactions)),
    )
    return windowed.withColumns(_row_features(zscore))


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Append all twelve ``FEATURES`` and insert ``hour_of_day`` and ``day`` after ``time_seconds``.

    The percentile is the fraction of the other rows with a smaller amount. Only distinct amounts and timestamps are
    sorted. If both lookups can be broadcast, the joins need no shuffle. Otherwise, the lookups are joined to just
    the ``PAYMENT_COLUMNS``, and the full rows are shuffled once to join the result back on id.
    """

    def compute_amount_stats() -> tuple[Lookup, Column]:
        counts = materialize(distribution.count_by_amount(transactions))
        return _amount_lookup(
            counts, distribution.percent_rank().alias("amount_percentile")
        ), amount_zscore(counts)

    (percentile_lookup, zscore), window_lookup, balanced_transactions = (
        run_concurrently(
            transactions.sparkSession,
            compute_amount_stats,
            lambda: _window_lookup(_aggregate_by_timestamp(transactions)),
            lambda: spread(transactions, "id"),
        )
    )

    def join_lookups(df: DataFrame) -> DataFrame:
        return _join_by_amount(
            with_window_sums(df, window_lookup), percentile_lookup, transactions
        )

    if percentile_lookup.fits_broadcast() and window_lookup.fits_broadcast():
        joined = join_lookups(balanced_transactions)
    else:
        joined = transactions.join(
            join_lookups(transactions.select(*PAYMENT_COLUMNS)).drop(
                *PAYMENT_COLUMNS[1:]
            ),
            "id",
        )
    columns = [
        column
        for column in transactions.columns
        if column not in ("hour_of_day", "day")
    ]
    insert_index = columns.index("time_seconds") + 1
    columns[insert_index:insert_index] = ["hour_of_day", "day"]
    return joined.withColumns(_row_features(zscore)).select(*columns, *FEATURES)


def build_feature_variant(transactions: DataFrame, form: str) -> DataFrame:
    """Return ``transaction_features``, overriding the features redefined by ``form``, one of ``FEATURE_FORMS``."""
    if form not in FEATURE_FORMS:
        raise ValueError(
            f"unknown feature form {form!r}; choose from {', '.join(FEATURE_FORMS)}"
        )
    base_features = transaction_features(transactions)
    if form == DOCUMENTED:
        return base_features
    if form == ROW_WINDOWS:
        overrides = row_window_features(transactions).select(
            "id", "amount_percentile", *WINDOW_FEATURES
        )
    else:
        overrides = card_velocity_features(transactions).drop("card_id")
    return (
        base_features.drop(*overrides.columns[1:])
        .join(overrides, "id")
        .select(base_features.columns)
    )


def appended_velocity_features(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute ``VELOCITY_FEATURES`` incrementally for ``new_rows``, matching a full rebuild over both inputs."""
    features = _with_appended_window_sums(history, new_rows).withColumns(
        _window_features()
    )
    return features.select(*new_rows.columns, *VELOCITY_FEATURES)


def arrival_features(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute all ``FEATURES`` for ``new_rows``. Amount statistics come from ``history`` only, as in training."""
    history_counts = materialize(distribution.count_by_amount(history))
    new_amounts = distribution.count_by_amount(new_rows).withColumn("rows", F.lit(0))
    counts = materialize(
        history_counts.union(new_amounts)
        .groupBy("cents")
        .agg(F.sum("rows").alias("rows"))
    )
    percentile_lookup = _amount_lookup(
        counts,
        F.least(distribution.percent_rank(), F.lit(1.0)).alias("amount_percentile"),
    )
    joined = _join_by_amount(
        _with_appended_window_sums(history, new_rows), percentile_lookup, new_rows
    )
    return joined.withColumns(_row_features(amount_zscore(history_counts))).select(
        *new_rows.columns, *FEATURES
    )


def _with_appended_window_sums(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Add window sums to ``new_rows``. History outside the lookback is reduced to each day's latest timestamp."""
    time = F.col("time_seconds")
    in_lookback = in_ranges(
        "time_seconds", find_covering_ranges(new_rows, time), before=clock.DAY
    )
    window_rows = (
        history.filter(in_lookback)
        .select(*PAYMENT_COLUMNS)
        .union(new_rows.select(*PAYMENT_COLUMNS))
    )
    daily_latest = (
        history.filter(~in_lookback)
        .groupBy(F.floor(time / clock.DAY))
        .agg(F.max(time).alias("time_seconds"))
    )
    placeholders = daily_latest.select(
        "time_seconds", F.lit(0).alias("rows"), F.lit(0).alias("cents")
    )
    return with_window_sums(
        new_rows,
        _window_lookup(
            _aggregate_by_timestamp(window_rows).unionByName(
                placeholders, allowMissingColumns=True
            )
        ),
    )


def card_velocity_features(transactions: DataFrame) -> DataFrame:
    """Return ``id``, ``card_id`` and per-card ``VELOCITY_FEATURES``, which are null when ``card_id`` is null.

    Each transaction is exploded into a data row that contributes to the window sums and a query row that reads them.
    Query rows sort after all data rows with the same timestamp.
    """
    has_card = F.col("card_id").isNotNull()
    is_query = F.col("asks")
    time = F.col("time_seconds")
    exploded = transactions.filter(has_card).select(
        "id",
        "card_id",
        "time_seconds",
        "amount",
        F.explode(F.lit([False, True])).alias("asks"),
    )
    windowed = with_trailing_sums(
        exploded,
        _window_sums(F.lit(1), money.cents()),
        F.when(is_query, time),
        key=["card_id"],
        ties=["asks", "id"],
        counted=~is_query,
        row_count=transactions.count(),
    )
    features = windowed.filter(is_query).withColumns(
        {"seconds_since_last_txn": time - F.col(PREVIOUS), **_window_features()}
    )
    null_card_rows = transactions.filter(~has_card).select("id", "card_id")
    return features.select("id", "card_id", *VELOCITY_FEATURES).unionByName(
        null_card_rows, allowMissingColumns=True
    )


def row_window_features(
    transactions: DataFrame, short_rows: int = 3600, long_rows: int = 86400
) -> DataFrame:
    """Compute the feature variant for models trained on row-based windows.

    The "1hr" and "24hr" windows are the last ``short_rows`` and ``long_rows`` rows, tied amounts get their average
    rank, amount buckets are right-closed, and the ratio divides by the mean rounded to cents.
    """
    percentile = distribution.average_rank_fraction().alias("amount_percentile")
    numbered, percentile_lookup = run_concurrently(
        transactions.sparkSession,
        lambda: with_row_number(
            transactions.select("id", "time_seconds", "amount"), ["time_seconds", "id"]
        ),
        lambda: _amount_lookup(
            materialize(distribution.count_by_amount(transactions)), percentile
        ),
    )
    position = F.col("position")
    windowed = with_trailing_row_sum(
        numbered, money.cents(), short_rows, "cents_1hr"
    ).withColumns(
        {
            "rows_1hr": F.least(position, F.lit(short_rows)),
            "rows_24hr": F.least(position, F.lit(long_rows)),
        }
    )
    mean_cents = nearest_integer(F.col("cents_1hr"), F.col("rows_1hr"))
    overrides = {
        "amount_vs_1hr_avg": nearest_integer(money.cents() * 10**4, mean_cents) / 10**4,
        "amount_bucket": money.amount_bucket(right_closed=True),
    }
    features = _join_by_amount(windowed, percentile_lookup, transactions).withColumns(
        _window_features() | overrides
    )
    return features.select(
        "id", "amount", "amount_percentile", "amount_bucket", *WINDOW_FEATURES
    )


def hourly_amount_percentiles(
    transactions: DataFrame, min_rank: Fraction = HIGH_AMOUNT_RANK
) -> DataFrame:
    """Compute each amount's percentile within its hour of day, across all days."""
    hourly = transactions.select(
        "id", clock.hour_of_day().alias("hour_of_day"), "amount"
    )
    rank_lookup = _amount_lookup(
        materialize(distribution.count_by_amount(hourly, ["hour_of_day"])),
        distribution.percent_rank().alias("hour_percentile"),
        distribution.percent_rank_at_least(min_rank).alias("is_top_5_pct"),
        group=["hour_of_day"],
    )
    return _join_by_amount(hourly, rank_lookup, hourly).select(
        *hourly.columns, "hour_percentile", "is_top_5_pct"
    )


def approximate_amount_percentiles(
    transactions: DataFrame, num_buckets: int = 500
) -> DataFrame:
    """Return ``id``, ``amount`` and an approximate percentile, without a shuffle.

    The first pass estimates the quantiles; the second counts how many of them lie below each amount.
    The error is at most ``1.1 / num_buckets + 1 / n`` for ``n`` rows.
    """
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    quantiles = transactions.select(money.cents().alias("cents")).approxQuantile(
        "cents", probabilities, 0.1 / num_buckets
    )
    # Amounts are whole cents, so a sub-cent offset makes duplicate quantiles distinct without changing any row's bucket.
    boundaries = [
        quantile + probability
        for quantile, probability in zip(quantiles, probabilities)
    ]
    bucketed = bucketize(
        transactions.select("id", "amount"), {"step": (money.cents(), boundaries)}
    )
    return bucketed.select(
        "id", "amount", (F.col("step") / num_buckets).alias("amount_percentile")
    )


def class_means(features: DataFrame) -> DataFrame:
    """Return the row count and the means of ``COMPARED_FEATURES`` per class."""
    means = [F.avg(name).alias(name) for name in COMPARED_FEATURES]
    return features.groupBy("class").agg(F.count("*").alias("txn_count"), *means)


def preview(features: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the earliest rows of a feature table, without the anonymised components."""
    columns = [
        "id",
        "time_seconds",
        "hour_of_day",
        "amount",
        "amount_log",
        "amount_zscore",
        "amount_bucket",
        "is_night",
    ]
    return (
        features.select(*columns, *VELOCITY_FEATURES, "class")
        .orderBy("time_seconds", "id")
        .limit(num_rows)
    )
