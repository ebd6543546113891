"""Per-card attack detection. Pooled cards can cause heavy skew, so no task sorts a card's full history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import clock, money
from swipewatch.functions.outcomes import is_fraud
from swipewatch.operators.trailing import PREVIOUS, TrailingSum, with_trailing_sums

CASH_OUT_MINIMUM = 100

# Segments are first merged within blocks of this many time buckets to bound the window partition size.
_CELLS_PER_STRETCH = 4096


def _is_micro_charge() -> Column:
    return F.col("amount") < money.MICRO_LIMIT


def _merge_segments(segments: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate run segments into one segment per card and ``keys``."""
    return segments.groupBy("card_id", *keys).agg(
        F.min("start").alias("start"),
        F.max("end_seconds").alias("end_seconds"),
        *[F.sum(name).alias(name) for name in ("txn_count", "cents", "fraud_count")],
    )


def _merge_adjacent_segments(
    segments: DataFrame, partition_key: Column, max_gap: int
) -> DataFrame:
    """Merge consecutive segments at most ``max_gap`` seconds apart, per card and ``partition_key``."""
    window = Window.partitionBy("card_id", "scope").orderBy("end_seconds")
    is_new_run = (
        F.col("start.time_seconds") - F.lag("end_seconds").over(window) > max_gap
    )
    with_run_ids = (
        segments.withColumn("scope", partition_key)
        .withColumn("breaks", is_new_run)
        .withColumn("run", F.count_if("breaks").over(window))
    )
    return _merge_segments(with_run_ids, "scope", "run")


def find_micro_charge_runs(
    transactions: DataFrame, max_gap: int = 60, min_charges: int = 3
) -> DataFrame:
    """Sessionize each card's micro charges into runs with at most ``max_gap`` seconds between consecutive charges.

    Runs are built in three steps. Charges in the same ``max_gap``-second bucket always share a run and are aggregated
    before the shuffle. Adjacent buckets are then merged within each time block. Finally, only the boundary segments
    (at most two per block) are merged across the card's blocks, which allows runs of any length.
    """
    charges = transactions.filter(
        _is_micro_charge() & F.col("card_id").isNotNull()
    ).select(
        "card_id",
        F.struct("time_seconds", "id").alias("start"),
        F.col("time_seconds").alias("end_seconds"),
        F.lit(1).alias("txn_count"),
        money.cents().alias("cents"),
        is_fraud().cast("int").alias("fraud_count"),
    )
    start = F.col("start.time_seconds")
    end = F.col("end_seconds")
    has_min_charges = F.col("txn_count") >= min_charges
    block_seconds = max_gap * _CELLS_PER_STRETCH
    at_boundary = (start % block_seconds <= max_gap) | (
        end % block_seconds >= block_seconds - max_gap
    )

    buckets = _merge_segments(charges, F.floor(end / max_gap).alias("cell"))
    segments = _merge_adjacent_segments(
        buckets, F.floor(F.col("cell") / _CELLS_PER_STRETCH), max_gap
    ).filter(at_boundary | has_min_charges)
    runs = _merge_adjacent_segments(
        segments, F.when(~at_boundary, F.col("start.id")), max_gap
    ).filter(has_min_charges)
    return runs.select(
        "card_id",
        F.col("start.id").alias("first_id"),
        start.alias("start_seconds"),
        "end_seconds",
        "txn_count",
        money.dollars(F.col("cents")).alias("amount_sum"),
        "fraud_count",
    )


def find_cash_outs_after_probes(
    transactions: DataFrame, lookback_seconds: int = clock.HOUR
) -> DataFrame:
    """Find payments of at least ``CASH_OUT_MINIMUM`` within ``lookback_seconds`` after a micro charge on the same card.

    Cash-outs sort before probes with the same timestamp, so only strictly earlier probes count.
    """
    is_candidate = F.col("card_id").isNotNull() & (
        _is_micro_charge() | (F.col("amount") >= CASH_OUT_MINIMUM)
    )
    candidates = transactions.filter(is_candidate).select(
        "id",
        "card_id",
        "time_seconds",
        "amount",
        "class",
        _is_micro_charge().alias("is_probe"),
    )
    is_probe = F.col("is_probe")
    last_probe = F.col(PREVIOUS)
    sums = {"probe_count": TrailingSum(F.lit(1), lookback_seconds)}
    probe = F.when(is_probe, F.struct("time_seconds", "id"))
    windowed = with_trailing_sums(
        candidates,
        sums,
        probe,
        key=["card_id"],
        ties=["is_probe", "id"],
        counted=is_probe,
    )
    return windowed.filter(~is_probe & (F.col("probe_count") > 0)).select(
        "id",
        "card_id",
        "amount",
        "class",
        "probe_count",
        last_probe["id"].alias("last_probe_id"),
        (F.col("time_seconds") - last_probe["time_seconds"]).alias(
            "seconds_since_probe"
        ),
    )


def find_usage_spikes(
    transactions: DataFrame, min_txns: int = 10, factor: int = 5
) -> DataFrame:
    """Find days when a card's volume reaches ``min_txns`` and ``factor`` times its prior daily mean since day 0."""
    daily_totals = (
        transactions.filter(F.col("card_id").isNotNull())
        .groupBy("card_id", clock.period(clock.DAY).alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            money.total_amount().alias("amount_sum"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )
    )
    day = F.col("day")
    count = F.col("txn_count")
    prior_count = F.col("earlier_txns")
    return (
        daily_totals.withColumn(
            "earlier_txns",
            F.sum(count).over(Window.partitionBy("card_id").orderBy(day)) - count,
        )
        .filter(
            (day >= 1) & (count >= min_txns) & (count * day >= prior_count * factor)
        )
        .select(
            "card_id",
            "day",
            "txn_count",
            (prior_count / day).alias("usual_daily_count"),
            "amount_sum",
            "fraud_count",
        )
    )
