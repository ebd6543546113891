"""Computes point-in-time card velocity features for each streaming message, using only earlier arrivals.

Card history is read from the job's own output table rather than kept in per-card streaming state. State for a key
lives in a single task, which a hot key such as a pooled card would overload; a table lets that work be distributed.

Each message is appended to that table once. If a micro-batch contains messages with earlier arrival times than ones
already stored, the features of the affected stored messages are recomputed and logged as corrections.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import clock, money, validity
from swipewatch.operators.lookup import Lookup, broadcast_if_small
from swipewatch.operators.ordering import with_row_number
from swipewatch.operators.pruning import find_covering_ranges, in_ranges
from swipewatch.operators.trailing import PREVIOUS, TrailingSum, with_trailing_sums
from swipewatch.sources.storage import BatchLog
from swipewatch.sources.workspace import materialize
from swipewatch.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_messages,
    start_query,
)

MESSAGE_COLUMNS = ("id", "card_id", "time_seconds", "arrival_seconds", "amount")
FEATURES = (
    "txn_count_last_1hr",
    "amount_sum_last_1hr",
    "txn_count_last_24hr",
    "seconds_since_last_txn",
)

_SCHEMA = (
    "id bigint, card_id bigint, time_seconds double, arrival_seconds double, amount decimal(12,2), "
    "txn_count_last_1hr bigint, amount_sum_last_1hr decimal(20,2), txn_count_last_24hr bigint, "
    "seconds_since_last_txn double, day bigint"
)
# Sentinel tree level at which every new message queries the stored history.
_STORED_LEVEL = -1


def _features_table(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/card_velocity", _SCHEMA, partition_by=["day"])


def _corrections_table(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/corrections", _SCHEMA)


def _join_card_time_ranges(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Inner-join the history to each card's event-time range and first arrival time in ``messages``."""
    time_ranges = messages.groupBy("card_id").agg(
        F.min("time_seconds").alias("earliest"),
        F.max("time_seconds").alias("latest"),
        F.min("arrival_seconds").alias("first_arrival"),
    )
    return Lookup.measured(materialize(time_ranges), ["card_id"]).attach(
        history, spread_by="id", how="inner"
    )


def _get_lookback_history(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return history in the lookback range; ``is_settled`` marks rows that arrived before their card's new messages."""
    return (
        _join_card_time_ranges(history, messages)
        .filter(
            F.col("time_seconds").between(
                F.col("earliest") - clock.DAY, F.col("latest")
            )
        )
        .select(
            *MESSAGE_COLUMNS,
            (F.col("arrival_seconds") < F.col("first_arrival")).alias("is_settled"),
        )
    )


def _find_out_of_order_candidates(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return stored messages whose lookback window may contain a new message with an earlier arrival time."""
    event_time = F.col("time_seconds")
    window_overlaps = (event_time >= F.col("earliest")) & (
        event_time - clock.DAY <= F.col("latest")
    )
    arrived_later = F.col("arrival_seconds") >= F.col("first_arrival")
    return (
        _join_card_time_ranges(history, messages)
        .filter(window_overlaps & arrived_later)
        .select(*MESSAGE_COLUMNS)
    )


def _explode_arrival_tree_levels(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per ``level`` of a binary tree over its card's arrival order.

    A ``node`` is a range of consecutive arrivals whose later half (``asks`` is true) queries its earlier half. For
    any two messages of a card, the later one queries the earlier one in exactly one node.
    """
    numbered = with_row_number(
        messages, ["arrival_seconds", "id"], group=["card_id"], size_name="card_rows"
    )
    index = F.col("position") - 1
    level = F.col("level")
    is_stored_level = level == _STORED_LEVEL
    levels = F.sequence(
        F.lit(_STORED_LEVEL), F.length(F.bin(F.col("card_rows") - 1)) - 1
    )
    return (
        materialize(numbered)
        .withColumn("level", F.explode(levels))
        .withColumn(
            "node",
            F.when(is_stored_level, 0).otherwise(
                F.call_function("shiftright", index, level + 1)
            ),
        )
        .withColumn(
            "asks", F.when(is_stored_level, True).otherwise(F.getbit(index, level) == 1)
        )
    )


def compute_arrival_velocity(
    messages: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return ``MESSAGE_COLUMNS`` and ``FEATURES`` for deduplicated new messages, given the stored history.

    A message's features include another message of the same card if it arrived earlier *and* its event time is in
    the window, so two orderings apply. Recursively bisecting the arrival order leaves only the event-time condition,
    which is a trailing window. A card with n new messages produces n log n evenly distributed rows.
    """
    arrivals = messages.withColumn("is_new", F.lit(True))
    if history is None:
        tree_rows = _explode_arrival_tree_levels(arrivals)
    else:
        lookback = materialize(_get_lookback_history(history, messages)).withColumn(
            "is_new", F.lit(False)
        )
        settled = lookback.filter("is_settled").withColumns(
            {"level": F.lit(_STORED_LEVEL), "node": F.lit(0), "asks": F.lit(False)}
        )
        interleaved = lookback.filter(~F.col("is_settled")).select(arrivals.columns)
        tree_rows = _explode_arrival_tree_levels(
            arrivals.union(interleaved)
        ).unionByName(settled, allowMissingColumns=True)

    is_query = F.col("asks")
    event_time = F.col("time_seconds")
    partial_sums = with_trailing_sums(
        tree_rows.filter(F.col("is_new") | ~is_query).select(
            *MESSAGE_COLUMNS, "level", "node", "asks"
        ),
        {
            "rows_1hr": TrailingSum(F.lit(1), clock.HOUR),
            "cents_1hr": TrailingSum(money.cents(), clock.HOUR),
            "rows_24hr": TrailingSum(F.lit(1), clock.DAY),
        },
        F.when(~is_query, event_time),
        key=["card_id", "level", "node"],
        ties=["asks", "id"],
        counted=~is_query,
    )
    previous_time = F.max(PREVIOUS)
    return (
        partial_sums.filter(is_query)
        .groupBy(*MESSAGE_COLUMNS)
        .agg(
            F.sum("rows_1hr").alias("txn_count_last_1hr"),
            money.dollars(F.sum("cents_1hr")).alias("amount_sum_last_1hr"),
            F.sum("rows_24hr").alias("txn_count_last_24hr"),
            F.when(
                previous_time >= event_time - clock.DAY, event_time - previous_time
            ).alias("seconds_since_last_txn"),
        )
    )


def start(
    feed: DataFrame, folder: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Start the velocity feature query. Messages may be delivered in any order, within and across micro-batches."""
    is_valid = F.isnotnull("card_id") & validity.valid_time() & validity.valid_amount()
    messages = deduplicate_messages(feed.filter(is_valid).select(*MESSAGE_COLUMNS))
    day = F.floor(F.col("time_seconds") / clock.DAY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _features_table(batch_df.sparkSession, folder)
        new_messages = materialize(batch_df)
        if batch_id == 0:
            inserts = compute_arrival_velocity(new_messages)
            corrections = inserts.limit(0)
        else:
            history = table.read(before=batch_id).filter(
                in_ranges(
                    "day", find_covering_ranges(new_messages, day), before=1, after=1
                )
            )
            to_recompute = materialize(
                _find_out_of_order_candidates(history, new_messages)
            )
            unaffected = history.join(
                broadcast_if_small(to_recompute.select("id")), "id", "left_anti"
            )
            features = materialize(
                compute_arrival_velocity(
                    new_messages.unionByName(to_recompute), unaffected
                )
            )
            inserts, corrections = (
                features.join(to_recompute, "id", how)
                for how in ("left_anti", "left_semi")
            )
        table.append(inserts.withColumn("day", day), batch_id)
        _corrections_table(batch_df.sparkSession, folder).append(
            corrections.withColumn("day", day), batch_id
        )

    return start_query(
        feed.sparkSession,
        messages.writeStream.foreachBatch(process_batch),
        folder,
        options,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``id``, ``card_id`` and ``FEATURES`` for every processed message, with corrections applied."""
    corrections = _corrections_table(spark, folder).latest("id")
    unchanged = (
        _features_table(spark, folder)
        .read()
        .drop("batch_id")
        .join(corrections, "id", "left_anti")
    )
    return unchanged.unionByName(corrections).select("id", "card_id", *FEATURES)
