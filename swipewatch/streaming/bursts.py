"""Raise an alert for each ten-minute window with a fraud burst, and update it as more messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.analytics.patterns import (
    BURST_MIN_FRAUDS,
    BURST_SECONDS,
    burst_aggregates,
)
from swipewatch.functions import clock, validity
from swipewatch.sources.storage import BatchLog
from swipewatch.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_messages,
    start_query,
)

_ALERT_SCHEMA = "bin_10min int, total_txns bigint, fraud_count bigint, fraud_rate_pct double, avg_amount decimal(12,2)"


def _alerts_table(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/alerts", _ALERT_SCHEMA)


def _skipped_table(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/skipped", "reason string, messages bigint")


def start(
    feed_df: DataFrame,
    output_dir: str,
    options: StreamOptions = CATCH_UP,
    max_delay: int = clock.HOUR,
    min_frauds: int = BURST_MIN_FRAUDS,
) -> StreamingQuery:
    """Start the alert query. Messages that are invalid or over ``max_delay`` seconds late are counted as skipped."""
    spark = feed_df.sparkSession
    messages_df = deduplicate_messages(
        feed_df.select("id", "time_seconds", "arrival_seconds", "amount", "class")
    )
    delay = F.col("arrival_seconds") - F.col("time_seconds")
    skip_reason = F.when(~validity.is_valid(), "invalid").when(
        delay > max_delay, "too_late"
    )
    time_bin = F.when(skip_reason.isNull(), clock.period(BURST_SECONDS))
    stats_df = messages_df.groupBy(
        skip_reason.alias("reason"), time_bin.alias("bin_10min")
    ).agg(*burst_aggregates())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            alerts_df = batch_df.filter(
                F.isnull("reason") & (F.col("fraud_count") >= min_frauds)
            ).drop("reason")
            skipped_df = batch_df.filter(F.isnotnull("reason")).select(
                "reason", F.col("total_txns").alias("messages")
            )
            _alerts_table(spark, output_dir).append(alerts_df, batch_id)
            _skipped_table(spark, output_dir).append(skipped_df, batch_id)
        finally:
            batch_df.unpersist()

    return start_query(
        spark,
        stats_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        options,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest state of each alert."""
    return _alerts_table(spark, output_dir).latest("bin_10min")


def skipped_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the cumulative counts of ``invalid`` and ``too_late`` messages."""
    return _skipped_table(spark, output_dir).latest("reason")
