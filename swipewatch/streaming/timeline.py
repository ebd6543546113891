"""Maintain the hourly fraud timeline. Late messages update the hour of their event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipewatch.analytics.patterns import hourly_counts, with_rolling_fraud_count
from swipewatch.functions import validity
from swipewatch.sources.storage import SnapshotTable
from swipewatch.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_messages,
    start_query,
)

_SCHEMA = "hour_number int, total_txns bigint, fraud_count bigint, fraud_rate_pct double, rolling_2hr_fraud_count bigint"


def _timeline_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/timeline", _SCHEMA)


def start(
    feed_df: DataFrame, output_dir: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Start the timeline query. There is only one row per hour, so each micro-batch writes a full snapshot."""
    spark = feed_df.sparkSession
    valid_df = feed_df.filter(validity.is_valid()).select(
        "id", "time_seconds", "arrival_seconds", "class"
    )
    counts_df = hourly_counts(deduplicate_messages(valid_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _timeline_table(spark, output_dir).write(
            with_rolling_fraud_count(batch_df), batch_id
        )

    return start_query(
        spark,
        counts_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_dir,
        options,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the timeline as of the latest micro-batch."""
    return _timeline_table(spark, output_dir).read()
