"""Deduplicate and validate streaming messages, storing valid ones and quarantining the rest with a failure reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import clock, validity
from swipewatch.sources.storage import BatchLog
from swipewatch.sources.tables import SCHEMAS
from swipewatch.streaming.runtime import (
    CATCH_UP,
    StreamOptions,
    deduplicate_messages,
    start_query,
)

STORED = "stored"


def stored_table(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the table of valid messages, with all components plus the derived hour and day."""
    return BatchLog(
        spark,
        f"{output_dir}/stored",
        f"{SCHEMAS['transaction_feed']}, hour_of_day int, day int",
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the table of invalid messages as received, with the failure reason in ``fault``."""
    return BatchLog(
        spark,
        f"{output_dir}/quarantine",
        f"{SCHEMAS['transaction_feed']}, fault string",
    )


def start(
    feed_df: DataFrame, output_dir: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Start the query that routes messages to the stored and quarantine tables."""
    spark = feed_df.sparkSession

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_df = batch_df.filter(validity.is_valid()).withColumns(
                clock.time_parts()
            )
            invalid_df = batch_df.filter(~validity.is_valid()).withColumn(
                "fault", validity.fault()
            )
            stored_table(spark, output_dir).append(valid_df, batch_id)
            quarantine_table(spark, output_dir).append(invalid_df, batch_id)
        finally:
            batch_df.unpersist()

    return start_query(
        spark,
        deduplicate_messages(feed_df).writeStream.foreachBatch(route_batch),
        output_dir,
        options,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per message with its ``status``. Value columns are null for quarantined messages."""
    value_cols = ["time_seconds", "amount", "class", "hour_of_day", "day"]
    stored_df = (
        stored_table(spark, output_dir)
        .read()
        .select("id", F.lit(STORED).alias("status"), "card_id", *value_cols)
    )
    quarantined_df = (
        quarantine_table(spark, output_dir)
        .read()
        .select("id", F.col("fault").alias("status"), "card_id")
    )
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True)
