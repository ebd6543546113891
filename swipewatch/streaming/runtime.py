"""Shared streaming utilities: stream options, query startup and message deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipewatch.session import WIDE_ROW_SETTINGS, preferring

# Deduplication state outgrows the heap, so use RocksDB unless the session configures another provider.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every batch opens and commits a state store per partition. The partition count is fixed by the checkpoint, so
    # set it on the session before first starting a stream that is expected to grow large.
    "spark.sql.shuffle.partitions": "32",
}
# Number of salt buckets, which caps how many tasks the duplicates of one message are spread across.
_DEDUP_SALTS = 32


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options. By default, a stream processes all available data, in any order, and stops.

    ``files_per_batch``  maximum number of files per micro-batch for a file source
    ``every``            processing-time trigger interval, such as ``"10 seconds"``; keeps the stream running
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = StreamOptions()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``."""
    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    with preferring(spark, _STATE_DEFAULTS | WIDE_ROW_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``id`` without a watermark. Messages with the same ``id`` must be identical.

    Streaming deduplication has no map-side aggregation, so a heavily redelivered message would skew a single task.
    An initial salted pass leaves at most one copy per salt bucket.
    """
    salted_df = messages_df.withColumn("_salt", F.spark_partition_id() % _DEDUP_SALTS)
    return (
        salted_df.dropDuplicates(["id", "_salt"]).drop("_salt").dropDuplicates(["id"])
    )
