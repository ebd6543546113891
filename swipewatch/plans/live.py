"""Streaming jobs. Each stops after processing all available input unless its ``options`` keep it running.

When rerun with the same ``output_dir``, a job resumes and processes only new files. To use another source,
such as Kafka, pass its stream to the ``start`` function of the job's module in ``swipewatch.streaming``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources.tables import read_table, stream_table
from swipewatch.sources.workspace import output_folder
from swipewatch.streaming import bursts, decisions, intake, monitor, timeline, velocity
from swipewatch.streaming.runtime import CATCH_UP, StreamOptions

__all__ = [
    "stream_ingest_feed",
    "stream_fraud_bursts",
    "stream_hourly_fraud",
    "stream_card_velocity",
    "stream_score_feed",
    "stream_confusion_monitor",
]

log = logging.getLogger(__name__)

FEED = "transaction_feed"


def _read_feed_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return stream_table(spark, data_dir, FEED, options.files_per_batch)


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Deduplicate and store valid feed messages, quarantine invalid ones, and return each message's status."""
    folder = output_folder(spark, "intake", output_dir)
    intake.start(
        _read_feed_stream(spark, data_dir, options), folder, options
    ).awaitTermination()
    return intake.read(spark, folder)


def stream_fraud_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Alert on each ten-minute window with at least two frauds, ignoring messages more than an hour late."""
    folder = output_folder(spark, "bursts", output_dir)
    bursts.start(
        _read_feed_stream(spark, data_dir, options), folder, options
    ).awaitTermination()
    log.info(
        "skipped messages: %s", dict(bursts.skipped_counts(spark, folder).collect())
    )
    return bursts.read(spark, folder)


def stream_hourly_fraud(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update the hourly fraud timeline and its rolling two-hour count, accepting arbitrarily late messages."""
    folder = output_folder(spark, "timeline", output_dir)
    timeline.start(
        _read_feed_stream(spark, data_dir, options), folder, options
    ).awaitTermination()
    return timeline.read(spark, folder)


def stream_card_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Compute per-card velocity features for each feed message as of its arrival time."""
    folder = output_folder(spark, "card-velocity", output_dir)
    velocity.start(
        _read_feed_stream(spark, data_dir, options), folder, options
    ).awaitTermination()
    return velocity.read(spark, folder)


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Score each feed message with the saved model: block if >= 0.9, review if >= 0.46, otherwise clear."""
    folder = output_folder(spark, "decisions", output_dir)
    model = read_table(spark, data_dir, "saved_model")
    decisions.start(
        _read_feed_stream(spark, data_dir, options), model, folder, options
    ).awaitTermination()
    return decisions.read(spark, folder)


def stream_confusion_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update each model's hourly confusion matrix and cost as scores and labels arrive in any order."""
    folder = output_folder(spark, "monitor", output_dir)
    scores = stream_table(spark, data_dir, "model_scores", options.files_per_batch)
    transactions = stream_table(
        spark, data_dir, "card_transactions", options.files_per_batch
    )
    monitor.start(scores, transactions, folder, options).awaitTermination()
    return monitor.read(spark, folder)
