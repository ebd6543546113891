"""Jobs that compute, publish and incrementally update transaction features."""

import bisect
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import features, warehouse
from swipewatch.analytics.features import PAYMENT_COLUMNS
from swipewatch.functions import clock
from swipewatch.session import run_concurrently
from swipewatch.sources import files, storage
from swipewatch.sources.tables import (
    FEATURE_FOLDER,
    read_table,
    read_transactions,
    transactions_path,
)
from swipewatch.sources.workspace import materialize, output_folder

__all__ = [
    "build_transaction_features",
    "append_feed_features",
    "build_features_row_windows",
    "card_velocity_features",
    "feature_means_by_class",
    "feature_preview",
    "amount_percentile_by_hour",
    "approx_amount_percentile",
]

log = logging.getLogger(__name__)

FEATURE_TABLE = "transaction_features"
FEED_FEATURE_TABLE = "feed_features"

FEED_FEATURE_SCHEMA = (
    "id bigint, time_seconds double, amount decimal(12,2), seconds_since_last_txn double, txn_count_last_1hr bigint, "
    "txn_count_last_24hr bigint, amount_sum_last_1hr decimal(20,2), avg_amount_last_1hr decimal(12,2), "
    "amount_vs_1hr_avg double, day bigint"
)


def store_features(
    transactions: DataFrame, folder: str, table: str = FEATURE_TABLE
) -> DataFrame:
    """Compute and write all features, replace the catalog table, and log class means and a preview."""
    published = storage.publish_table(
        features.transaction_features(transactions), f"{folder}/{FEATURE_FOLDER}", table
    )
    means, preview_rows = run_concurrently(
        published.sparkSession,
        features.class_means(published).collect,
        features.preview(published).collect,
    )
    log.info(
        "feature means by class:\n%s", "\n".join(str(row.asDict()) for row in means)
    )
    log.info(
        "first rows of %s:\n%s",
        table,
        "\n".join(str(row.asDict()) for row in preview_rows),
    )
    return published


def build_transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the twelve amount, time and velocity features to every transaction and publish the feature table."""
    folder = output_folder(spark, "features", output_dir)
    source = transactions_path(spark, data_dir)
    target = f"{folder}/{FEATURE_FOLDER}"
    if files.qualify_path(spark, source) == files.qualify_path(spark, target):
        raise ValueError(
            f"{target} is this job's input and would be lost; choose another output folder"
        )
    return store_features(read_transactions(spark, data_dir), folder)


def append_feed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally add velocity features for new, valid feed transactions to the ``feed_features`` table.

    Existing IDs are skipped, so reruns are idempotent. A late-arriving message also changes the features of
    existing rows with later event times, so the affected day partitions are overwritten. The result matches a
    full rebuild regardless of how the feed is delivered.
    """
    path = f"{output_folder(spark, 'feed-features', output_dir)}/{FEED_FEATURE_TABLE}"
    # The marker lists the day partitions being overwritten, so the next run can retry them after an interruption.
    marker_path = f"{path}/_UNFINISHED"
    day = F.floor(F.col("time_seconds") / clock.DAY)

    existing_features = storage.read_folder(spark, path, FEED_FEATURE_SCHEMA)
    transactions = read_transactions(spark, data_dir).select(*PAYMENT_COLUMNS)
    existing_rows = transactions.union(existing_features.select(*PAYMENT_COLUMNS))
    new_rows = warehouse.get_new_records(
        read_table(spark, data_dir, "transaction_feed"), existing_rows, PAYMENT_COLUMNS
    )
    affected_days = _get_affected_days(
        new_rows.select(day), existing_features.select("day")
    )
    affected_days = sorted(
        affected_days.union(json.loads(files.read_text(spark, marker_path) or "[]"))
    )
    if affected_days:
        is_affected = F.col("day").isin(affected_days)
        history = transactions.union(
            existing_features.filter(~is_affected).select(*PAYMENT_COLUMNS)
        )
        affected_rows = materialize(
            new_rows.union(
                existing_features.filter(is_affected).select(*PAYMENT_COLUMNS)
            )
        )
        updated_features = features.appended_velocity_features(
            history, affected_rows
        ).withColumn("day", day)
        files.write_text(spark, marker_path, json.dumps(affected_days))
        storage.replace_partitions(updated_features, path, "day")
    files.write_text(spark, marker_path)
    storage.register_external_table(
        spark, FEED_FEATURE_TABLE, path, existing_features.schema, "day"
    )
    return storage.read_folder(spark, path, FEED_FEATURE_SCHEMA).drop("day")


def _get_affected_days(new_df: DataFrame, stored_df: DataFrame) -> set[int]:
    """Return each day with new rows and the next stored day, whose window or lag features may depend on it."""
    new_days, stored_days = (
        sorted(day for (day,) in df.distinct().collect()) for df in (new_df, stored_df)
    )
    next_day_indices = {bisect.bisect_right(stored_days, day) for day in new_days} - {
        len(stored_days)
    }
    return {*new_days, *(stored_days[index] for index in next_day_indices)}


def build_features_row_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature variant with row-based windows, average-rank percentiles and right-closed amount buckets."""
    return features.row_window_features(read_transactions(spark, data_dir))


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-gap and velocity features per card to measure cardholder rather than network-wide activity."""
    return features.card_velocity_features(read_transactions(spark, data_dir))


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class means of six features as a quick check for predictive signal."""
    return features.class_means(
        features.unranked_features(read_transactions(spark, data_dir))
    )


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest transactions with their features for review before publishing."""
    return features.preview(
        features.unranked_features(read_transactions(spark, data_dir))
    )


def amount_percentile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's percentile within its hour of day to find outliers for that hour."""
    return features.hourly_amount_percentiles(read_transactions(spark, data_dir))


def approx_amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amount's percentile to within 0.25 percentage points, using two scans and no shuffle."""
    return features.approximate_amount_percentiles(read_transactions(spark, data_dir))
