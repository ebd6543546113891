"""Jobs that load and update the warehouse table. An interrupted job leaves the last committed version intact."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import quality, warehouse
from swipewatch.operators.balance import spread
from swipewatch.operators.lookup import join_on_id
from swipewatch.session import run_concurrently
from swipewatch.sources import storage
from swipewatch.sources.tables import SCHEMAS, read_table, read_transactions
from swipewatch.sources.workspace import materialize, output_folder

__all__ = [
    "load_transactions_table",
    "load_verification",
    "upsert_feed_transactions",
    "merge_label_updates",
]

log = logging.getLogger(__name__)

TRANSACTIONS_TABLE = "transactions"


def warehouse_table(spark: SparkSession, folder: str) -> storage.SnapshotTable:
    """Return the fixed-schema warehouse table in the given output folder."""
    return storage.SnapshotTable(
        spark, f"{folder}/transactions", warehouse.WAREHOUSE_SCHEMA
    )


def reload_warehouse(
    processed: DataFrame, folder: str, table_name: str = TRANSACTIONS_TABLE
) -> DataFrame:
    """Overwrite the warehouse table with a new snapshot, register it in the catalog and log a profile of its rows."""
    spark = processed.sparkSession
    table = warehouse_table(spark, folder)
    version = table.write(warehouse.warehouse_rows(processed))
    stored = table.read(version)
    storage.register_external_table(
        spark, table_name, table.folder(version), stored.schema
    )
    log.info("loaded %s: %s", table_name, quality.load_profile(stored).first().asDict())
    return stored


def load_transactions_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the warehouse table from the stored transactions, with sequential ids that restart at 1."""
    return reload_warehouse(
        read_transactions(spark, data_dir),
        output_folder(spark, "warehouse", output_dir),
    )


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load validation metrics: row counts by class, fraud rate, and mean, minimum and maximum amount."""
    return quality.load_profile(read_transactions(spark, data_dir))


def feed_quarantine(spark: SparkSession, folder: str) -> storage.KeyedTable:
    """Return the quarantine table: deduplicated invalid messages and their ``fault``, for all upserts to ``folder``."""
    return storage.KeyedTable(
        spark,
        f"{folder}/feed_quarantine",
        f"{SCHEMAS['transaction_feed']}, fault string",
    )


def unmatched_verdicts(spark: SparkSession, folder: str) -> storage.SnapshotTable:
    """Return the table holding the latest verdict per unmatched transaction id, across all merges into ``folder``."""
    return storage.SnapshotTable(
        spark,
        f"{folder}/unmatched_verdicts",
        "txn_id bigint, reported_at timestamp, class int",
    )


def _get_or_create_keyed_table(
    initial_rows: DataFrame, path: str
) -> storage.KeyedTable:
    """Return the keyed table at ``path``, creating it from ``initial_rows`` if it does not exist."""
    table = storage.KeyedTable(initial_rows.sparkSession, path, initial_rows.schema)
    if not table.exists():
        table.load(spread(initial_rows, "id"))
    return table


def upsert_feed_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed messages by id into a stored copy of the transactions, and quarantine the invalid ones.

    ``origin`` indicates whether a row was kept, updated or inserted. Only the changed rows are written.
    """
    folder = output_folder(spark, "upsert", output_dir)
    initial_rows = read_transactions(spark, data_dir).withColumn(
        "origin", F.lit(warehouse.KEPT)
    )
    feed = read_table(spark, data_dir, "transaction_feed")
    table, valid_ids, _ = run_concurrently(
        spark,
        lambda: _get_or_create_keyed_table(
            initial_rows, f"{folder}/current_transactions"
        ),
        lambda: materialize(warehouse.get_valid_ids(feed)),
        lambda: feed_quarantine(spark, folder).upsert(
            warehouse.get_invalid_messages(feed)
        ),
    )
    matched = materialize(join_on_id(table.read().select("id", "origin"), valid_ids))
    count_before, valid_count, matched_count = run_concurrently(
        spark, table.read().count, valid_ids.count, matched.count
    )
    expected_count = count_before + valid_count - matched_count
    table.upsert(warehouse.get_feed_changes(feed, matched))

    stored = table.read()
    origin_counts = dict(stored.groupBy("origin").count().collect())
    log.info("rows by origin after the upsert: %s", origin_counts)
    if sum(origin_counts.values()) != expected_count:
        raise quality.DataQualityError(
            f"the table should have {expected_count} rows after the upsert, but has {origin_counts}"
        )
    return stored


def merge_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the labels in a stored copy of the transactions with the latest chargeback or review verdict per id.

    Each row retains its latest verdict, so the result does not depend on batching or arrival order. Verdicts that
    match no transaction are stored in ``unmatched_verdicts`` and retried with the next batch.
    """
    folder = output_folder(spark, "labels", output_dir)
    initial_rows = read_transactions(spark, data_dir).withColumns(
        {"previous_class": F.col("class"), "reported_at": F.lit(None).cast("timestamp")}
    )
    unmatched_table = unmatched_verdicts(spark, folder)
    updates = (
        read_table(spark, data_dir, "label_updates")
        .drop("note")
        .unionByName(unmatched_table.read())
    )
    table, verdicts = run_concurrently(
        spark,
        lambda: _get_or_create_keyed_table(
            initial_rows, f"{folder}/labelled_transactions"
        ),
        lambda: materialize(warehouse.get_latest_verdicts(updates)),
    )
    matched = materialize(join_on_id(table.read(), verdicts))
    unmatched = verdicts.join(matched, "id", "left_anti").toDF(
        "txn_id", "reported_at", "class"
    )
    _, unmatched_count = run_concurrently(
        spark,
        lambda: table.upsert(warehouse.get_relabelled_rows(matched)),
        lambda: unmatched_table.read(unmatched_table.write(unmatched)).count(),
    )
    log.info("%d verdicts match no transaction", unmatched_count)
    label_changed = F.col("class") != F.col("previous_class")
    return table.read().select(
        "id", "previous_class", "class", "reported_at", label_changed.alias("changed")
    )
