"""Tests that warehouse tables stay correct across reruns, interrupted writes and arbitrary input batching."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swipewatch.analytics.quality import DataQualityError
from swipewatch.plans import (
    common_sql,
    features,
    features_sql,
    scoring,
    warehouse,
    warehouse_sql,
)
from swipewatch.sources import storage
from swipewatch.sources.tables import read_transactions
from tests import made_up
from tests.support import assert_same_table, get_physical_plan, run_sql


def write_batch_dirs(tmp_path, table_name: str, *batches: list) -> list[str]:
    """Write one edge-case data directory per batch, with ``table_name`` containing only that batch."""
    tables = made_up.edge_case_tables()
    return [
        made_up.write_tables(tmp_path / f"batch-{index}", tables | {table_name: batch})
        for index, batch in enumerate(batches)
    ]


def test_reload_overwrites_table_and_resets_ids(spark, awkward_dir, lone_dir, tmp_path):
    warehouse.load_transactions_table(spark, awkward_dir, str(tmp_path))
    warehouse.load_transactions_table(spark, lone_dir, str(tmp_path))
    assert spark.sql("SELECT id, source_id FROM transactions").collect() == [(1, 1)]


def test_rejected_load_preserves_existing_data(spark, lone_dir, tmp_path):
    valid_df = read_transactions(spark, lone_dir)
    warehouse.reload_warehouse(valid_df, str(tmp_path))
    invalid_values = [
        ("time_seconds", None),
        ("amount", None),
        ("amount", 1e10),
        ("class", None),
        ("class", 2),
    ]
    for invalid_df in [
        valid_df.drop("v7"),
        *[
            valid_df.withColumn(column, F.lit(value))
            for column, value in invalid_values
        ],
    ]:
        with pytest.raises(DataQualityError):
            warehouse.reload_warehouse(invalid_df, str(tmp_path))
    assert warehouse.warehouse_table(spark, str(tmp_path)).read().count() == 1


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = storage.SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.write(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_snapshot_table_deletes_versions_beyond_retention_limit(spark, tmp_path):
    table = storage.SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(storage.KEPT_VERSIONS + 2):
        table.write(table.read().union(spark.range(1, numPartitions=1)))
    assert table.read().count() == storage.KEPT_VERSIONS + 2
    assert len(list(tmp_path.iterdir())) == storage.KEPT_VERSIONS


def test_keyed_table_compacts_accumulated_upserts(spark, tmp_path):
    table = storage.KeyedTable(spark, str(tmp_path), "id bigint, version int")
    table.load(spark.range(3).withColumn("version", F.lit(1)))
    table.upsert(spark.range(2, 4).withColumn("version", F.lit(2)))
    table.upsert(spark.range(3, 5).withColumn("version", F.lit(3)))
    assert "Join" not in get_physical_plan(table.read())
    table.upsert(spark.range(1).withColumn("version", F.lit(4)))
    assert sorted(table.read().collect()) == [(0, 4), (1, 1), (2, 2), (3, 3), (4, 3)]


def test_publish_does_not_overwrite_existing_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("kept_by_analyst")
    with pytest.raises(ValueError, match="managed table"):
        storage.publish_table(spark.range(9), str(tmp_path / "rows"), "kept_by_analyst")
    assert spark.table("kept_by_analyst").count() == 2


def test_feed_upsert_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    feed = made_up.edge_case_tables()["transaction_feed"]
    for batch_dir in write_batch_dirs(
        tmp_path, "transaction_feed", feed[200:], feed[:300], feed[200:]
    ):
        stored_df = warehouse.upsert_feed_transactions(
            spark, batch_dir, str(tmp_path / "out")
        )
    assert_same_table(
        stored_df, run_sql(warehouse_sql.UPSERT_FEED_TRANSACTIONS, awkward_dir)
    )
    quarantined_df = (
        warehouse.feed_quarantine(spark, str(tmp_path / "out"))
        .read()
        .select("id", "fault")
    )
    rejected_sql = f"SELECT id, {common_sql.REJECTION_REASON} AS fault FROM {common_sql.MESSAGES} WHERE fault IS NOT NULL"
    assert_same_table(quarantined_df, run_sql(rejected_sql, awkward_dir))


def test_merge_ignores_stale_label_updates_in_later_batch(spark, awkward_dir, tmp_path):
    newest_first = sorted(
        made_up.edge_case_tables()["label_updates"],
        key=lambda update: update[1],
        reverse=True,
    )
    for batch_dir in write_batch_dirs(
        tmp_path, "label_updates", newest_first[:70], newest_first[60:]
    ):
        stored_df = warehouse.merge_label_updates(
            spark, batch_dir, str(tmp_path / "out")
        )
    assert_same_table(
        stored_df, run_sql(warehouse_sql.MERGE_LABEL_UPDATES, awkward_dir)
    )
    assert warehouse.unmatched_verdicts(spark, str(tmp_path / "out")).read().select(
        "txn_id"
    ).collect() == [(99_999,)]


def test_incremental_append_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    feed = made_up.edge_case_tables()["transaction_feed"]
    early_messages = [
        message for message in feed if (message["time_seconds"] or 0) < 803_600
    ]
    for batch_dir in write_batch_dirs(
        tmp_path, "transaction_feed", early_messages, feed, feed
    ):
        stored_df = features.append_feed_features(
            spark, batch_dir, str(tmp_path / "out")
        )
    assert_same_table(
        stored_df, run_sql(features_sql.APPEND_FEED_FEATURES, awkward_dir)
    )


def split_by_arrival(feed: list[dict]) -> list[list[dict]]:
    sorted_feed = sorted(
        feed, key=lambda message: (message["arrival_seconds"], message["id"])
    )
    return [
        sorted_feed[len(feed) * index // 3 : len(feed) * (index + 1) // 3]
        for index in range(3)
    ]


def test_late_arriving_messages_update_previously_appended_rows(
    spark, sample_dir, tmp_path
):
    feed = pq.read_table(f"{sample_dir}/transaction_feed.parquet").to_pylist()
    shutil.copy(f"{sample_dir}/card_transactions.parquet", tmp_path)
    for batch in split_by_arrival(feed):
        made_up.write_table(
            tmp_path / "transaction_feed.parquet", "transaction_feed", batch
        )
        written_files = features.append_feed_features(
            spark, str(tmp_path), str(tmp_path / "out")
        ).inputFiles()
    replayed_df = features.append_feed_features(
        spark, sample_dir, str(tmp_path / "out")
    )
    assert sorted(replayed_df.inputFiles()) == sorted(written_files)
    assert_same_table(
        spark.table("feed_features").drop("day"),
        run_sql(features_sql.APPEND_FEED_FEATURES, sample_dir),
    )


def test_rerun_completes_append_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    on_time, late = (
        made_up.make_payment(id_, time, arrival_seconds=2e6)
        for id_, time in ((20_000, 1.5e6), (20_001, 9e5))
    )
    on_time_dir, late_dir, combined_dir = write_batch_dirs(
        tmp_path, "transaction_feed", [on_time], [late], [on_time, late]
    )
    features.append_feed_features(spark, on_time_dir, str(tmp_path / "out"))
    replace_partitions = storage.replace_partitions

    def fail_after_partial_write(rows, path, partition):
        replace_partitions(rows.filter("id = 20001"), path, partition)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "replace_partitions", fail_after_partial_write)
        features.append_feed_features(spark, late_dir, str(tmp_path / "out"))
    stored_df = features.append_feed_features(spark, late_dir, str(tmp_path / "out"))
    assert_same_table(
        stored_df, run_sql(features_sql.APPEND_FEED_FEATURES, combined_dir)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (features.build_transaction_features, "transaction_features"),
        (scoring.score_transactions, "model_predictions"),
    ],
)
def test_published_table_is_queryable_in_sql_and_overwritten_on_rerun(
    spark, lone_dir, tmp_path, job, table
):
    for _ in range(2):
        stored_df = job(spark, lone_dir, str(tmp_path / "an analyst's folder"))
    assert stored_df.count() == 1
    assert_same_table(spark.sql(f"SELECT * FROM {table}"), stored_df)
