"""Check that streaming results are unaffected by micro-batch boundaries, restarts and batch replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipewatch.functions import validity
from swipewatch.plans import common_sql, live, live_sql
from swipewatch.sources.storage import BatchLog
from swipewatch.sources.tables import read_table, stream_table
from swipewatch.streaming import bursts, monitor, timeline, velocity
from swipewatch.streaming.runtime import StreamOptions
from tests import made_up
from tests.support import assert_same_table, get_physical_plan, run_sql

STREAMED_TABLES = ("transaction_feed", "model_scores", "card_transactions")
BATCH_COUNT = 3
OPTIONS = StreamOptions(files_per_batch=1)


def make_input_batches() -> list[dict[str, list]]:
    """Split the edge-case tables into batches.

    The feed is split by arrival time, but its last batch also contains late and duplicate messages.
    """
    tables = made_up.edge_case_tables()
    feed = sorted(
        tables["transaction_feed"],
        key=lambda message: (message["arrival_seconds"], message["id"]),
    )
    late_messages = feed[::7]
    del feed[::7]
    batch_size = len(feed) // BATCH_COUNT
    feed_batches = [
        feed[:batch_size],
        feed[batch_size : 2 * batch_size],
        feed[2 * batch_size :] + feed[:20] + late_messages,
    ]
    return [
        {name: tables[name][batch_index::BATCH_COUNT] for name in STREAMED_TABLES}
        | {"transaction_feed": feed_batch[::-1]}
        for batch_index, feed_batch in enumerate(feed_batches)
    ]


def write_input_batch(data_dir: Path, batch_index: int) -> None:
    for name, rows in make_input_batches()[batch_index].items():
        made_up.write_table(
            data_dir / f"{name}.parquet" / f"part-{batch_index}.parquet", name, rows
        )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def interrupted_run(spark, job: str, folder: Path) -> pa.Table:
    data_dir = folder / "data"
    output_dir = folder / "out"
    made_up.write_table(
        data_dir / "saved_model.parquet",
        "saved_model",
        made_up.edge_case_tables()["saved_model"],
    )
    for batch_index in range(BATCH_COUNT):
        write_input_batch(data_dir, batch_index)
        result_df = getattr(live, job)(spark, str(data_dir), str(output_dir), OPTIONS)
        if batch_index == 1:
            delete_last_commit(output_dir)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with few shuffle partitions, since each one opens a state store."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def runs(session, tmp_path_factory):
    """Run each job with two restarts and one replayed batch, and return its directory and result future."""
    folders = {job: tmp_path_factory.mktemp(job) for job in live.__all__}
    with ThreadPoolExecutor(len(folders)) as pool:
        return {
            job: (folder, pool.submit(interrupted_run, session, job, folder))
            for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", live.__all__)
def test_interrupted_stream_matches_reference_sql(runs, job, awkward_dir):
    assert_same_table(
        runs[job][1].result(), run_sql(getattr(live_sql, job.upper()), awkward_dir)
    )


def test_skipped_messages_are_counted_exactly_once(spark, runs, awkward_dir):
    query = f"""
    SELECT if({common_sql.VALID}, 'too_late', 'invalid') AS reason, count(*) AS messages FROM {common_sql.MESSAGES}
    WHERE NOT ({common_sql.VALID}) OR arrival_seconds - time_seconds > 3600 GROUP BY 1"""
    actual = bursts.skipped_counts(spark, str(runs["stream_fraud_bursts"][0] / "out"))
    assert_same_table(actual, run_sql(query, awkward_dir))


def test_arrival_velocity_ignores_history_that_arrived_later(cramped, awkward_dir):
    is_valid = F.isnotnull("card_id") & validity.valid_time() & validity.valid_amount()
    messages_df = (
        read_table(cramped, awkward_dir, live.FEED)
        .filter(is_valid)
        .select(*velocity.MESSAGE_COLUMNS)
        .distinct()
    )
    actual = velocity.compute_arrival_velocity(
        messages_df.filter("id % 2 = 0"), history=messages_df.filter("id % 2 != 0")
    )
    expected = run_sql(
        f"SELECT * FROM ({live_sql.STREAM_CARD_VELOCITY}) WHERE id % 2 = 0", awkward_dir
    )
    assert_same_table(actual.select(expected.column_names), expected)


def test_running_stream_ingests_new_files_in_any_order(session, awkward_dir, tmp_path):
    write_input_batch(tmp_path, BATCH_COUNT - 1)
    feed_df = stream_table(session, str(tmp_path), live.FEED)
    output_dir = str(tmp_path / "out")
    query = timeline.start(feed_df, output_dir, StreamOptions(every="1 second"))
    try:
        for batch_index in reversed(range(BATCH_COUNT - 1)):
            query.processAllAvailable()
            staging_path = tmp_path / "staged.parquet"
            made_up.write_table(
                staging_path, live.FEED, make_input_batches()[batch_index][live.FEED]
            )
            staging_path.rename(
                tmp_path / f"{live.FEED}.parquet" / f"part-{batch_index}.parquet"
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        timeline.read(session, output_dir),
        run_sql(live_sql.STREAM_HOURLY_FRAUD, awkward_dir),
    )


def test_batch_log_compacts_directories_and_is_idempotent_on_replay(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint, day bigint", ["day"], fan_in=2)
    assert log.read().count() == 0
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4):
        log.append(
            spark.range(batch_id, batch_id + 1, 1, 1).withColumn(
                "day", F.col("id") % 2
            ),
            batch_id,
        )
    assert sorted(log.read().select("id", "day", "batch_id").collect()) == [
        (n, n % 2, n) for n in range(5)
    ]
    assert log.read(before=4).count() == 4
    assert len({Path(file).parents[1] for file in log.read().inputFiles()}) == 2


def test_history_filter_with_one_old_id_pushes_down_ranges_without_shuffle(
    spark, tmp_path
):
    spark.range(10_000).write.parquet(str(tmp_path / "history"))
    batch_df = spark.range(9_990, 10_010).union(spark.range(3, 4))
    matched_df = monitor.filter_history_by_batch_ids(
        spark.read.parquet(str(tmp_path / "history")), batch_df
    )
    assert sorted(row.id for row in matched_df.collect()) == [3, *range(9_990, 10_000)]
    assert (
        "LessThanOrEqual(id,3)),And(GreaterThanOrEqual(id,9990)"
        in get_physical_plan(matched_df)
    )
    assert ") Exchange" not in get_physical_plan(matched_df)
