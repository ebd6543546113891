"""Check that lookup joins return the same rows with or without a broadcast and that skewed data is rebalanced."""

import pytest
from pyspark.sql import functions as F

from swipewatch.operators.balance import spread
from swipewatch.operators.lookup import Lookup
from swipewatch.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_same_table, max_partition_fraction, get_physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcasts and AQE disabled, and explicit broadcasts limited to 1 KiB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(BROADCAST_BYTES, "1024")
    session.conf.set(ROWS_PER_TASK, "2000")
    return session


def make_skewed_df(session):
    """Build a DataFrame where a third of the rows have join key 5 and another third have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, 5).when(
        F.col("id") % 3 == 1, F.col("id") % 700
    )
    return session.range(12_000).withColumn("key", join_key)


def make_squares_lookup(session, row_count: int):
    return session.range(row_count).select(
        F.col("id").alias("key"), (F.col("id") * F.col("id")).alias("square")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "lookup_rows, join", [(20, "BroadcastHashJoin"), (600, "SortMergeJoin")]
)
def test_lookup_matches_plain_join_and_splits_hot_keys(session, how, lookup_rows, join):
    skewed_df = make_skewed_df(session)
    lookup_df = make_squares_lookup(session, lookup_rows)
    actual = Lookup.measured(lookup_df, ["key"]).attach(
        skewed_df, spread_by="id", how=how
    )
    assert join in get_physical_plan(actual).splitlines()[2]
    assert_same_table(actual, skewed_df.join(lookup_df, "key", how))
    assert max_partition_fraction(actual) < max(
        0.25, 1.1 / session.sparkContext.defaultParallelism
    )


def test_string_size_counts_towards_broadcast_limit(session):
    def is_broadcastable(length: int) -> bool:
        return Lookup.measured(
            make_squares_lookup(session, 2).withColumn("note", F.lit("é" * length)),
            ["key"],
        ).fits_broadcast()

    assert is_broadcastable(100)
    assert not is_broadcastable(300)


def test_lookup_is_not_broadcast_when_broadcasts_are_disabled(cramped):
    assert not Lookup.measured(
        make_squares_lookup(cramped, 1), ["key"]
    ).fits_broadcast()


def test_spread_repartitions_only_large_skewed_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    for df in (
        spark.range(80_000, numPartitions=cores),
        spark.range(100, numPartitions=1),
        spark.range(0),
    ):
        assert spread(df, "id") is df
    assert (
        max_partition_fraction(
            spread(spark.range(10_000 * cores, numPartitions=1), "id")
        )
        <= 2 / cores
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(10_000 * cores, numPartitions=1), "id", reused=True)
    )
