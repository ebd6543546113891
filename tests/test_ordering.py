"""Check that sliced (range-partitioned) windows match Spark's unpartitioned windows while avoiding their skew."""

import bisect
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipewatch.operators import ordering, slicing
from swipewatch.operators.slicing import SLICE
from swipewatch.session import ROWS_PER_TASK
from swipewatch.sources.tables import small_table
from tests.support import assert_same_table, max_partition_fraction

ROW_COUNT = 1500


@pytest.fixture(scope="module")
def tied(cramped):
    """Build data with a hot group and a hot value (a third of rows each), a null group, signed zeros and large IDs."""
    rng = random.Random(3)
    return small_table(
        cramped,
        id=[*range(ROW_COUNT - 100), *range(2**62, 2**62 + 100)],
        team=[
            rng.choice(["hot", rng.choice([None, "", "ü"]), f"t{rng.randrange(200)}"])
            for _ in range(ROW_COUNT)
        ],
        x=[
            rng.choice([1.5, rng.choice([0.0, -0.0, 1e300, -7.0]), rng.gauss(0, 3)])
            for _ in range(ROW_COUNT)
        ],
        value=[rng.randrange(-5, 50) for _ in range(ROW_COUNT)],
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_window_aggregates_match_native_window(tied, group):
    value = F.col("value")
    sparse_value = F.when(F.col("value") == 49, F.col("x"))
    actual = ordering.with_window_aggregates(
        tied,
        ["x", "id"],
        {"so_far": value},
        group=group,
        overall={"total": value},
        previous={"last": sparse_value},
    )
    ordered_window = Window.partitionBy(*group).orderBy("x", "id")
    expected = tied.select(
        "*",
        F.sum(value).over(ordered_window).alias("so_far"),
        F.sum(value).over(Window.partitionBy(*group)).alias("total"),
        F.max(sparse_value)
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last"),
    )
    assert_same_table(actual, expected)


def test_row_number_splits_hot_key_across_partitions(spark):
    is_hot = F.col("id") % 3 == 0
    skewed_df = spark.range(30_000).withColumns(
        {
            "team": F.when(is_hot, 0).otherwise(F.col("id") % 997),
            "x": F.when(is_hot, 5).otherwise(F.col("id") % 89),
        }
    )
    numbered_df = ordering.with_row_number(skewed_df, ["x", "id"], group=["team"])
    assert (
        max_partition_fraction(numbered_df)
        < 1.5 / spark.sparkContext.defaultParallelism
    )


def test_slice_id_equals_number_of_boundaries_below_key(tied):
    keys = sorted(
        map(
            tuple,
            tied.filter(F.col("id") < ROW_COUNT).select("x", "value", "id").collect(),
        )
    )
    boundaries = [tuple(float(part) + 0.0 for part in key) for key in keys[::13]]
    actual = slicing.assign_slices(tied, ["x", "value", "id"], boundaries).collect()
    assert [row[SLICE] for row in actual] == [
        bisect.bisect_left(boundaries, (row.x, row.value, row.id)) for row in actual
    ]


def test_slices_stay_ordered_with_many_tied_sort_keys(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "8")
    keys = [f"k{i}" for i in range(7)]
    df = session.range(6000).select(
        *[
            F.when(F.col("id") % 2 == 0, 0)
            .otherwise(F.hash("id", F.lit(key)))
            .alias(key)
            for key in keys
        ],
        "id",
    )
    boundaries = slicing.sample_boundaries(df, df.columns)
    slice_ids = [
        row[SLICE]
        for row in sorted(slicing.assign_slices(df, df.columns, boundaries).collect())
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) > 30


def test_get_keys_at_positions_returns_exact_keys(tied):
    keys = sorted(map(tuple, tied.select("x", "id").collect()))
    for positions in ([1, 2, 700, 701, ROW_COUNT], [900]):
        assert ordering.get_keys_at_positions(tied, ["x", "id"], positions) == [
            keys[position - 1] for position in positions
        ]
    assert (
        tied.filter(ordering.is_after_key(["x", "id"], keys[899])).count()
        == ROW_COUNT - 900
    )


@pytest.mark.parametrize("tiles", [10, 100])
def test_ntile_from_position_matches_native_ntile_across_group_sizes(spark, tiles):
    df = spark.range(1, 230).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), "id")).alias("position")
    )
    comparison_df = df.select(
        ordering.ntile_from_position(F.col("position"), F.col("n"), tiles).alias(
            "found"
        ),
        F.ntile(tiles)
        .over(Window.partitionBy("n").orderBy("position"))
        .alias("expected"),
    )
    assert comparison_df.filter("found IS DISTINCT FROM expected").isEmpty()


@given(st.integers(0, 10**13), st.integers(1, 100))
def test_ntile_buckets_cover_all_rows_with_larger_buckets_first(row_count, num_buckets):
    end_positions = ordering.ntile_end_positions(row_count, num_buckets)
    sizes = [end - start for start, end in zip([0, *end_positions], end_positions)]
    assert sum(sizes) == row_count
    assert len(sizes) == min(num_buckets, row_count)
    assert sizes == sorted(sizes, reverse=True)
    assert not sizes or sizes[0] - sizes[-1] <= 1
