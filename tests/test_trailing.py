"""Compare trailing window aggregates against brute-force results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipewatch.analytics import features
from swipewatch.operators.trailing import (
    PREVIOUS,
    TrailingSum,
    with_trailing_row_sum,
    with_trailing_sums,
)
from swipewatch.sources.tables import read_transactions, small_table
from tests.support import assert_same_table, max_partition_fraction


def test_trailing_sums_match_brute_force_despite_float_rounding_at_window_bounds(
    cramped,
):
    rng = random.Random(4)
    row_count = 600
    df = small_table(
        cramped,
        id=range(row_count),
        card=[rng.choice([1, 1, rng.randrange(9)]) for _ in range(row_count)],
        time_seconds=[
            rng.choice([0.1, 0.3, 0.7, 1e-9, 2.0]) + rng.choice([0, 7, 14, 60, 67])
            for _ in range(row_count)
        ],
        value=[rng.randrange(100) for _ in range(row_count)],
    )
    sums = {"short": TrailingSum(F.col("value"), 7), "long": TrailingSum(F.lit(1), 60)}
    actual = with_trailing_sums(
        df,
        sums,
        F.col("time_seconds"),
        key=["card"],
        ties=["id"],
        counted=F.col("value") >= 20,
    ).collect()

    assert len(actual) == row_count
    for row in actual:
        card_history = [
            other
            for other in actual
            if other.card == row.card
            and (other.time_seconds, other.id) <= (row.time_seconds, row.id)
        ]
        eligible_rows = [other for other in card_history if other.value >= 20]
        assert row.short == sum(
            other.value
            for other in eligible_rows
            if other.time_seconds >= row.time_seconds - 7
        )
        assert row.long == sum(
            other.time_seconds >= row.time_seconds - 60 for other in eligible_rows
        )
        assert row[PREVIOUS] == max(
            (other.time_seconds for other in card_history if other.id != row.id),
            default=None,
        )


@pytest.mark.parametrize("window_rows", [1, 2, 7, 500])
def test_trailing_row_sum_matches_native_sliding_window(spark, window_rows):
    df = spark.range(1, 301).select(
        F.col("id").alias("position"), (F.col("id") * 37 % 101).alias("value")
    )
    sliding_window = Window.orderBy("position").rowsBetween(1 - window_rows, 0)
    assert_same_table(
        with_trailing_row_sum(df, F.col("value"), window_rows, "total"),
        df.withColumn("total", F.sum("value").over(sliding_window)),
    )


def test_row_window_features_are_capped_at_window_size(cramped, awkward_dir):
    transactions_df = read_transactions(cramped, awkward_dir)
    actual = features.row_window_features(transactions_df, short_rows=5, long_rows=40)
    short_window, long_window = (
        Window.orderBy("time_seconds", "id").rowsBetween(-preceding, -1)
        for preceding in (4, 39)
    )
    expected = transactions_df.select(
        "id",
        F.count("*").over(short_window).alias("txn_count_last_1hr"),
        F.count("*").over(long_window).alias("txn_count_last_24hr"),
        F.coalesce(F.sum("amount").over(short_window), F.lit(0))
        .cast("decimal(20,2)")
        .alias("amount_sum_last_1hr"),
    )
    assert_same_table(actual.select(expected.columns), expected)


def test_window_includes_lower_bound_and_tied_timestamps(spark):
    df = small_table(
        spark,
        id=[1, 2, 3, 4],
        time_seconds=[0.0, 3600.0, 3600.0, 7201.0],
        amount=[Decimal("1.00")] * 4,
    )
    actual = (
        features.with_window_sums(df)
        .orderBy("id")
        .select("rows_1hr", "seconds_since_last_txn")
        .collect()
    )
    assert actual == [(1, None), (3, 3600.0), (3, 0.0), (1, 3601.0)]


def test_card_velocity_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).select(
        "id",
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1999).alias("card_id"),
        (F.col("id") * 7 % 50_000).cast("double").alias("time_seconds"),
        F.lit(Decimal("1.00")).alias("amount"),
    )
    assert (
        max_partition_fraction(features.card_velocity_features(skewed_df))
        < 2 / spark.sparkContext.defaultParallelism
    )
