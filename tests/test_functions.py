"""Tests for column expressions on boundary values and edge cases."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from swipewatch.functions import clock, draws, money, outcomes, rounding, validity
from swipewatch.operators.curves import HUNDREDTHS_GRID, SWEEP_GRID
from swipewatch.policy import DEFAULT_COSTS
from swipewatch.sources.tables import small_table


def evaluate_expression(spark, expression, **columns) -> list:
    return [
        row[0] for row in small_table(spark, **columns).select(expression).collect()
    ]


def round_half_up(value: Fraction, places: int) -> float:
    return math.floor(value * 10**places + Fraction(1, 2)) / 10**places


def test_ratio_rounds_exact_quotient_half_up(spark):
    rng = random.Random(1)
    pairs = [(1, 8), (5, 1000), (1005, 1000), (2, 3), (0, 7), (2**62, 2**62 + 1)]
    pairs += [
        (rng.randrange(10**9), rng.choice([200, 4000, rng.randrange(1, 10**6)]))
        for _ in range(500)
    ]
    numerators, denominators = zip(*pairs)
    actual = evaluate_expression(
        spark,
        rounding.ratio(F.col("top"), F.col("bottom"), 2),
        top=numerators,
        bottom=denominators,
    )
    assert actual == [round_half_up(Fraction(*pair), 2) for pair in pairs]


def test_product_ratio_is_exact_below_and_above_int64_limit(spark):
    cases = [
        (1, 1, 32),
        (0, 5, 9),
        (10**12 - 1, 461, 10**12),
        (10**12 - 1, 462, 10**12),
        (10**12 - 1, 10**10, 7**21),
    ]
    left, right, denominators = zip(*cases, (3, 4, 0))
    expression = rounding.product_ratio(
        F.col("left"), F.col("right"), F.col("bottom"), 4
    )
    expected = [round_half_up(Fraction(a * b, c), 4) for a, b, c in cases]
    assert evaluate_expression(
        spark, expression, left=left, right=right, bottom=denominators
    ) == [*expected, None]


def test_cents_conversion_is_exact_at_all_magnitudes(spark):
    rng = random.Random(2)
    cents = [
        0,
        1,
        29,
        115,
        10**12 - 1,
        *[rng.randrange(10 ** rng.randint(1, 12)) for _ in range(2000)],
    ]
    assert (
        evaluate_expression(
            spark, money.cents(), amount=[Decimal(value).scaleb(-2) for value in cents]
        )
        == cents
    )


@pytest.mark.parametrize(
    "right_closed, tiers",
    [
        (False, "micro micro small small medium large large"),
        (True, "micro micro micro small small medium large"),
    ],
)
def test_boundary_amount_falls_in_upper_bucket_unless_right_closed(
    spark, right_closed, tiers
):
    amounts = map(
        Decimal, ["0.00", "9.99", "10.00", "10.01", "100.00", "1000.00", "1000.01"]
    )
    assert (
        evaluate_expression(spark, money.amount_bucket(right_closed), amount=amounts)
        == tiers.split()
    )


def test_time_features_change_at_hour_boundaries(spark):
    times = [0.0, 21599.99, 21600.0, 32400.0, 64799.5, 64800.0, 86399.9, 86400.0]
    time_features = F.array(
        clock.hour_of_day(),
        clock.period(clock.DAY),
        clock.is_night(),
        clock.is_business_hours(),
    )
    assert evaluate_expression(spark, time_features, time_seconds=times) == [
        [0, 0, 1, 0],
        [5, 0, 1, 0],
        [6, 0, 0, 0],
        [9, 0, 0, 1],
        [17, 0, 0, 1],
        [18, 0, 0, 0],
        [23, 0, 0, 0],
        [0, 1, 1, 0],
    ]


def test_nearest_hour_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, clock.nearest_hour(), time_seconds=[1800.0, 1800.5, 5400.0, 9000.0]
    ) == [0, 1, 2, 2]


def test_local_hour_wraps_negative_local_time(spark):
    hours = evaluate_expression(
        spark,
        clock.local_hour(F.col("offset")),
        time_seconds=[0.0] * 4,
        offset=[-1, -720, 345, None],
    )
    assert hours == [23, 12, 5, None]


def test_validation_reports_first_failed_rule(spark):
    errors = evaluate_expression(
        spark,
        validity.fault(),
        **{"class": [1, None, 2, 0, 0, 0, 0]},
        amount=[0.0, -1.0, 1.0, None, 1.0, 1.0, 1.0],
        time_seconds=[0.0, -1.0, 1.0, None, math.nan, math.inf, -0.5],
    )
    assert errors == [
        None,
        "bad_class",
        "bad_class",
        "bad_amount",
        "bad_time",
        "bad_time",
        "bad_time",
    ]


def test_metrics_of_known_confusion_matrices(spark):
    matrices = [(57, 1, 18, 56886), (65, 126, 10, 56761), (0, 0, 0, 9)]
    metrics = F.struct(
        outcomes.precision_pct(2),
        outcomes.recall_pct(2),
        outcomes.f1(4),
        outcomes.total_cost(*DEFAULT_COSTS),
    )
    actual = evaluate_expression(
        spark, metrics, **dict(zip(outcomes.CONFUSION_CELLS, zip(*matrices)))
    )
    assert actual == [
        (98.28, 76.0, 0.8571, 9005),
        (34.03, 86.67, 0.4887, 5630),
        (None, None, 0.0, 0),
    ]


@pytest.mark.parametrize("grid", [SWEEP_GRID, HUNDREDTHS_GRID])
def test_threshold_comparison_is_exact_and_inclusive(spark, grid):
    thresholds = [float(value) for value in grid.thresholds()]
    scores = [
        0.0,
        1.0,
        *thresholds,
        *[math.nextafter(value, 0) for value in thresholds],
    ]
    expected = [sum(score >= value for value in thresholds) - 1 for score in scores]
    assert (
        evaluate_expression(spark, grid.step_reached(F.col("score")), score=scores)
        == expected
    )


def test_random_draws_are_uniform_independent_and_partition_invariant(spark):
    def compute_stats(num_partitions: int):
        draws_df = spark.range(20_000, numPartitions=num_partitions).select(
            draws.uniform("id", 42, "first").alias("a"),
            draws.uniform("id", 42, "second").alias("b"),
        )
        return draws_df.agg(
            F.min("a"), F.max("a"), F.round(F.avg("a"), 9), F.round(F.corr("a", "b"), 9)
        ).first()

    min_value, max_value, mean, correlation = compute_stats(1)
    assert compute_stats(7) == (min_value, max_value, mean, correlation)
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
