"""Trailing-window sums whose cost is independent of window length and key skew."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.operators.ordering import with_window_aggregates

PREVIOUS = "previous"

# Sort order for events with the same timestamp.
_BEFORE_ROWS, _ROWS, _AFTER_ROWS = range(3)
# Each block overlaps the previous one by one window of rows, which increases shuffle volume by 1/8.
_WINDOWS_PER_BLOCK = 8


class TrailingSum(NamedTuple):
    """An integer ``value`` to sum over the last ``seconds``."""

    value: Column
    seconds: int


def with_trailing_sums(
    df: DataFrame,
    sums: Mapping[str, TrailingSum],
    previous_expr: Column,
    *,
    key: Sequence[str] = (),
    ties: Sequence[str] = (),
    counted: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add trailing-window ``sums``, and ``PREVIOUS``: the maximum of ``previous_expr`` over all preceding rows.

    Rows are partitioned by ``key`` and ordered by ``time_seconds``, then ``ties``. A window of w seconds runs from
    ``time_seconds - w`` to the current row, inclusive; only rows matching ``counted`` contribute. ``row_count`` is
    an optional size estimate.

    Each counted row emits an event that adds its value and an expiry event that subtracts it, so a running sum over
    the events gives the window total. A sliding frame would recompute the whole window for every row.
    """
    counted = F.lit(True) if counted is None else counted
    delays = [0, *sorted({spec.seconds for spec in sums.values()})]
    delay = F.col("_delay")
    time = F.col("time_seconds")
    is_input_row = delay == 0
    event_time = time + delay

    # If the floating-point addition rounded up, the row has already expired at the computed event time.
    phase = (
        F.when(is_input_row, _ROWS)
        .when(event_time - delay > time, _BEFORE_ROWS)
        .otherwise(_AFTER_ROWS)
    )
    events_df = df.withColumn(
        "_delay", F.explode(F.when(counted, F.lit(delays)).otherwise(F.lit([0])))
    )
    aggregated_df = with_window_aggregates(
        events_df.withColumns({"_event_time": event_time, "_phase": phase}),
        ["_event_time", "_phase", *ties],
        {
            name: F.when(is_input_row & counted, value)
            .when(delay == seconds, -value)
            .otherwise(0)
            for name, (value, seconds) in sums.items()
        },
        group=key,
        previous={PREVIOUS: F.when(is_input_row, previous_expr)},
        row_count=(df.count() if row_count is None else row_count) * len(delays),
    )
    return aggregated_df.filter(is_input_row).select(*df.columns, *sums, PREVIOUS)


def with_trailing_row_sum(
    numbered_df: DataFrame, value: Column, window_rows: int, name: str
) -> DataFrame:
    """Add column ``name``: the sum of an integer ``value`` over the last ``window_rows`` rows by ``position``.

    Positions must be consecutive from 1. Rows are partitioned into blocks, each overlapping the end of the previous.
    """
    block_rows = window_rows * _WINDOWS_PER_BLOCK
    position = F.col("position")
    primary_block = F.floor((position - 1) / block_rows)
    last_block = F.floor((position + window_rows - 2) / block_rows)
    block_window = Window.partitionBy("_block").orderBy("position")
    return (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        .withColumn(
            name,
            F.sum(value).over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(name, F.col(name) - F.lag(name, window_rows, 0).over(block_window))
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )
