"""Running totals, row numbers and order statistics without an unbounded window partition.

``Window.orderBy(...)`` sorts a whole table in one task, and ``partitionBy`` only moves the problem to the largest
key. This module range-partitions the rows into slices (see ``slicing``). Windows run per slice, and a small offset
table with one row per slice supplies the totals of the preceding slices.

Order columns are numeric and ascending; group columns may have any type. The input is scanned more than once and
must therefore be deterministic; materialize it first if it is expensive to compute.
"""

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.operators.slicing import SLICE, assign_slices, sample_boundaries

# Limits ``get_keys_at_positions`` to sorting about 1/16 of the rows, even when there are few tasks.
_SLICES_PER_POSITION = 16


def with_window_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    running: Mapping[str, Column],
    *,
    group: Sequence[str] = (),
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    row_count: int | None = None,
    slice_of: Column | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by ``group`` and ordered by ``order_by``, shuffling the rows once.

    ``running``   cumulative sums up to and including the current row
    ``overall``   sums over the whole group
    ``previous``  maximums over the preceding rows; null if there are none

    Slice boundaries are sampled, with ``row_count`` as an optional size estimate. Only groups that span a boundary
    enter the offset table, so it has at most two rows per slice and is safe to broadcast. Pass ``slice_of`` to skip
    sampling: it must be non-decreasing in ``order_by`` order and have low cardinality across all groups.
    """
    overall, previous = overall or {}, previous or {}
    if slice_of is None:
        sliced_df, spanning_df = _partition_by_sampled_ranges(
            df, group, order_by, row_count
        )
    else:
        sliced_df = spanning_df = df.withColumn(SLICE, slice_of)

    slice_window = Window.partitionBy(*group, SLICE).orderBy(*order_by)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_df = sliced_df.withColumns(
        {name: F.sum(value).over(running_frame) for name, value in running.items()}
        | {name: F.sum(value).over(full_frame) for name, value in overall.items()}
        | {name: F.max(value).over(preceding_frame) for name, value in previous.items()}
    )

    offsets = _compute_slice_offsets(spanning_df, group, running, overall, previous)
    offsets = offsets.toDF(*[f"_carry_{name}" for name in offsets.columns])
    same_slice = F.expr(
        " AND ".join(f"`{name}` <=> `_carry_{name}`" for name in (*group, SLICE))
    )
    totals = {
        name: F.expr(f"`{name}` + coalesce(`_carry_{name}`, 0)")
        for name in (*running, *overall)
    }
    maxima = {name: F.greatest(name, f"_carry_{name}") for name in previous}
    return (
        partial_df.join(F.broadcast(offsets), same_slice, "left")
        .withColumns(totals | maxima)
        .drop(SLICE, *offsets.columns)
    )


def _partition_by_sampled_ranges(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], row_count: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return all rows repartitioned by ``SLICE``, and the unshuffled rows of groups that may span a boundary."""
    group_hash = f"hash({', '.join(f'`{name}`' for name in group)})"
    keys = ([group_hash] if group else []) + [f"`{name}`" for name in order_by]
    boundaries = sample_boundaries(df, keys, row_count)
    sliced_df = spanning_df = assign_slices(df, keys, boundaries)
    if group:
        hashes = ", ".join(
            sorted(
                {str(int(boundary[0])) for boundary in boundaries if len(boundary) > 1}
            )
        )
        spanning_df = sliced_df.filter(
            f"{group_hash} IN ({hashes})" if hashes else "false"
        )
    return sliced_df.repartitionById(len(boundaries) + 1, SLICE), spanning_df


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """For each group and slice, compute the contribution of the group's other slices to each aggregate."""
    slice_aggs = sliced_df.groupBy(*group, SLICE).agg(
        *[F.sum(value).alias(name) for name, value in {**running, **overall}.items()],
        *[F.max(value).alias(name) for name, value in previous.items()],
    )
    group_window = Window.partitionBy(*group).orderBy(SLICE)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_aggs.withColumns(
        {name: F.sum(name).over(preceding_frame) for name in running}
        | {name: F.sum(name).over(full_frame) - F.col(name) for name in overall}
        | {name: F.max(name).over(preceding_frame) for name in previous}
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    *,
    group: Sequence[str] = (),
    size_name: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 without gaps, and add the group's row count if ``size_name`` is given."""
    overall = {size_name: F.lit(1)} if size_name else None
    return with_window_aggregates(
        df,
        order_by,
        {name: F.lit(1)},
        group=group,
        overall=overall,
        row_count=row_count,
    )


def get_keys_at_positions(
    df: DataFrame,
    order_by: Sequence[str],
    positions: Sequence[int],
    row_count: int | None = None,
) -> list[tuple]:
    """Return the ``order_by`` values of the rows at the given 1-based positions.

    Only slices that contain a requested position are sorted. Comparing rows with the returned keys (see
    ``is_after_key``) splits a table at exact row counts without shuffling it.
    """
    if not positions:
        return []
    boundaries = sample_boundaries(
        df, order_by, row_count, _SLICES_PER_POSITION * len(positions)
    )
    sliced_df = assign_slices(df.select(*order_by), order_by, boundaries)
    slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    offsets = list(
        itertools.accumulate(
            (slice_sizes.get(i, 0) for i in range(len(boundaries))), initial=0
        )
    )
    slice_ids = [bisect.bisect_left(offsets, position) - 1 for position in positions]
    locations = [
        (slice_id, position - offsets[slice_id])
        for slice_id, position in zip(slice_ids, positions)
    ]

    # The range filter is logically redundant, but unlike the slice filter it can be pushed down to skip files.
    edges = [-math.inf, *[boundary[0] for boundary in boundaries], math.inf]
    in_range = F.col(order_by[0]).between(
        edges[min(slice_ids)], edges[max(slice_ids) + 1]
    )
    row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    numbered_df = sliced_df.filter(in_range & F.col(SLICE).isin(slice_ids)).withColumn(
        "_place", row_number
    )
    matched_rows = numbered_df.filter(
        F.col("_place").isin([rank for _, rank in locations])
    ).collect()
    keys_by_location = {
        (row[SLICE], row["_place"]): tuple(row[: len(order_by)]) for row in matched_rows
    }
    return [keys_by_location[location] for location in locations]


def is_after_key(order_by: Sequence[str], key: tuple) -> Column:
    """Return a predicate for rows that sort strictly after ``key`` on the ``order_by`` columns."""
    column, value = F.col(order_by[0]), F.lit(key[0])
    if len(order_by) == 1:
        return column > value
    return (column > value) | ((column == value) & is_after_key(order_by[1:], key[1:]))


def ntile_end_positions(row_count: int, tile_count: int) -> list[int]:
    """Return the last position of each non-empty tile. Sizes differ by at most one, larger tiles first."""
    size, remainder = divmod(row_count, tile_count)
    return [
        tile * size + min(tile, remainder)
        for tile in range(1, min(tile_count, row_count) + 1)
    ]


def ntile_from_position(position: Column, row_count: Column, tile_count: int) -> Column:
    """Compute SQL ``NTILE`` from a row's position and its group's row count."""
    size = F.call_function("div", row_count, F.lit(tile_count))
    remainder = row_count % tile_count
    large_tile_idx = F.call_function("div", position - 1, size + 1)
    small_tile_idx = F.call_function("div", position - 1 - remainder, size)
    return (
        F.when(position <= remainder * (size + 1), large_tile_idx).otherwise(
            small_tile_idx
        )
        + 1
    ).cast("int")
