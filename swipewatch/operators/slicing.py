"""Range partitioning of rows into slices of roughly equal size.

Slices are defined by explicit boundaries, not by physical partitions, so a retried task assigns every row to the
same slice. Ending the sort key with a unique column spreads even a heavily skewed value over many slices.

Keys are compared as doubles. Only the last key may lose precision in that cast, as a 64-bit id does.
"""

import bisect
import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.policy import SEED
from swipewatch.session import max_slices, task_count

SLICE = "_slice"

_SAMPLED_KEYS_PER_SLICE = 32
_MIN_SAMPLED_KEYS = 1024
# Integers and half-integers up to this value are exactly representable as doubles.
_MAX_EXACT_CODES = 2**52

Boundary = tuple[float, ...]


def bucketize(
    df: DataFrame, buckets: Mapping[str, tuple[Column, Sequence[float]]]
) -> DataFrame:
    """For each ``name: (value, limits)``, add a bucket index: the number of strictly ascending limits <= value."""
    temp_cols = {name: f"{name}_found" for name in buckets}
    bucketizer = Bucketizer(
        # Bucketizer requires at least one inner split; no finite value exceeds the placeholder.
        splitsArray=[
            [-math.inf, *(limits or [sys.float_info.max]), math.inf]
            for _, limits in buckets.values()
        ],
        inputCols=list(temp_cols),
        outputCols=list(temp_cols.values()),
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(
        df.withColumns({name: value for name, (value, _) in buckets.items()})
    )
    return bucketed_df.withColumns(
        {name: F.col(temp_cols[name]).cast("int") for name in buckets}
    ).drop(*temp_cols.values())


def _to_sortable_double(key: str) -> Column:
    """Cast the key to a double, preserving Spark's sort order: nulls first, and -0.0 equal to 0.0."""
    return F.expr(f"coalesce(double({key}) + 0D, double('-inf'))")


def sample_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    min_slices: int = 1,
) -> list[Boundary]:
    """Sample sorted boundaries on the SQL expressions ``keys``: one slice per task, and at least ``min_slices``.

    ``row_count`` may be an estimate. Boundaries use the shortest key prefix that splits up skewed values.
    ``max_slices`` bounds the size of the collected sample and of every table with a row per slice.
    """
    row_count = df.count() if row_count is None else row_count
    slice_count = min(
        max_slices(df.sparkSession),
        max(min_slices, task_count(df.sparkSession, row_count)),
    )
    fraction = min(
        1.0,
        max(_MIN_SAMPLED_KEYS, slice_count * _SAMPLED_KEYS_PER_SLICE)
        / max(row_count, 1),
    )
    sampled_rows = (
        df.select(*map(_to_sortable_double, keys))
        .sample(fraction=fraction, seed=SEED)
        .collect()
    )
    sample = sorted(tuple(key) for key in sampled_rows if all(map(math.isfinite, key)))
    if not sample:
        return []

    def breaks_ties(prefix_len: int) -> bool:
        return (
            max(Counter(key[:prefix_len] for key in sample).values())
            <= len(sample) / slice_count / 2
        )

    prefix_len = next(filter(breaks_ties, range(1, len(keys))), len(keys))
    boundaries = sorted(
        {
            sample[len(sample) * i // slice_count][:prefix_len]
            for i in range(1, slice_count)
        }
    )
    while (
        math.prod(
            len(_singleton_bucket_limits(values)) + 1 for values in zip(*boundaries)
        )
        > _MAX_EXACT_CODES
    ):
        boundaries = boundaries[1::2]
    return boundaries


def _singleton_bucket_limits(values: Sequence[float]) -> list[float]:
    """Return bucket limits that put each value in its own bucket."""
    return sorted(
        {
            limit
            for value in values
            for limit in (value, math.nextafter(value, math.inf))
        }
    )


def assign_slices(
    df: DataFrame, keys: Sequence[str], boundaries: Sequence[Boundary]
) -> DataFrame:
    """Add ``SLICE``: the number of sorted, distinct ``boundaries`` strictly less than the row's ``keys``.

    Each key is bucketized against its boundary values. The bucket indices form the digits of a mixed-radix code that
    preserves ordering relative to the boundaries, so bucketizing that code gives the slice without a join.
    """
    digits = {}
    code, boundary_codes = F.lit(0.0), [0] * len(boundaries)
    for index, (key, values) in enumerate(zip(keys, zip(*boundaries))):
        name, limits = f"_digit_{index}", _singleton_bucket_limits(values)
        digits[name], base = (_to_sortable_double(key), limits), len(limits) + 1
        code = code * base + F.col(name)
        boundary_codes = [
            acc * base + bisect.bisect_right(limits, value)
            for acc, value in zip(boundary_codes, values)
        ]
    bucketed_df = bucketize(df, digits) if boundaries else df
    return bucketize(
        bucketed_df, {SLICE: (code, [boundary + 0.5 for boundary in boundary_codes])}
    ).drop(*digits)
