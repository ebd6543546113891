"""Data-skipping filters that restrict a scan of a large history table to the ranges a small batch affects."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 32


def find_covering_ranges(df: DataFrame, value: Column) -> list[tuple]:
    """Return a short sorted list of (low, high) ranges covering every ``value``. Outliers get separate ranges."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return []
    bucket = F.width_bucket(
        value.cast("double"), F.lit(float(low)), F.lit(float(high)), _MAX_RANGES - 1
    )
    return sorted(
        (start, end)
        for _, start, end in df.groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )


def in_ranges(
    column: str, ranges: Sequence[tuple], before: int = 0, after: int = 0
) -> Column:
    """Return a predicate matching any range, padded by ``before`` and ``after``. Supports Parquet pushdown."""
    predicates = (
        F.col(column).between(low - before, high + after) for low, high in ranges
    )
    return functools.reduce(operator.or_, predicates, F.lit(False))
