"""Exact ranks, quantiles and histograms. Rows are pre-aggregated to counts, so duplicate values add no cost."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.money import cents
from swipewatch.operators.ordering import with_window_aggregates


def count_by_amount(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and distinct amount, returning the amount as ``cents`` and the count as ``rows``."""
    return df.groupBy(*group_cols, cents().alias("cents")).agg(
        F.count("*").alias("rows")
    )


def rank_amounts(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank ``count_by_amount`` output per group, adding ``rows_below`` (rows with a smaller amount) and ``group_rows``.

    Amounts are bucketed by cube root, so buckets widen as amounts get sparser. The decimal(12,2) range yields at most
    10,000 buckets per group, so ``group_cols`` must have low cardinality (e.g. class or hour of day).
    """
    row_count = F.col("rows")
    ranked_df = with_window_aggregates(
        counts_df,
        ["cents"],
        {"rows_below": row_count},
        group=group_cols,
        overall={"group_rows": row_count},
        slice_of=F.floor(F.cbrt("cents")),
    )
    return ranked_df.withColumn("rows_below", F.col("rows_below") - row_count)


def build_amount_distribution(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count and rank the distinct amounts in ``df``."""
    return rank_amounts(count_by_amount(df, group_cols), group_cols)


def percent_rank() -> Column:
    """Return the fraction of the group's other rows that are below a ranked amount, or 0 for a single-row group."""
    return F.col("rows_below") / F.greatest(F.col("group_rows") - 1, F.lit(1))


def percent_rank_at_least(cutoff: Fraction) -> Column:
    """Check whether a ranked amount's ``percent_rank`` is at least ``cutoff``, using exact integer arithmetic."""
    return (
        F.col("rows_below") * cutoff.denominator
        >= F.greatest(F.col("group_rows") - 1, F.lit(1)) * cutoff.numerator
    )


def average_rank_fraction() -> Column:
    """Return the average 1-based rank of the rows tied at an amount, divided by the group's row count."""
    return (F.col("rows_below") + (F.col("rows") + 1) / 2) / F.col("group_rows")


def quantile_cents(p: float) -> Column:
    """Aggregate a group's ranked amounts to the exact quantile, interpolating linearly between adjacent rows."""
    position = (F.col("group_rows") - 1) * p

    def cents_at(index: Column) -> Column:
        return F.max(F.when(F.col("rows_below") <= index, F.col("cents")))

    low = cents_at(F.floor(position))
    high = cents_at(F.ceil(position))
    return low + (high - low) * F.max(position % 1)


def value_ranges(
    df: DataFrame, series_cols: Sequence[str], padding: float
) -> DataFrame:
    """Return the min (``low``) and max (``high``) of ``x`` per series, each extended by ``padding`` if they are equal."""
    low, high = F.min("x"), F.max("x")
    margin = F.when(low == high, padding).otherwise(0)
    return df.groupBy(*series_cols).agg(
        (low - margin).alias("low"), (high + margin).alias("high")
    )


def histogram(
    df: DataFrame, series_cols: Sequence[str], num_bins: Column, bin_index: Column
) -> DataFrame:
    """Build a histogram per series, including empty bins, with columns ``bin``, ``txn_count`` and ``series_rows``.

    ``bin_index`` is each value's 0-based bin; values at the upper edge of the range fall into the last bin.
    """
    counts_df = df.groupBy(
        *series_cols, F.least(bin_index, num_bins - 1).cast("int").alias("bin")
    ).count()
    series_df = counts_df.groupBy(*series_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("series_rows"),
    )
    return (
        series_df.withColumn("bin", F.explode(F.sequence(F.lit(0), num_bins - 1)))
        .withColumn(
            "txn_count", F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
        )
        .drop("counts")
    )
