"""Feature drift between a model's training data and new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.ordering import with_window_aggregates
from swipewatch.sources.tables import COMPONENTS, small_table
from swipewatch.sources.workspace import materialize

MONITORED_FEATURES = (*COMPONENTS, "amount")

_SETS = ("train", "new")


def measure_feature_drift(
    train: DataFrame, new: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Return each feature's exact Kolmogorov-Smirnov distance and per-dataset non-null count, null count and mean.

    A mean is null if its dataset has no non-null values; ``ks_distance`` is null if either has none. Value counts are
    aggregated before the shuffle and cumulative sums are computed in slices, so no task sorts an entire feature.
    """
    values = F.expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")
    train_values, new_values = (
        df.select(F.lit(name).alias("set"), F.posexplode(values).alias("number", "x"))
        for name, df in zip(_SETS, (train, new))
    )
    count_exprs = [F.count_if(F.col("set") == name).alias(name) for name in _SETS]
    value_counts = materialize(
        train_values.union(new_values).groupBy("number", "x").agg(*count_exprs)
    )

    non_null_counts = {
        name: F.when(F.isnotnull("x"), F.col(name)).otherwise(0) for name in _SETS
    }
    cumulative_counts = with_window_aggregates(
        value_counts,
        ["x"],
        {f"{name}_so_far": non_null_counts[name] for name in _SETS},
        group=["number"],
        overall={f"{name}_total": non_null_counts[name] for name in _SETS},
    )
    train_cdf, new_cdf = (
        F.try_divide(f"{name}_so_far", f"{name}_total") for name in _SETS
    )
    stats = cumulative_counts.groupBy("number").agg(
        *[F.sum(non_null_counts[name]).alias(f"{name}_values") for name in _SETS],
        *[
            F.sum(F.col(name) - non_null_counts[name]).alias(f"{name}_nulls")
            for name in _SETS
        ],
        *[
            F.try_divide(
                F.sum(F.col("x") * F.col(name)), F.sum(non_null_counts[name])
            ).alias(f"{name}_mean")
            for name in _SETS
        ],
        F.max(F.abs(train_cdf - new_cdf)).alias("ks_distance"),
    )
    feature_names = small_table(
        train.sparkSession, number=range(len(features)), feature=features
    )
    fill_values = {
        f"{name}_{suffix}": 0 for name in _SETS for suffix in ("values", "nulls")
    }
    return (
        feature_names.join(stats, "number", "left")
        .fillna(fill_values)
        .orderBy("number")
        .drop("number")
    )
