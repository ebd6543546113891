"""Feature standardisation using the population standard deviation; MLlib's scaler only supports the sample one."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.sources.tables import small_table


@dataclass(frozen=True)
class Scaling:
    """Scales each feature x to ``(x - center) / spread``, treating nulls as 0."""

    inputs: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaling":
        """Return a scaling that leaves values unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit means and standard deviations on training data. Constant features get spread 1 and scale to exactly 0."""
        return cls.pooled(compute_feature_stats(train_df, features), features)

    @classmethod
    def pooled(cls, feature_stats: pd.DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit by pooling the per-group statistics from ``compute_feature_stats``, without rescanning the data."""
        if feature_stats.empty:
            return cls.identity(features)
        centers, spreads = [], []
        for _, stats in feature_stats.groupby("input"):
            mean = np.average(stats["mean"], weights=stats["rows"])
            variance = np.average(
                stats["variance"] + (stats["mean"] - mean) ** 2, weights=stats["rows"]
            )
            is_constant = stats["low"].min() == stats["high"].max()
            centers.append(float(stats["low"].min() if is_constant else mean))
            spreads.append(
                1.0 if is_constant or variance == 0 else float(np.sqrt(variance))
            )
        return cls(tuple(features), tuple(centers), tuple(spreads))

    def expressions(self) -> list[str]:
        """Return the SQL expression for each scaled feature."""
        filled_exprs = [f"coalesce(double(`{name}`), 0D)" for name in self.inputs]
        return [
            (
                value
                if (center, spread) == (0, 1)
                else f"({value} - {center!r}D) / {spread!r}D"
            )
            for value, center, spread in zip(filled_exprs, self.centers, self.spreads)
        ]

    def vector(self) -> Column:
        """Return the scaled features as a single array column."""
        return F.expr(f"array({', '.join(self.expressions())})")

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value, placing the feature columns last."""
        other_cols = [
            f"`{column}`" for column in df.columns if column not in self.inputs
        ]
        return df.selectExpr(
            *other_cols,
            *[
                f"{sql} AS `{name}`"
                for name, sql in zip(self.inputs, self.expressions())
            ],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with ``feature``, ``center`` and ``spread``."""
        return small_table(
            spark, feature=self.inputs, center=self.centers, spread=self.spreads
        )


def compute_feature_stats(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> pd.DataFrame:
    """Compute ``rows``, ``mean``, ``variance``, ``low`` and ``high`` per group and feature index (``input``).

    Results are collected to the driver, so the number of groups must be small. Values are shifted by the first row
    before aggregation to avoid precision loss in features whose variance is small relative to their mean.
    """
    offsets = df.selectExpr(*Scaling.identity(features).expressions()).first()
    records = []
    if offsets is not None:
        shifted = array_to_vector(
            Scaling(tuple(features), tuple(offsets), (1.0,) * len(features)).vector()
        )
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            shifted
        )
        for *key, (count, *metrics) in df.groupBy(*group_cols).agg(summary).collect():
            for index, (offset, mean, variance, low, high) in enumerate(
                zip(offsets, *metrics)
            ):
                population_variance = variance * (count - 1) / count
                records.append(
                    (
                        *key,
                        index,
                        count,
                        offset + mean,
                        population_variance,
                        offset + low,
                        offset + high,
                    )
                )
    return pd.DataFrame(
        records,
        columns=[*group_cols, "input", "rows", "mean", "variance", "low", "high"],
    )
