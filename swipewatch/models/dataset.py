"""The 39 model features, split chronologically and materialized once for reuse across training passes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.analytics.features import (
    CLOCK_FEATURES,
    DOCUMENTED,
    WINDOW_FEATURES,
    build_feature_variant,
)
from swipewatch.functions.outcomes import class_counts
from swipewatch.models.scaling import Scaling
from swipewatch.models.split import TEST, TRAIN, is_in_train_split, split_name
from swipewatch.session import run_concurrently
from swipewatch.sources.tables import COMPONENTS
from swipewatch.sources.workspace import materialize

log = logging.getLogger(__name__)

MODEL_INPUTS = (
    *COMPONENTS,
    "amount_log",
    "amount_zscore",
    "amount_percentile",
    *CLOCK_FEATURES,
    *WINDOW_FEATURES,
    "seconds_since_last_txn",
)


class ClassCounts(NamedTuple):
    """Row counts per class."""

    fraud: int = 0
    legit: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count the rows of each class in a DataFrame."""
        return cls(*df.agg(*class_counts()).first())

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.fraud + self.legit

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.fraud > 0 and self.legit > 0

    def __str__(self) -> str:
        return f"{self.total} rows, {self.fraud} fraud ({self.fraud / max(self.total, 1):.3%})"


@dataclass(frozen=True)
class Dataset:
    """A train/test dataset of ``id``, ``time_seconds``, ``class``, ``split`` and the features as non-null doubles.

    ``scaling`` standardises the features using training statistics only. ``feature_form`` names the feature variant.
    """

    rows: DataFrame
    scaling: Scaling
    train_counts: ClassCounts
    test_counts: ClassCounts
    feature_form: str = DOCUMENTED

    @classmethod
    def from_transactions(
        cls,
        transactions: DataFrame,
        feature_form: str = DOCUMENTED,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "Dataset":
        """Compute features over all transactions, then split into training and test sets."""
        features, is_train = run_concurrently(
            transactions.sparkSession,
            lambda: build_feature_variant(transactions, feature_form),
            lambda: is_in_train_split(transactions),
        )
        return replace(
            cls.from_features(features, is_train=is_train, store=store),
            feature_form=feature_form,
        )

    @classmethod
    def from_features(
        cls,
        features: DataFrame,
        feature_cols: Sequence[str] = MODEL_INPUTS,
        is_train: Column | None = None,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "Dataset":
        """Split a feature table, 80/20 chronologically by default, and persist its rows with ``store``."""
        split = split_name(
            is_in_train_split(features) if is_train is None else is_train
        )
        selected = features.withColumn("split", split).selectExpr(
            "id", "time_seconds", "class", "split", *feature_cols
        )
        df = store(Scaling.identity(feature_cols).apply(selected))
        scaling, count_rows = run_concurrently(
            df.sparkSession,
            lambda: Scaling.fit(df.filter(F.col("split") == TRAIN), feature_cols),
            lambda: df.groupBy("split").agg(*class_counts()).collect(),
        )
        counts = {
            name: ClassCounts(fraud_count, legit_count)
            for name, fraud_count, legit_count in count_rows
        }
        dataset = cls(
            df,
            scaling,
            counts.get(TRAIN, ClassCounts()),
            counts.get(TEST, ClassCounts()),
        )
        log.info("train: %s; test: %s", dataset.train_counts, dataset.test_counts)
        return dataset

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature column names, in feature vector order."""
        return self.scaling.inputs

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(F.col("split") == TEST)

    def train_points(self, scaling: Scaling | None = None) -> DataFrame:
        """Return the training set as ``id``, ``class`` and ``vector``, standardised unless ``scaling`` overrides it."""
        return self.train.select(
            "id", "class", (scaling or self.scaling).vector().alias("vector")
        )
