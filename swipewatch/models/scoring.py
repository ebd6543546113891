"""Scoring with a logistic regression stored as a table, and the output schema for published predictions.

A *model table* has one row per feature: ``feature``, ``center``, ``spread`` and ``weight``. Scoring with it is a
single column expression, so it works for both batch and streaming DataFrames.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import clock, money
from swipewatch.functions.outcomes import SCORE_PLACES, flagged, logistic
from swipewatch.models.scaling import Scaling
from swipewatch.policy import DEFAULT_THRESHOLD, OPERATING_THRESHOLD
from swipewatch.sources.tables import COMPONENTS, small_table

log = logging.getLogger(__name__)

INTERCEPT = "intercept"

# Features that can be computed from a single transaction, without reference to other rows.
ROW_LEVEL_FEATURES = (*COMPONENTS, "amount_log", "is_night", "is_business_hours")


def build_model_table(
    spark: SparkSession, model: PipelineModel, scaling: Scaling
) -> DataFrame:
    """Convert a fitted logistic regression to a model table."""
    classifier = model.stages[-1]
    return small_table(
        spark,
        feature=[*scaling.inputs, INTERCEPT],
        center=[*scaling.centers, 0.0],
        spread=[*scaling.spreads, 1.0],
        weight=[*classifier.coefficients.toArray().tolist(), classifier.intercept],
    )


def with_row_level_features(df: DataFrame) -> DataFrame:
    """Add the ``ROW_LEVEL_FEATURES`` that are derived from time and amount."""
    return df.withColumns(
        {
            "amount_log": money.amount_log(),
            "is_night": clock.is_night(),
            "is_business_hours": clock.is_business_hours(),
        }
    )


def predict_probability(
    model_table: DataFrame, features: tuple[str, ...] = ROW_LEVEL_FEATURES
) -> Column:
    """Build the fraud probability expression from a model table, treating null features as 0.

    Only ``features`` and the intercept are used. Any other features in the table are skipped with a warning.
    """
    rows, terms = sorted(model_table.collect()), []
    ignored = [row.feature for row in rows if row.feature not in (*features, INTERCEPT)]
    if ignored:
        log.warning(
            "the model table names inputs that are not available and are left out: %s",
            ", ".join(ignored),
        )
    for row in (row for row in rows if row.feature not in ignored):
        value = (
            "1D"
            if row.feature == INTERCEPT
            else f"coalesce(double(`{row.feature}`), 0D)"
        )
        terms.append(f"{row.weight!r}D * ({value} - {row.center!r}D) / {row.spread!r}D")
    return logistic(terms)


def predictions(
    scored_df: DataFrame, optimal_threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Build the predictions table from transactions with ``split``, unrounded ``fraud_prob`` and optional ``model``."""
    return scored_df.select(
        "id",
        "time_seconds",
        clock.hour_of_day().alias("hour_of_day"),
        "amount",
        money.amount_bucket().alias("amount_bucket"),
        clock.is_night().alias("is_night"),
        "class",
        "split",
        *(["model"] if "model" in scored_df.columns else []),
        F.round("fraud_prob", SCORE_PLACES).alias("fraud_prob"),
        flagged(DEFAULT_THRESHOLD).cast("int").alias("pred_05"),
        flagged(optimal_threshold).cast("int").alias("pred_optimal"),
    )
