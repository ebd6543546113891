"""Walk-forward backtesting: each day is scored by a model trained only on earlier days."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.analytics.evaluation import performance_by
from swipewatch.functions import clock
from swipewatch.functions.outcomes import CONFUSION_CELLS, class_counts, logistic
from swipewatch.models import learners
from swipewatch.models.dataset import ClassCounts
from swipewatch.models.scaling import Scaling, compute_feature_stats
from swipewatch.operators.balance import spread
from swipewatch.operators.lookup import Lookup
from swipewatch.policy import DEFAULT_COSTS, Costs
from swipewatch.session import WIDE_ROW_SETTINGS, run_concurrently, preferring
from swipewatch.sources.tables import COMPONENTS

# One model per day. The logit is the intercept plus slope * (x - center) for each raw feature x.
_DAILY_MODEL_SCHEMA = pa.schema(
    {
        "day": pa.int32(),
        "train_rows": pa.int64(),
        "train_fraud": pa.int64(),
        "intercept": pa.float64(),
        "centers": pa.list_(pa.float64()),
        "slopes": pa.list_(pa.float64()),
    }
)


def _trainable_days(df: DataFrame) -> dict[int, ClassCounts]:
    """Map each day to the class counts of all earlier days, skipping days whose history lacks either class."""
    counts_by_day, cumulative = {}, ClassCounts()
    for day, fraud_count, legit_count in sorted(
        df.groupBy("day").agg(*class_counts()).dropna().collect()
    ):
        if cumulative.has_both:
            counts_by_day[day] = cumulative
        cumulative = ClassCounts(
            cumulative.fraud + fraud_count, cumulative.legit + legit_count
        )
    return counts_by_day


def _fit_daily_models(
    df: DataFrame, feature_cols: Sequence[str], learner: learners.Logistic
) -> Lookup:
    """Compute all scaling statistics in one pass, then fit the daily models concurrently, each on earlier days only."""
    spark = df.sparkSession
    counts_by_day, feature_stats = run_concurrently(
        spark,
        lambda: _trainable_days(df),
        lambda: compute_feature_stats(df, feature_cols, ["day"]),
    )

    def fit_for_day(day: int, counts: ClassCounts) -> dict:
        scaling = Scaling.pooled(
            feature_stats[feature_stats["day"] < day], feature_cols
        )
        train_df = df.filter(F.col("time_seconds") < float(day * clock.DAY))
        points = train_df.select("id", "class", scaling.vector().alias("vector"))
        model = learners.fit(
            learner, points, counts, learner.class_weights(counts), scaling
        ).stages[-1]
        return {
            "day": day,
            "train_rows": counts.total,
            "train_fraud": counts.fraud,
            "intercept": model.intercept,
            "centers": scaling.centers,
            "slopes": model.coefficients.toArray() / scaling.spreads,
        }

    models = run_concurrently(
        spark,
        *[partial(fit_for_day, day, counts) for day, counts in counts_by_day.items()],
    )
    models_df = spark.createDataFrame(pa.Table.from_pylist(models, _DAILY_MODEL_SCHEMA))
    return Lookup(
        models_df, ["day"], len(counts_by_day), extra_bytes=16 * len(feature_cols) + 64
    )


def walk_forward(
    transactions: DataFrame,
    feature_cols: Sequence[str] = COMPONENTS,
    learner: learners.Logistic | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return daily PR-AUC, confusion counts and cost of a class-weighted logistic regression fitted on all prior days.

    The daily coefficients form a small lookup table, so all days are scored and evaluated in one pass.
    """
    input_df = spread(
        transactions.selectExpr("id", "time_seconds", "class", *feature_cols),
        "id",
        reused=True,
    )
    df = input_df.withColumn("day", clock.period(clock.DAY))
    terms = [
        f"slopes[{i}] * ({x} - centers[{i}])"
        for i, x in enumerate(Scaling.identity(feature_cols).expressions())
    ]
    with preferring(df.sparkSession, WIDE_ROW_SETTINGS):
        models = _fit_daily_models(df, feature_cols, learner or learners.Logistic())
    scored = models.attach(df, spread_by="id", how="inner").withColumn(
        "fraud_prob", logistic(["intercept", *terms])
    )
    return (
        performance_by(scored, ["day", "train_rows", "train_fraud"], costs)
        .withColumnsRenamed({"scored_rows": "test_rows", "fraud_count": "test_fraud"})
        .select(
            "day",
            "train_rows",
            "train_fraud",
            "test_rows",
            "test_fraud",
            "pr_auc",
            *CONFUSION_CELLS,
            "total_cost",
        )
        .orderBy("day")
    )
