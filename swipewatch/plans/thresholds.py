"""Reports for threshold selection and review queue capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import thresholds
from swipewatch.plans.evaluation import read_scored
from swipewatch.policy import (
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    OPERATING_THRESHOLD,
    Costs,
)
from swipewatch.sources.results import Results
from swipewatch.sources.workspace import output_folder

__all__ = [
    "threshold_sweep_10",
    "threshold_sweep_200",
    "optimal_thresholds",
    "break_even_thresholds",
    "night_day_thresholds",
    "false_positives_by_hour",
    "review_queue_composition",
    "score_percentile_table",
    "review_tiers",
]


def threshold_sweep_10(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's precision, recall, review queue size and cost at ten representative thresholds."""
    return thresholds.quick_sweep(read_scored(spark, data_dir), costs=costs).orderBy(
        "model", "threshold"
    )


def threshold_sweep_200(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Evaluate each model at 200 thresholds from 0.01 to 0.99 and write the results as CSV for the dashboard."""
    results = Results(spark, output_folder(spark, "results", output_dir))
    return results.write_sweeps(
        thresholds.sweep(read_scored(spark, data_dir), costs=costs)
    )


def optimal_thresholds(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's F1-optimal and minimum-cost thresholds, which usually differ."""
    return thresholds.optimal_points(read_scored(spark, data_dir), costs=costs)


def break_even_thresholds(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's ten lowest-cost thresholds, using its observed scores as candidates."""
    cutoffs = thresholds.min_cost_thresholds(read_scored(spark, data_dir), costs=costs)
    return cutoffs.orderBy("model", "total_cost", "threshold")


def night_day_thresholds(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's minimum-cost night and day thresholds, and the saving over a single shared threshold."""
    return thresholds.night_and_day_thresholds(
        read_scored(spark, data_dir), costs=costs
    )


def false_positives_by_hour(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count each model's false positives by hour of day, sorted by descending count."""
    false_positives = thresholds.false_alerts_by_hour(
        read_scored(spark, data_dir, threshold), threshold
    )
    return false_positives.orderBy("model", F.desc("legit_flagged"), "hour_of_day")


def review_queue_composition(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Break down each model's review queue at ``threshold`` by amount bucket and actual class."""
    queue = thresholds.review_queue(read_scored(spark, data_dir, threshold), threshold)
    return queue.orderBy("model", "amount_bucket", "actual")


def score_percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cutoffs and cumulative fraud counts for each model's top 20 score percentiles, for capacity planning."""
    return thresholds.percentile_table(read_scored(spark, data_dir)).orderBy(
        "model", "percentile"
    )


def review_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign review tiers by score rank: auto-block for the top 1%, expedited for the next 4%, normal for the rest."""
    return thresholds.assign_review_tiers(read_scored(spark, data_dir))
