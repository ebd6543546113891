"""Evaluation reports on the scores that trained models logged for their holdout period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analytics import evaluation, patterns
from swipewatch.functions.outcomes import flagged
from swipewatch.policy import (
    BLOCK_THRESHOLD,
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    OPERATING_THRESHOLD,
    Costs,
)
from swipewatch.sources import files
from swipewatch.sources.results import Results
from swipewatch.sources.tables import PREDICTION_FOLDER, read_table, read_transactions
from swipewatch.sources.workspace import output_folder

__all__ = [
    "score_verification",
    "confusion_at_default",
    "confusion_at_optimal",
    "false_positives_by_bucket",
    "missed_fraud_by_bucket",
    "score_distribution",
    "cost_default_versus_optimal",
    "high_confidence_predictions",
    "average_precision",
    "approx_average_precision",
    "model_performance_over_time",
    "rule_versus_model",
    "model_full_report",
    "select_best_model",
]


def read_scored(
    spark: SparkSession, data_dir: str, min_score: float | None = None
) -> DataFrame:
    """Read the deduplicated model scores, joined with each transaction's label, amount and time.

    A scoring job's output folder has no score log, so the test rows of its published predictions are used instead.
    Reports that only need flagged rows can pass ``min_score`` to filter out lower scores at scan time.
    """
    predicate = F.lit(True) if min_score is None else flagged(min_score)
    predictions_path = f"{data_dir}/{PREDICTION_FOLDER}"
    if not files.exists(spark, f"{data_dir}/model_scores.parquet") and files.exists(
        spark, predictions_path
    ):
        return evaluation.held_out(spark.read.parquet(predictions_path)).filter(
            predicate
        )
    scores = read_table(spark, data_dir, "model_scores").filter(predicate)
    return evaluation.scored_rows(scores, read_transactions(spark, data_dir))


def score_verification(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Count the holdout frauds each model detects at the default and operating thresholds."""
    return evaluation.frauds_caught(read_scored(spark, data_dir), threshold)


def confusion_at_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and false positive rate at a threshold of 0.50."""
    return evaluation.confusion_report(read_scored(spark, data_dir), DEFAULT_THRESHOLD)


def confusion_at_optimal(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at the operating threshold (0.46 by default)."""
    report = evaluation.confusion_report(read_scored(spark, data_dir), threshold)
    return report.drop("false_positive_rate_pct")


def false_positives_by_bucket(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize each model's false positives by amount bucket, highest count first."""
    false_positives = evaluation.false_alerts_by_bucket(
        read_scored(spark, data_dir, threshold), threshold
    )
    return false_positives.orderBy("model", F.desc("legit_flagged"))


def missed_fraud_by_bucket(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize each model's false negatives by amount bucket, highest count first."""
    return evaluation.false_negatives_by_bucket(
        read_scored(spark, data_dir), threshold
    ).orderBy("model", F.desc("missed_fraud"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and legit transactions per model and 0.1-wide score bucket to show class separation."""
    return evaluation.score_histogram(read_scored(spark, data_dir)).orderBy(
        "model", "score_bucket"
    )


def cost_default_versus_optimal(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OPERATING_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Compare each model's error cost in dollars and review volume at 0.50 and ``threshold`` (0.46 by default)."""
    return evaluation.cost_comparison(read_scored(spark, data_dir), threshold, costs)


def high_confidence_predictions(
    spark: SparkSession, data_dir: str, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Profile scores at or above ``threshold`` (0.9 by default) by model and actual class to assess auto-blocking."""
    profile = evaluation.high_confidence_profile(
        read_scored(spark, data_dir, threshold), threshold
    )
    return profile.orderBy("model", "actual_class")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact PR-AUC."""
    return evaluation.pr_auc(read_scored(spark, data_dir))


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's PR-AUC to within 0.01, with guaranteed bounds, from a fixed number of score bins."""
    return evaluation.estimated_pr_auc(read_scored(spark, data_dir))


def model_performance_over_time(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's PR-AUC, errors and cost per six-hour window to detect model drift."""
    return evaluation.performance_over_time(read_scored(spark, data_dir), costs)


def rule_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions flagged by the model only, the nighttime high-amount rule only, both or neither, per model."""
    rule_flags = patterns.night_high_amount_flag(read_transactions(spark, data_dir))
    return evaluation.rule_overlap(read_scored(spark, data_dir), rule_flags)


def model_full_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Write each model's full evaluation report to the CSV experiment log."""
    result_store = Results(spark, output_folder(spark, "results", output_dir))
    return result_store.write_log(
        evaluation.full_report(read_scored(spark, data_dir), costs)
    )


def select_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the model with the highest PR-AUC and write its deployment metadata as JSON."""
    result_store = Results(spark, output_folder(spark, "results", output_dir))
    runs = read_table(spark, data_dir, "model_runs")
    return result_store.write_metadata(
        evaluation.best_model(read_scored(spark, data_dir), runs)
    )
