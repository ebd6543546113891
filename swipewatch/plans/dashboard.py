"""Jobs that feed the analyst dashboard."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics import dashboard, evaluation
from swipewatch.plans.evaluation import model_full_report, read_scored
from swipewatch.plans.thresholds import optimal_thresholds, threshold_sweep_200
from swipewatch.sources.tables import read_table, read_transactions

__all__ = [
    "dashboard_threshold_readout",
    "dashboard_cost_curves",
    "dashboard_model_comparison",
    "dashboard_imbalance_tradeoff",
    "dashboard_confusion_grid",
    "dashboard_business_impact",
    "dashboard_fraud_patterns",
    "dashboard_amount_histogram",
]


def dashboard_threshold_readout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return key metrics for each request's model, threshold and costs, using the stored threshold sweeps."""
    sweeps = threshold_sweep_200(spark, data_dir, output_dir)
    return dashboard.threshold_metrics(
        read_table(spark, data_dir, "dashboard_requests"), sweeps
    )


def dashboard_cost_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return precision, recall, F1 and cost curves for each requested model and cost setting."""
    sweeps = threshold_sweep_200(spark, data_dir, output_dir)
    return dashboard.cost_curves(
        read_table(spark, data_dir, "dashboard_requests"), sweeps
    )


def dashboard_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all models at each requested cost setting, using the stored experiment log."""
    runs = read_table(spark, data_dir, "model_runs")
    experiments = model_full_report(spark, data_dir, output_dir).join(runs, "model")
    return dashboard.model_comparison(
        read_table(spark, data_dir, "dashboard_requests"), experiments
    )


def dashboard_imbalance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weighting, oversampling and undersampling against the baseline logistic regression."""
    runs = read_table(spark, data_dir, "model_runs")
    return dashboard.imbalance_tradeoff(
        evaluation.full_report(read_scored(spark, data_dir)).join(runs, "model")
    )


def dashboard_confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix heatmap cells for each model at its F1-optimal and minimum-cost thresholds."""
    return dashboard.confusion_grid(
        optimal_thresholds(spark, data_dir).drop("f1", "total_cost")
    )


def dashboard_business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses, savings and review workload for each model at its F1-optimal and minimum-cost thresholds."""
    return dashboard.business_impact(optimal_thresholds(spark, data_dir))


def dashboard_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates by hour, amount bucket and night/day, with the overall rate as a baseline."""
    return dashboard.fraud_panels(read_transactions(spark, data_dir))


def dashboard_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density histograms of fraudulent and legitimate amounts on a shared log scale."""
    return dashboard.log_amount_histogram(read_transactions(spark, data_dir))
