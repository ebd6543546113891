"""Exploratory data analysis (EDA) reports that compute chart data from the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics import exploration
from swipewatch.functions.outcomes import is_fraud
from swipewatch.sources.tables import read_transactions

__all__ = [
    "eda_report",
    "eda_class_balance",
    "eda_amount_describe",
    "eda_amount_boxplot",
    "approx_amount_quantiles",
    "eda_amount_histograms",
    "eda_hourly_volume",
    "eda_feature_separation",
    "eda_top_feature_histograms",
    "eda_fraud_correlation",
    "eda_scatter_sample",
]


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class imbalance, amounts, peak hours and the ten most discriminative components in one row."""
    return exploration.overview(read_transactions(spark, data_dir))


def eda_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's row count and share to help decide how to handle class imbalance."""
    return exploration.class_balance(read_transactions(spark, data_dir))


def eda_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of amounts per class."""
    return exploration.describe_amounts(read_transactions(spark, data_dir))


def eda_amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of amounts per class."""
    return exploration.amount_boxplot(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine amount quantiles per class with a single-pass sketch, for setting bucket and rule cutoffs."""
    return exploration.approximate_amount_quantiles(read_transactions(spark, data_dir))


def eda_amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80-bin density histogram of amounts per class, plus a 50-bin histogram for fraud only."""
    return exploration.amount_histograms(read_transactions(spark, data_dir))


def eda_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legit volume, fraud volume and fraud rate for all 24 hours, and flag the peak hours."""
    return exploration.hourly_volume(read_transactions(spark, data_dir))


def eda_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 28 components by the absolute difference between their fraud and legit means."""
    return exploration.component_separation(read_transactions(spark, data_dir))


def eda_top_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the eight most discriminative components."""
    return exploration.component_histograms(read_transactions(spark, data_dir))


def eda_fraud_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the components and the amount for fraud transactions."""
    return exploration.correlations(
        read_transactions(spark, data_dir).filter(is_fraud())
    )


def eda_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all fraud rows and 3,000 random legit rows to scatter-plot the two most discriminative components."""
    return exploration.scatter_sample(read_transactions(spark, data_dir))
