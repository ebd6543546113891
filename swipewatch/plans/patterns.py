"""Fraud-pattern reports on the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.analytics import card_abuse, patterns
from swipewatch.sources.tables import read_table, read_transactions

__all__ = [
    "fraud_summary",
    "fraud_rate_by_hour",
    "fraud_rate_by_amount_bucket",
    "fraud_night_versus_day",
    "fraud_by_local_hour",
    "fraud_by_amount_decile",
    "fraud_hourly_timeline",
    "fraud_bursts",
    "night_high_amount_rule",
    "anomaly_rule_benchmark",
    "card_testing_runs",
    "probe_then_cash_out",
    "card_takeover_spikes",
]


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline metrics for the other reports: counts, fraud rate, mean amounts and total fraud amount."""
    return patterns.summary(read_transactions(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud rate by hour of day, with a three-hour rolling average to show when fraud peaks."""
    return patterns.rate_by_hour(read_transactions(spark, data_dir))


def fraud_rate_by_amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, fraud rate and total fraud amount for the micro, small, medium and large amount buckets."""
    return patterns.rate_by_bucket(read_transactions(spark, data_dir))


def fraud_night_versus_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare night and day transactions by volume, fraud rate and total fraud amount."""
    return patterns.night_versus_day(read_transactions(spark, data_dir))


def fraud_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by the cardholder's local hour. Cards with an unknown time zone fall under hour -1."""
    return patterns.rate_by_local_hour(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "cards")
    )


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by amount decile, numbered from the smallest amounts to the largest."""
    return patterns.rate_by_decile(read_transactions(spark, data_dir))


def fraud_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fraud counts for the full history, with a two-hour rolling count to reveal coordinated attacks."""
    return patterns.with_rolling_fraud_count(
        patterns.hourly_counts(read_transactions(spark, data_dir))
    )


def fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 ten-minute windows by fraud rate, among those with at least two fraudulent transactions."""
    return patterns.top_bursts(read_transactions(spark, data_dir))


def night_high_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a rule that flags night transactions in the top 5% of amounts, as a baseline for the models."""
    return patterns.night_high_amount_rule(read_transactions(spark, data_dir))


def anomaly_rule_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and cost for six heuristics on z-score, hourly ratio, micro amounts and night hours."""
    return patterns.anomaly_rules(read_transactions(spark, data_dir))


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect automated card testing: runs of three or more micro charges on a card, at most a minute apart."""
    return card_abuse.find_micro_charge_runs(read_transactions(spark, data_dir))


def probe_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions of $100 or more made within an hour after a micro charge on the same card."""
    return card_abuse.find_cash_outs_after_probes(read_transactions(spark, data_dir))


def card_takeover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible takeovers: days when a card has at least ten transactions and five times its daily average."""
    return card_abuse.find_usage_spikes(read_transactions(spark, data_dir))
