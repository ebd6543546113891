"""All evaluation and threshold reports for a published predictions table, combined in long format."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.analytics import evaluation, thresholds
from swipewatch.policy import DEFAULT_COSTS, OPERATING_THRESHOLD, Costs


def all_reports(
    predictions: DataFrame,
    optimal_threshold: float = OPERATING_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return one ``value`` per ``report``, ``row_key`` and ``metric``, computed from a single model's test rows.

    Decision-based reports use the stored flags, which were set before the scores were rounded. ``optimal_threshold``
    is the threshold the table was published with and is only used as a row label.
    """
    scored_df = evaluation.held_out(predictions)
    default_flag_col, optimal_flag_col = flag_cols = evaluation.STORED_DECISIONS
    reports = {
        "confusion_at_default": (
            evaluation.confusion_report(scored_df, default_flag_col),
            [],
        ),
        "confusion_at_optimal": (
            evaluation.confusion_report(scored_df, optimal_flag_col).drop(
                "false_positive_rate_pct"
            ),
            [],
        ),
        "false_positives_by_bucket": (
            evaluation.false_alerts_by_bucket(scored_df, default_flag_col),
            ["amount_bucket"],
        ),
        "missed_fraud_by_bucket": (
            evaluation.false_negatives_by_bucket(scored_df, default_flag_col),
            ["amount_bucket"],
        ),
        "cost_default_versus_optimal": (
            evaluation.cost_comparison(scored_df, optimal_threshold, costs, flag_cols),
            ["threshold"],
        ),
        "false_positives_by_hour": (
            thresholds.false_alerts_by_hour(scored_df, default_flag_col),
            ["hour_of_day"],
        ),
        "review_queue_composition": (
            thresholds.review_queue(scored_df, optimal_flag_col),
            ["amount_bucket", "actual"],
        ),
        "score_distribution": (evaluation.score_histogram(scored_df), ["score_bucket"]),
        "high_confidence_predictions": (
            evaluation.high_confidence_profile(scored_df),
            ["actual_class"],
        ),
        "threshold_sweep_10": (
            thresholds.quick_sweep(scored_df, costs=costs),
            ["threshold"],
        ),
        "break_even_thresholds": (
            thresholds.min_cost_thresholds(scored_df, costs=costs),
            ["threshold"],
        ),
        "score_percentile_table": (
            thresholds.percentile_table(scored_df),
            ["percentile"],
        ),
    }
    return functools.reduce(
        DataFrame.union,
        (_unpivot_report(name, *report) for name, report in reports.items()),
    )


def _unpivot_report(
    name: str, report_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    metrics = [
        column for column in report_df.columns if column not in ("model", *key_cols)
    ]
    structs = [
        F.struct(
            F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value")
        )
        for metric in metrics
    ]
    row_key = F.concat_ws("|", *key_cols) if key_cols else F.lit("all")
    return report_df.select(
        F.lit(name).alias("report"),
        row_key.alias("row_key"),
        F.inline(F.array(*structs)),
    )
