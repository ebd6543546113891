"""Model evaluation metrics and error analysis.

Reports take *scored rows*: ``model``, ``id``, ``fraud_prob``, ``class``, ``amount`` and ``time_seconds``, as produced
by ``scored_rows`` from a score log or by ``held_out`` from a predictions table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import clock, money, outcomes
from swipewatch.functions.outcomes import (
    CONFUSION_CELLS,
    Threshold,
    flagged,
    is_fraud,
    is_legit,
)
from swipewatch.functions.rounding import percent, round_with_tolerance
from swipewatch.operators import curves
from swipewatch.policy import (
    BLOCK_THRESHOLD,
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    OPERATING_THRESHOLD,
    Costs,
)
from swipewatch.sources.workspace import materialize

PERIOD_SECONDS = 6 * clock.HOUR
# The columns of a predictions table that flag a row at the default and at the operating threshold.
STORED_DECISIONS = ("pred_05", "pred_optimal")

_CELL_NAMES = {
    "tp": "true_positives",
    "fp": "false_positives",
    "fn": "false_negatives",
    "tn": "true_negatives",
}
# Widens PR-AUC bounds just enough to cover floating-point summation error.
_SUMMATION_TOLERANCE = 1e-12


def scored_rows(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join a score log to its transactions, dropping failed scores, duplicates from retried writes and unmatched ids.

    The log covers only recent history, so filtering on its minimum id lets the scan skip older transactions. It is
    shuffled once: scores are deduplicated into a set per id (one per model), and the join reuses that partitioning.
    """
    scores_by_id = scores.filter(F.col("fraud_prob").isNotNull()).groupBy(
        F.col("txn_id").alias("id")
    )
    recent_txns = transactions.filter(
        F.col("id") >= scores.agg(F.min("txn_id")).scalar()
    )
    joined = scores_by_id.agg(
        F.collect_set(F.struct("model", "fraud_prob")).alias("scores")
    ).join(recent_txns, "id")
    return joined.select("id", F.inline("scores"), "class", "amount", "time_seconds")


def held_out(predictions: DataFrame, model: str = "saved_model") -> DataFrame:
    """Return the test split as scored rows with stored decisions, using ``model`` if there is no model column."""
    with_model = (
        predictions
        if "model" in predictions.columns
        else predictions.withColumn("model", F.lit(model))
    )
    columns = (
        "id",
        "model",
        "fraud_prob",
        "class",
        "amount",
        "time_seconds",
        *STORED_DECISIONS,
    )
    return with_model.filter(F.col("split") == "test").select(*columns)


def confusion_at(
    scored: DataFrame, threshold: Threshold, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, unrounded ``f1`` and ``total_cost`` per model at the given threshold."""
    matrix = scored.groupBy("model").agg(*outcomes.confusion_counts(flagged(threshold)))
    return matrix.withColumns(
        {"f1": outcomes.f1(), "total_cost": outcomes.total_cost(*costs)}
    )


def confusion_report(scored: DataFrame, threshold: Threshold) -> DataFrame:
    """Return each model's confusion matrix with precision, recall and false-positive rate as percentages."""
    return confusion_at(scored, threshold).select(
        "model",
        *[F.col(cell).alias(name) for cell, name in _CELL_NAMES.items()],
        outcomes.precision_pct(2).alias("precision_pct"),
        outcomes.recall_pct(2).alias("recall_pct"),
        percent(F.col("fp"), F.col("fp") + F.col("tn"), 4).alias(
            "false_positive_rate_pct"
        ),
    )


def detection_aggregates(pred_default: Column, pred_optimal: Column) -> list[Column]:
    """Return aggregate expressions for row and fraud counts, and each prediction's true positives and recall."""
    fraud_count = F.count_if(is_fraud())
    tp_counts = {
        "caught_05": F.count_if(is_fraud() & pred_default),
        "caught_optimal": F.count_if(is_fraud() & pred_optimal),
    }
    return [
        F.count("*").alias("scored_rows"),
        fraud_count.alias("test_fraud"),
        *[count.alias(name) for name, count in tp_counts.items()],
        *[
            percent(count, fraud_count, 1).alias(f"{name}_pct")
            for name, count in tp_counts.items()
        ],
    ]


def frauds_caught(
    scored: DataFrame, optimal_threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute true positives and recall per model at the default and operating thresholds."""
    return scored.groupBy("model").agg(
        *detection_aggregates(flagged(DEFAULT_THRESHOLD), flagged(optimal_threshold))
    )


def _pct_at_night() -> Column:
    return percent(F.sum(clock.is_night()), F.count("*"), 1).alias("pct_at_night")


def false_alerts_by_bucket(
    scored: DataFrame, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize false positives per model and amount tier: count, score statistics and mean amount."""
    false_positives = scored.filter(is_legit() & flagged(threshold))
    return false_positives.groupBy(
        "model", money.amount_bucket().alias("amount_bucket")
    ).agg(
        F.count("*").alias("legit_flagged"),
        outcomes.mean_score(4).alias("avg_model_score"),
        outcomes.rounded_score(F.min(outcomes.score_units()), 4).alias("min_score"),
        outcomes.rounded_score(F.max(outcomes.score_units()), 4).alias("max_score"),
        money.mean_amount().alias("avg_amount"),
    )


def false_negatives_by_bucket(
    scored: DataFrame, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize false negatives per model and amount tier: count, mean score, amounts and percentage at night."""
    false_negatives = scored.filter(is_fraud() & ~flagged(threshold))
    return false_negatives.groupBy(
        "model", money.amount_bucket().alias("amount_bucket")
    ).agg(
        F.count("*").alias("missed_fraud"),
        outcomes.mean_score(4).alias("avg_model_score"),
        money.mean_amount().alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        _pct_at_night(),
    )


def score_histogram(scored: DataFrame) -> DataFrame:
    """Count the rows of each class per model and score, rounded to the nearest 0.1."""
    bucket = (outcomes.nearest_score_step(10) / 10).cast("decimal(2,1)")
    fraud_count = F.count_if(is_fraud())
    total = F.count("*")
    return scored.groupBy("model", bucket.alias("score_bucket")).agg(
        fraud_count.alias("fraud_count"),
        F.count_if(is_legit()).alias("legit_count"),
        total.alias("total"),
        percent(fraud_count, total, 1).alias("pct_fraud_in_bucket"),
    )


def cost_comparison(
    scored: DataFrame,
    optimal_threshold: float = OPERATING_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
    decisions: Sequence[Threshold] | None = None,
) -> DataFrame:
    """Compute error cost and review workload per model at the default and operating thresholds in one pass.

    ``decisions`` may name two columns holding precomputed flags for these thresholds.
    """
    labels = (
        f"{DEFAULT_THRESHOLD:.2f} (default)",
        f"{optimal_threshold:.2f} (F1-optimal)",
    )
    thresholds = dict(zip(labels, decisions or (DEFAULT_THRESHOLD, optimal_threshold)))
    matrices = [
        F.struct(
            F.lit(label).alias("threshold"),
            *outcomes.confusion_counts(flagged(threshold)),
        )
        for label, threshold in thresholds.items()
    ]
    return (
        scored.groupBy("model")
        .agg(F.array(*matrices).alias("matrices"))
        .select("model", F.inline("matrices"))
        .withColumns(
            {
                "flagged_for_review": outcomes.queue_size(),
                "pct_transactions_reviewed": percent(
                    outcomes.queue_size(), outcomes.row_total(), 3
                ),
                "total_cost_dollars": outcomes.total_cost(*costs),
                "fraud_recall_pct": outcomes.recall_pct(1),
            }
        )
    )


def high_confidence_profile(
    scored: DataFrame, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Summarize rows that score high enough to be blocked without review, per model and actual class."""
    return (
        scored.filter(flagged(threshold))
        .groupBy("model", outcomes.class_name().alias("actual_class"))
        .agg(
            F.count("*").alias("txn_count"),
            outcomes.mean_score(4).alias("avg_score"),
            money.mean_amount().alias("avg_amount"),
            _pct_at_night(),
        )
    )


def rule_overlap(
    scored: DataFrame, rule_flag: Column, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count rows flagged by the rule only, the model only, both or neither, per model and class."""
    model_flag = flagged(threshold)
    return scored.groupBy("model", "class").agg(
        F.count_if(rule_flag & model_flag).alias("both_flag"),
        F.count_if(rule_flag & ~model_flag).alias("rule_only"),
        F.count_if(~rule_flag & model_flag).alias("model_only"),
        F.count_if(~rule_flag & ~model_flag).alias("neither"),
    )


def pr_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact, unrounded PR-AUC per model. Unlike ROC-AUC, it is not inflated by the many easy negatives."""
    metrics = curves.compute_ranking_metrics(
        curves.count_by_score(scored, ["model"]), ["model"]
    )
    return metrics.select(
        "model", "scored_rows", "fraud_count", "distinct_scores", "pr_auc"
    )


def estimated_pr_auc(scored: DataFrame, max_error: float = 0.01) -> DataFrame:
    """Estimate PR-AUC per model to within ``max_error``, with bounds containing the estimate and the exact value.

    One binned pass is usually enough. Models with scores too concentrated for the bins fall back to exact computation.
    """
    low = F.col("pr_auc_low")
    high = F.col("pr_auc_high")
    bounds = materialize(curves.compute_pr_auc_bounds(scored, ["model"]))
    needs_exact = high - low >= 2 * max_error
    if not bounds.filter(needs_exact).isEmpty():
        exact = pr_auc(scored.join(bounds.filter(needs_exact), "model", "left_semi"))
        exact_bounds = exact.withColumns(
            {"pr_auc_low": F.col("pr_auc"), "pr_auc_high": F.col("pr_auc")}
        )
        bounds = bounds.filter(~needs_exact).union(exact_bounds.select(bounds.columns))
    return bounds.select(
        "model",
        "scored_rows",
        "fraud_count",
        ((low + high) / 2).alias("pr_auc"),
        F.greatest(low - _SUMMATION_TOLERANCE, F.lit(0.0)).alias("pr_auc_low"),
        F.least(high + _SUMMATION_TOLERANCE, F.lit(1.0)).alias("pr_auc_high"),
    )


def performance_by(
    scored: DataFrame, keys: Sequence[str], costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute PR-AUC, plus the confusion matrix and cost at the default threshold, grouped by ``keys``."""
    metrics = curves.compute_ranking_metrics(curves.count_by_score(scored, keys), keys)
    return metrics.drop("distinct_scores").withColumn(
        "total_cost", outcomes.total_cost(*costs)
    )


def performance_over_time(scored: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Run ``performance_by`` per model and six-hour period to track model degradation."""
    return performance_by(
        scored.withColumn("period_6hr", clock.period(PERIOD_SECONDS)),
        ["model", "period_6hr"],
        costs,
    )


def report_from_levels(
    score_counts: DataFrame, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Build the ``full_report`` output from per-model ``count_by_score`` results."""
    cost = outcomes.total_cost(*costs)
    default_metrics = curves.compute_ranking_metrics(score_counts, ["model"]).select(
        "model",
        round_with_tolerance(F.col("pr_auc"), 4).alias("pr_auc"),
        outcomes.f1(4).alias("f1_at_05"),
        cost.alias("cost_at_05"),
        *[F.col(cell).alias(f"{cell}_default") for cell in CONFUSION_CELLS],
    )
    optimal_points = (
        curves.confusion_curve(score_counts, ["model"], curves.SWEEP_GRID)
        .groupBy("model")
        .agg(
            curves.min_loss_point(-outcomes.f1()).alias("best_f1"),
            curves.min_loss_point(cost).alias("cheapest"),
        )
        .select("model", "best_f1.*", "cheapest")
    )
    return default_metrics.join(optimal_points, "model").select(
        "model",
        "pr_auc",
        "f1_at_05",
        outcomes.f1(4).alias("f1_optimal"),
        F.col("threshold").alias("optimal_threshold"),
        "cost_at_05",
        cost.alias("cost_at_optimal_t"),
        F.col("cheapest.loss").alias("min_cost"),
        F.col("cheapest.threshold").alias("cost_opt_threshold"),
        *[f"{cell}_default" for cell in CONFUSION_CELLS],
        *[F.col(cell).alias(f"{cell}_optimal") for cell in CONFUSION_CELLS],
        F.lit(costs.missed_fraud).alias("fn_cost"),
        F.lit(costs.false_alert).alias("fp_cost"),
    )


def full_report(scored: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Report PR-AUC per model, with F1, cost and confusion counts at default, F1-optimal and min-cost thresholds."""
    return report_from_levels(curves.count_by_score(scored, ["model"]), costs)


def best_model(
    scored: DataFrame, runs: DataFrame, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return the run with the highest PR-AUC rounded to four decimals, breaking ties by earliest run."""
    candidates = (
        pr_auc(scored)
        .withColumn("pr_auc", round_with_tolerance(F.col("pr_auc"), 4))
        .join(runs, "model")
    )
    return (
        candidates.orderBy(F.desc("pr_auc"), "run_order", "model")
        .limit(1)
        .select(
            F.col("model").alias("best_model"),
            "imbalance",
            "pr_auc",
            F.lit(costs.missed_fraud).alias("fn_cost"),
            F.lit(costs.false_alert).alias("fp_cost"),
        )
    )
