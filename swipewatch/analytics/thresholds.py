"""Decision threshold selection and its effect on cost and review workload.

Every function takes scored rows as described in ``evaluation``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import clock, money, outcomes
from swipewatch.functions.outcomes import (
    CONFUSION_CELLS,
    Threshold,
    flagged,
    null_to_zero,
)
from swipewatch.functions.rounding import percent, ratio
from swipewatch.operators import ordering
from swipewatch.operators.curves import (
    HUNDREDTHS_GRID,
    SWEEP_GRID,
    ThresholdGrid,
    to_unit_counts,
    min_loss_point,
    confusion_curve,
)
from swipewatch.policy import (
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    OPERATING_THRESHOLD,
    Costs,
)
from swipewatch.sources.workspace import materialize

# Default thresholds for ``quick_sweep``, in hundredths.
REPRESENTATIVE_THRESHOLDS = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90)

# Inclusive score percentile cutoff for each high-priority review tier.
AUTO_BLOCK_PERCENTILE = 1
EXPEDITED_PERCENTILE = 5


def sweep_from_score_counts(
    counts_df: DataFrame, costs: Costs = DEFAULT_COSTS, grid: ThresholdGrid = SWEEP_GRID
) -> DataFrame:
    """Compute ``sweep`` from counts per model and score."""
    return confusion_curve(counts_df, ["model"], grid).select(
        "model",
        "threshold",
        null_to_zero(ratio(F.col("tp"), outcomes.queue_size(), 4)).alias("precision"),
        null_to_zero(ratio(F.col("tp"), outcomes.fraud_total(), 4)).alias("recall"),
        outcomes.f1(4).alias("f1"),
        *CONFUSION_CELLS,
        outcomes.total_cost(*costs).alias("total_cost"),
        null_to_zero(outcomes.recall_pct(2)).alias("fraud_caught_pct"),
    )


def sweep(
    scored_df: DataFrame, costs: Costs = DEFAULT_COSTS, grid: ThresholdGrid = SWEEP_GRID
) -> DataFrame:
    """Return precision, recall, F1, confusion counts and cost per model and grid point. Undefined ratios are 0."""
    return sweep_from_score_counts(to_unit_counts(scored_df), costs, grid)


def quick_sweep(
    scored_df: DataFrame,
    hundredths: Sequence[int] = REPRESENTATIVE_THRESHOLDS,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return precision, recall, queue size and cost per model at selected thresholds. Undefined ratios are null."""
    curve_df = confusion_curve(to_unit_counts(scored_df), ["model"], HUNDREDTHS_GRID)
    return curve_df.filter(F.col("step").isin(*hundredths)).select(
        "model",
        "threshold",
        *CONFUSION_CELLS,
        outcomes.precision_pct(1).alias("precision_pct"),
        outcomes.recall_pct(1).alias("recall_pct"),
        outcomes.queue_size().alias("review_queue_size"),
        outcomes.total_cost(*costs).alias("total_cost_dollars"),
    )


def optimal_points(
    scored_df: DataFrame, costs: Costs = DEFAULT_COSTS, grid: ThresholdGrid = SWEEP_GRID
) -> DataFrame:
    """Return the optimal threshold and its metrics per model and ``objective`` (``f1`` or ``cost``)."""
    cost = outcomes.total_cost(*costs)
    objectives = F.create_map(
        F.lit("f1"), min_loss_point(-outcomes.f1()), F.lit("cost"), min_loss_point(cost)
    )
    return (
        confusion_curve(to_unit_counts(scored_df), ["model"], grid)
        .groupBy("model")
        .agg(objectives.alias("points"))
        .select("model", F.explode("points").alias("objective", "point"))
        .select("model", "objective", "point.*")
        .select(
            "model",
            "objective",
            "threshold",
            *CONFUSION_CELLS,
            outcomes.f1(4).alias("f1"),
            cost.alias("total_cost"),
        )
    )


def min_cost_thresholds(
    scored_df: DataFrame, top_n: int = 10, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's ``top_n`` lowest-cost thresholds, chosen from its scores rounded to two decimal places."""
    score = F.col("fraud_prob")
    binned_df = materialize(
        scored_df.groupBy(
            "model",
            HUNDREDTHS_GRID.step_reached(score),
            outcomes.nearest_score_step(100).alias("step"),
        ).agg(F.min(score).alias("fraud_prob"), *outcomes.class_counts())
    )
    candidates_df = confusion_curve(binned_df, ["model"], HUNDREDTHS_GRID).join(
        binned_df, ["model", "step"], "left_semi"
    )
    cost = outcomes.total_cost(*costs)
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("model").orderBy(cost, "step"))
    )
    return ranked_df.filter(F.col("rank") <= top_n).select(
        "model",
        "threshold",
        "tp",
        "fp",
        "fn",
        cost.alias("total_cost"),
        outcomes.recall_pct(1).alias("recall_pct"),
        outcomes.precision_pct(1).alias("precision_pct"),
    )


def night_and_day_thresholds(
    scored_df: DataFrame, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's lowest-cost night and day thresholds, and their savings over a single shared threshold."""
    cost = outcomes.total_cost(*costs)
    counts_df = to_unit_counts(scored_df).withColumn("is_night", clock.is_night())
    pooled_cost = F.sum(cost).over(
        Window.partitionBy("model").orderBy("step").rangeBetween(0, 0)
    )
    shared_threshold = F.min(F.struct("pooled_cost", "threshold")).over(
        Window.partitionBy("model")
    )["threshold"]
    segments_df = (
        confusion_curve(counts_df, ["model", "is_night"], SWEEP_GRID)
        .withColumn("pooled_cost", pooled_cost)
        .withColumn("shared_threshold", shared_threshold)
        .groupBy("model", "is_night", "shared_threshold")
        .agg(
            min_loss_point(cost).alias("own"),
            F.max(F.when(F.col("threshold") == F.col("shared_threshold"), cost)).alias(
                "cost_at_shared"
            ),
        )
    )
    return segments_df.select(
        "model",
        "is_night",
        "own.threshold",
        *[f"own.{cell}" for cell in CONFUSION_CELLS],
        F.col("own.loss").alias("total_cost"),
        "shared_threshold",
        "cost_at_shared",
        (F.col("cost_at_shared") - F.col("own.loss")).alias("saving"),
    )


def _share_of_model(count_col: str, places: int) -> Column:
    return percent(
        F.col(count_col), F.sum(count_col).over(Window.partitionBy("model")), places
    )


def false_alerts_by_hour(
    scored_df: DataFrame, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count false positives per model and hour of day, with each hour's share of the model's total."""
    return (
        scored_df.filter(outcomes.is_legit() & flagged(threshold))
        .groupBy("model", clock.hour_of_day().alias("hour_of_day"))
        .agg(
            F.count("*").alias("legit_flagged"),
            outcomes.mean_score(4).alias("avg_score"),
        )
        .withColumn("pct_of_all_fps", _share_of_model("legit_flagged", 2))
    )


def review_queue(
    scored_df: DataFrame, threshold: Threshold = OPERATING_THRESHOLD
) -> DataFrame:
    """Summarize flagged rows by model, amount bucket and actual class."""
    return (
        scored_df.filter(flagged(threshold))
        .groupBy(
            "model",
            money.amount_bucket().alias("amount_bucket"),
            outcomes.class_name().alias("actual"),
        )
        .agg(
            F.count("*").alias("txn_count"),
            outcomes.mean_score(3).alias("avg_score"),
            money.mean_amount().alias("avg_amount"),
        )
        .withColumn("pct_of_queue", _share_of_model("txn_count", 1))
    )


def with_score_percentile(scored_df: DataFrame) -> DataFrame:
    """Add ``percentile`` (1 to 100) within each model, ordered by descending score with ties broken by ascending id."""
    keyed_df = materialize(scored_df).withColumn("descending", -F.col("fraud_prob"))
    ranked_df = ordering.with_row_number(
        keyed_df, ["descending", "id"], group=["model"], size_name="model_rows"
    )
    percentile = ordering.ntile_from_position(
        F.col("position"), F.col("model_rows"), 100
    )
    return ranked_df.select(*scored_df.columns, percentile.alias("percentile"))


def percentile_table(scored_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the score cutoff, class counts and cumulative counts for each model's ``top_n`` score percentiles."""
    percentiles_df = (
        with_score_percentile(scored_df.select("model", "id", "fraud_prob", "class"))
        .filter(F.col("percentile") <= top_n)
        .groupBy("model", "percentile")
        .agg(
            outcomes.rounded_score(F.min(outcomes.score_units()), 4).alias(
                "min_score_at_percentile"
            ),
            F.count_if(outcomes.is_fraud()).alias("fraud_in_bucket"),
            F.count_if(outcomes.is_legit()).alias("legit_in_bucket"),
        )
    )
    cumulative_window = Window.partitionBy("model").orderBy("percentile")
    return percentiles_df.withColumns(
        {
            "cum_fraud_caught": F.sum("fraud_in_bucket").over(cumulative_window),
            "cum_legit_flagged": F.sum("legit_in_bucket").over(cumulative_window),
        }
    )


def assign_review_tiers(scored_df: DataFrame) -> DataFrame:
    """Assign each scored row a ``tier``: ``auto_block``, ``expedited`` or ``normal``."""
    percentile = F.col("percentile")
    tier = (
        F.when(percentile <= AUTO_BLOCK_PERCENTILE, "auto_block")
        .when(percentile <= EXPEDITED_PERCENTILE, "expedited")
        .otherwise("normal")
    )
    return with_score_percentile(
        scored_df.select("model", "id", "fraud_prob")
    ).withColumn("tier", tier)
