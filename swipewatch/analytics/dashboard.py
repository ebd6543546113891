"""Datasets for the analyst dashboard.

Threshold and cost queries read precomputed sweeps and the experiment log, so their runtime does not depend on the
number of transactions.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import clock, money, outcomes
from swipewatch.functions.outcomes import CONFUSION_CELLS, null_to_zero
from swipewatch.operators import distribution
from swipewatch.operators.curves import SWEEP_GRID
from swipewatch.operators.lookup import Lookup
from swipewatch.policy import DEFAULT_COSTS, DEFAULT_THRESHOLD, Costs
from swipewatch.session import run_concurrently
from swipewatch.sources.workspace import materialize

DEFAULT_MODEL = "RF_class_weight"
LOGISTIC_PREFIX = "LR"
ELEVATED_FRAUD_RATE = Fraction(3, 1000)

_SETTING_COLUMNS = ("model", "fn_cost", "fp_cost")
# Upper bound on the size of one model's sweep when collected into a single row.
_CURVE_BYTES = 128 * SWEEP_GRID.points
# Keeps a log value on a bin edge in the upper bin when floating-point error puts it just below the edge.
_EDGE_TOLERANCE = 1e-11


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request parameters with their defaults."""
    return requests.fillna(
        {
            "model": DEFAULT_MODEL,
            "threshold": DEFAULT_THRESHOLD,
            "fn_cost": DEFAULT_COSTS.missed_fraud,
            "fp_cost": DEFAULT_COSTS.false_alert,
        }
    )


def _build_cost_curves(requests: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Return the ``curve``, ``costs`` and minimum-cost index (``cheapest``) per distinct ``_SETTING_COLUMNS`` value."""
    settings = (
        requests.select(*_SETTING_COLUMNS)
        .distinct()
        .withColumn("prices", F.struct("fn_cost", "fp_cost"))
    )
    point = F.struct("threshold", "precision", "recall", "f1", "fn", "fp")
    model_curves = sweeps.groupBy("model").agg(
        F.sort_array(F.collect_list(point)).alias("curve")
    )
    costs = F.transform(
        "curve",
        lambda point: point["fn"] * F.col("fn_cost") + point["fp"] * F.col("fp_cost"),
    )
    return (
        Lookup.measured(model_curves, ["model"], _CURVE_BYTES)
        .attach(settings, spread_by="prices", how="inner")
        .withColumn("costs", costs)
        .withColumn(
            "cheapest",
            (F.array_position("costs", F.array_min("costs")) - 1).cast("int"),
        )
    )


def _review_rate_pct() -> Column:
    return null_to_zero(F.try_divide(outcomes.queue_size() * 100, outcomes.row_total()))


def threshold_metrics(requests: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Return each request's metrics at the nearest stored threshold, and the minimum-cost threshold for its costs.

    Savings are relative to a baseline that detects no fraud. Requests for a model without a sweep are dropped.
    """
    requests, min_cost_index = with_defaults(requests), F.col("cheapest")

    def build_min_cost_lookup() -> Lookup:
        points = _build_cost_curves(requests, sweeps).select(
            *_SETTING_COLUMNS,
            F.col("curve")[min_cost_index]["threshold"].alias("min_cost_threshold"),
            F.col("costs")[min_cost_index].alias("min_cost"),
        )
        return Lookup.measured(materialize(points), _SETTING_COLUMNS)

    enriched = requests.withColumn(
        "threshold", SWEEP_GRID.nearest_shown(F.col("threshold"))
    )
    for lookup in run_concurrently(
        sweeps.sparkSession,
        build_min_cost_lookup,
        lambda: Lookup.measured(sweeps, ["model", "threshold"]),
    ):
        enriched = lookup.attach(enriched, spread_by="request_id", how="inner")
    cost = outcomes.total_cost(F.col("fn_cost"), F.col("fp_cost"))
    return enriched.select(
        "request_id",
        "model",
        F.col("threshold").alias("snapped_threshold"),
        *CONFUSION_CELLS,
        "precision",
        "recall",
        "f1",
        outcomes.queue_size().alias("review_queue"),
        _review_rate_pct().alias("review_rate_pct"),
        cost.alias("total_cost"),
        (outcomes.fraud_total() * F.col("fn_cost") - cost).alias("savings"),
        "min_cost_threshold",
        "min_cost",
    )


def cost_curves(requests: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Recompute costs across the full threshold sweep for each distinct requested model and cost setting."""
    return (
        _build_cost_curves(with_defaults(requests), sweeps)
        .select(
            *_SETTING_COLUMNS, "cheapest", F.posexplode("curve").alias("step", "point")
        )
        .select("*", "point.*")
        .select(
            *_SETTING_COLUMNS,
            "threshold",
            "precision",
            "recall",
            "f1",
            outcomes.total_cost(F.col("fn_cost"), F.col("fp_cost")).alias("total_cost"),
            (F.col("step") == F.col("cheapest")).alias("is_min_cost"),
        )
    )


def confusion_grid(points: DataFrame) -> DataFrame:
    """Unpivot each confusion matrix into four heatmap rows with ``actual``, ``predicted`` and ``txn_count``."""
    labels = {
        "tp": ("Fraud", "Fraud"),
        "fn": ("Fraud", "Legit"),
        "fp": ("Legit", "Fraud"),
        "tn": ("Legit", "Legit"),
    }
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("txn_count"),
        )
        for cell, (actual, predicted) in labels.items()
    ]
    return points.select(
        *[column for column in points.columns if column not in CONFUSION_CELLS],
        F.inline(F.array(*cells)),
    )


def business_impact(points: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Add dollar impact and review workload metrics for each confusion matrix, relative to a no-model baseline."""
    baseline_cost = outcomes.fraud_total() * costs.missed_fraud
    return points.withColumns(
        {
            "fraud_caught_pct": null_to_zero(outcomes.recall_pct(1)),
            "precision_pct": null_to_zero(outcomes.precision_pct(1)),
            "review_rate_pct": _review_rate_pct(),
            "missed_fraud_loss": F.col("fn") * costs.missed_fraud,
            "cost_without_model": baseline_cost,
            "savings": baseline_cost - outcomes.total_cost(*costs),
        }
    )


def model_comparison(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Rank all experiments for each requested cost setting and flag the best value of each metric.

    ``experiments`` is the experiment log with ``run_order`` and ``imbalance``: one row per trained model.
    """
    cost_settings = with_defaults(requests).select("fn_cost", "fp_cost").distinct()
    experiment_costs = (
        cost_settings.withColumn(
            "experiments", experiments.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select("*", F.explode("experiments").alias("experiment"))
        .select(
            "fn_cost",
            "fp_cost",
            F.col("experiment").dropFields("fn_cost", "fp_cost").alias("experiment"),
        )
        .select("fn_cost", "fp_cost", "experiment.*")
        .withColumn(
            "cost_recomputed",
            F.col("fn_optimal") * F.col("fn_cost")
            + F.col("fp_optimal") * F.col("fp_cost"),
        )
    )
    window = Window.partitionBy("fn_cost", "fp_cost")
    return experiment_costs.select(
        "fn_cost",
        "fp_cost",
        "model",
        "imbalance",
        "pr_auc",
        "f1_at_05",
        "f1_optimal",
        "optimal_threshold",
        "cost_recomputed",
        F.row_number()
        .over(window.orderBy(F.desc("pr_auc"), "run_order", "model"))
        .alias("pr_auc_rank"),
        F.row_number()
        .over(window.orderBy("cost_recomputed", "run_order", "model"))
        .alias("cost_rank"),
        *[
            (F.col(metric) == F.max(metric).over(window)).alias(f"best_{metric}")
            for metric in ("pr_auc", "f1_at_05", "f1_optimal")
        ],
        (F.col("cost_recomputed") == F.min("cost_recomputed").over(window)).alias(
            "best_cost"
        ),
        F.col("model").startswith(LOGISTIC_PREFIX).alias("is_logistic"),
    )


def imbalance_tradeoff(experiments: DataFrame) -> DataFrame:
    """Compare each logistic experiment's PR-AUC and cost to the baseline without class imbalance handling."""
    logistic = experiments.filter(F.col("model").startswith(LOGISTIC_PREFIX))

    def get_baseline(metric: str) -> Column:
        return F.max(F.when(F.col("imbalance") == "none", F.col(metric))).over(
            Window.partitionBy()
        )

    return logistic.select(
        "model",
        "imbalance",
        "pr_auc",
        "f1_optimal",
        "cost_at_optimal_t",
        F.round(F.col("pr_auc") - get_baseline("pr_auc"), 4).alias("pr_auc_gain"),
        (get_baseline("cost_at_optimal_t") - F.col("cost_at_optimal_t")).alias(
            "cost_saving"
        ),
    )


def fraud_panels(transactions: DataFrame) -> DataFrame:
    """Compute volume and fraud rate by hour, amount tier and night/day from one aggregation of the transactions."""
    counts = transactions.groupBy(
        clock.hour_of_day().alias("hour"), money.bucket_order().alias("tier")
    ).agg(*outcomes.class_counts())
    segments = {
        "hour": F.format_string("%02d", "hour"),
        "bucket": money.bucket_name(F.col("tier")),
        "night": F.when(clock.is_night(F.col("hour")) == 1, "night").otherwise("day"),
    }
    segment_counts = counts.withColumns(segments).unpivot(
        ["fraud", "legit"], list(segments), "panel", "segment"
    )
    zero_filled_tiers = transactions.sparkSession.range(
        1, len(money.BUCKETS) + 1, numPartitions=1
    ).select(
        F.lit(0), F.lit(0), F.lit("bucket"), money.bucket_name(F.col("id").cast("int"))
    )
    total = F.col("total")
    fraud = F.col("fraud")
    window = Window.partitionBy("panel")
    is_elevated = (
        fraud * ELEVATED_FRAUD_RATE.denominator > total * ELEVATED_FRAUD_RATE.numerator
    )
    return (
        segment_counts.union(zero_filled_tiers)
        .groupBy("panel", "segment")
        .agg(
            F.sum(fraud + F.col("legit")).alias("total"),
            F.sum(fraud).alias("fraud"),
            F.sum("legit").alias("legit"),
        )
        .withColumns(
            {
                "fraud_rate_pct": F.try_divide(fraud * 100, total),
                "baseline_rate_pct": F.try_divide(
                    F.sum(fraud).over(window) * 100, F.sum(total).over(window)
                ),
                "is_elevated": F.when(F.col("panel") == "hour", is_elevated),
            }
        )
    )


def log_amount_histogram(transactions: DataFrame, bins: int = 60) -> DataFrame:
    """Compute a density histogram of ``ln(1 + amount)`` per class, using the same bins for both classes."""
    log_amounts = transactions.select("class", money.amount_log().alias("x"))
    low, high = (
        F.lit(edge).cast("double")
        for edge in distribution.value_ranges(log_amounts, [], 0.5).first()
    )
    width = (high - low) / bins
    bin_index = F.floor((F.col("x") - low) / (high - low) * bins + _EDGE_TOLERANCE)
    return distribution.histogram(
        log_amounts, ["class"], F.lit(bins), bin_index
    ).select(
        "class",
        "bin",
        (low + F.col("bin") * width).alias("bin_start"),
        (low + (F.col("bin") + 1) * width).alias("bin_end"),
        "txn_count",
        (F.col("txn_count") / (F.col("series_rows") * width)).alias("density"),
    )
