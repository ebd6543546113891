"""Confusion matrices across thresholds, and PR-AUC, computed from per-score counts.

Rows are never cross-joined with thresholds: they are pre-aggregated by score or grid step before the shuffle, and
cumulative sums over those counts give every matrix at once.

A *score counts* table is any table with ``fraud_prob`` and the count columns ``fraud`` and ``legit``.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import outcomes
from swipewatch.operators.ordering import with_window_aggregates
from swipewatch.policy import DEFAULT_THRESHOLD
from swipewatch.sources.workspace import materialize

# Binning for the PR-AUC estimate: bins per unit of log-odds, and the magnitude at which log-odds are clipped.
_BINS_PER_LOG_ODDS = 256
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class ThresholdGrid:
    """A grid of ``points`` evenly spaced thresholds, with inclusive endpoints in hundredths. Steps are 0-based."""

    first: int
    last: int
    points: int
    shown_places: int

    def thresholds(self) -> list[Fraction]:
        """Return the exact threshold for each step."""
        spacing = Fraction(self.last - self.first, self.points - 1)
        return [(self.first + step * spacing) / 100 for step in range(self.points)]

    def _shown_values(self) -> list[Decimal]:
        scaled_values = [
            math.floor(exact * 10**self.shown_places + Fraction(1, 2))
            for exact in self.thresholds()
        ]
        return [Decimal(value).scaleb(-self.shown_places) for value in scaled_values]

    def _decimal_array(self, values: Iterable[Decimal]) -> Column:
        scale = self.shown_places
        return F.expr(f"array({', '.join(map(str, values))})").cast(
            f"array<decimal({scale + 1},{scale})>"
        )

    def shown(self, step: Column) -> Column:
        """Return a step's threshold rounded half up for display. Scores are never compared against this value."""
        return self._decimal_array(self._shown_values())[step]

    def step_shown_as(self, threshold: Column) -> Column:
        """Return the step for a display threshold; the inverse of ``shown``."""
        return (
            F.array_position(self._decimal_array(self._shown_values()), threshold) - 1
        ).cast("int")

    def nearest_shown(self, threshold: Column) -> Column:
        """Return the display threshold nearest to a two-decimal ``threshold``, choosing the lower on an exact tie."""
        display_values = self._shown_values()
        nearest = [
            min(display_values, key=lambda value: abs(value * 100 - hundredths))
            for hundredths in range(101)
        ]
        return self._decimal_array(nearest)[_clamp(threshold * 100, 100)]

    def step_reached(self, score: Column) -> Column:
        """Return the highest step whose unrounded threshold is at most ``score``, or -1 if there is none."""
        thresholds = F.expr(
            f"array({', '.join(f'{float(value)!r}D' for value in self.thresholds())})"
        )
        last_step = self.points - 1
        nearest_step = _clamp(
            F.rint((score * 100 - self.first) * last_step / (self.last - self.first)),
            last_step,
        )
        return nearest_step - (score < thresholds[nearest_step]).cast("int")


def _clamp(value: Column, max_value: int) -> Column:
    return F.greatest(F.lit(0), F.least(value, F.lit(max_value))).cast("int")


SWEEP_GRID = ThresholdGrid(first=1, last=99, points=200, shown_places=4)
HUNDREDTHS_GRID = ThresholdGrid(first=0, last=100, points=101, shown_places=2)


def to_unit_counts(scored_df: DataFrame) -> DataFrame:
    """Convert labelled, scored rows to score counts by adding 0/1 ``fraud`` and ``legit`` columns."""
    return scored_df.withColumns(
        {
            "fraud": outcomes.is_fraud().cast("int"),
            "legit": outcomes.is_legit().cast("int"),
        }
    )


def count_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return materialized score counts with one row per key and distinct score."""
    return materialize(
        scored_df.groupBy(*keys, "fraud_prob").agg(*outcomes.class_counts())
    )


def confusion_curve(
    score_counts_df: DataFrame, keys: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Return one row per key and grid point: ``step``, display ``threshold``, ``tp``, ``fp``, ``fn`` and ``tn``."""
    reached_step = F.col("reached")
    step = F.col("step")
    step_counts_df = score_counts_df.groupBy(
        *keys, grid.step_reached(F.col("fraud_prob")).alias("reached")
    ).agg(F.sum("fraud").alias("fraud"), F.sum("legit").alias("legit"))
    step_window = Window.partitionBy(*keys).orderBy(reached_step)
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Fill gaps in the grid: each non-empty step covers the steps above it, through the next non-empty one.
    # The lowest one's range also extends down to step 0.
    step_ranges_df = step_counts_df.select(
        *keys,
        reached_step,
        F.when(F.row_number().over(step_window) == 1, 0)
        .otherwise(reached_step + 1)
        .alias("first"),
        F.lead(reached_step, 1, grid.points - 1).over(step_window).alias("last"),
        *[
            F.sum(name).over(step_window).alias(f"{name}_so_far")
            for name in ("fraud", "legit")
        ],
        *[F.sum(name).over(full_window).alias(name) for name in ("fraud", "legit")],
    ).filter(F.col("first") <= F.col("last"))
    fn, tn = (
        F.when(step > reached_step, F.col(f"{name}_so_far")).otherwise(0)
        for name in ("fraud", "legit")
    )
    return step_ranges_df.withColumn(
        "step", F.explode(F.sequence("first", "last"))
    ).select(
        *keys,
        step,
        grid.shown(step).alias("threshold"),
        (F.col("fraud") - fn).alias("tp"),
        (F.col("legit") - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )


def min_loss_point(loss: Column) -> Column:
    """Aggregate a curve to its minimum-``loss`` point as a struct, breaking ties by lowest threshold."""
    return F.min(F.struct(loss.alias("loss"), "threshold", *outcomes.CONFUSION_CELLS))


def compute_ranking_metrics(
    df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute counts, exact ``pr_auc`` and the confusion matrix at ``threshold`` per key of ``count_by_score`` output.

    PR-AUC is the step-wise average precision, with tied scores treated as one threshold. MLlib's ``areaUnderPR``
    interpolates between points instead, which gives different values.
    """
    fraud = F.col("fraud")
    legit = F.col("legit")
    flagged = outcomes.flagged(threshold)
    keyed_df = df.withColumn("descending", -F.col("fraud_prob"))
    ranked_df = with_window_aggregates(
        keyed_df, ["descending"], {"caught": fraud, "queued": fraud + legit}, group=keys
    )
    weighted_precision = F.sum(
        F.when(fraud > 0, fraud * (F.col("caught") / F.col("queued")))
    )
    cells = {
        "tp": (flagged, fraud),
        "fp": (flagged, legit),
        "fn": (~flagged, fraud),
        "tn": (~flagged, legit),
    }
    return ranked_df.groupBy(*keys).agg(
        F.sum(fraud + legit).alias("scored_rows"),
        F.sum(fraud).alias("fraud_count"),
        F.count("*").alias("distinct_scores"),
        outcomes.null_to_zero(F.try_divide(weighted_precision, F.sum(fraud))).alias(
            "pr_auc"
        ),
        *[
            F.sum(F.when(condition, count).otherwise(0)).alias(name)
            for name, (condition, count) in cells.items()
        ],
    )


def compute_pr_auc_bounds(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and bounds on the exact PR-AUC (``pr_auc_low``, ``pr_auc_high``) per key in a single pass.

    Scores are bucketed into at most 20,481 bins on the log-odds scale, which separates scores clustered near 0 or 1.
    Order within a bin is unknown: the upper bound ranks its frauds first, the lower bound its legit rows.
    """
    score = F.col("fraud_prob")
    fraud = F.col("fraud")
    legit = F.col("legit")
    log_odds = (
        F.when(score <= 0, -_MAX_LOG_ODDS)
        .when(score >= 1, _MAX_LOG_ODDS)
        .otherwise(F.log(score / (1 - score)))
    )
    bin_index = F.floor(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)) * _BINS_PER_LOG_ODDS
    )
    bins_df = scored_df.groupBy(*keys, bin_index.alias("bin")).agg(
        *outcomes.class_counts(), (F.min(score) == F.max(score)).alias("one_score")
    )
    bin_window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
    ranked_df = bins_df.withColumns(
        {
            "caught": F.sum(fraud).over(bin_window),
            "alerts": F.sum(legit).over(bin_window),
        }
    )
    cum_tp, cum_fp = F.col("caught"), F.col("alerts")

    def average_precision(tp: Column, fp: Column) -> Column:
        tied_precision = cum_tp / (cum_tp + cum_fp)
        precision = F.when(F.col("one_score"), tied_precision).otherwise(tp / (tp + fp))
        return outcomes.null_to_zero(
            F.try_divide(F.sum(F.when(fraud > 0, fraud * precision)), F.sum(fraud))
        )

    return ranked_df.groupBy(*keys).agg(
        F.sum(fraud + legit).alias("scored_rows"),
        F.sum(fraud).alias("fraud_count"),
        average_precision(cum_tp - fraud + 1, cum_fp).alias("pr_auc_low"),
        average_precision(cum_tp, cum_fp - legit).alias("pr_auc_high"),
    )
