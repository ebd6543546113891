"""Select a threshold for each pair of error costs in one period and backtest it on the next.

Each period is aggregated to one confusion matrix per grid threshold (a fixed size of a few hundred values) before the
cost settings are applied.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import outcomes
from swipewatch.functions.outcomes import CONFUSION_CELLS
from swipewatch.operators.curves import SWEEP_GRID, confusion_curve, count_by_score
from swipewatch.policy import DEFAULT_THRESHOLD


@dataclass(frozen=True)
class Period:
    """A model's confusion counts at each grid threshold, plus its ``fn`` and ``fp`` at the default threshold."""

    cells: dict[str, list[int]]
    default_errors: tuple[int, int]

    @classmethod
    def of(cls, scored: DataFrame) -> "Period":
        """Build a period from rows with ``fraud_prob`` and ``class``. All counts are 0 for empty input."""
        score_counts = count_by_score(scored, [])
        is_flagged = outcomes.flagged(DEFAULT_THRESHOLD)
        curve = sorted(confusion_curve(score_counts, [], SWEEP_GRID).collect())
        false_negatives = F.when(~is_flagged, F.col("fraud"))
        false_positives = F.when(is_flagged, F.col("legit"))
        fn, fp = score_counts.agg(
            F.sum(false_negatives), F.sum(false_positives)
        ).first()
        cells = {
            cell: [point[cell] for point in curve] or [0] * SWEEP_GRID.points
            for cell in CONFUSION_CELLS
        }
        return cls(cells, (fn or 0, fp or 0))

    def counts(self, cell: str) -> Column:
        """Return an array of one confusion matrix cell's count at each grid threshold."""
        return F.expr(f"array({', '.join(f'{count}L' for count in self.cells[cell])})")

    def costs(self) -> Column:
        """Return an array of the cost at each grid threshold, using the row's ``fn_cost`` and ``fp_cost``."""
        return F.zip_with(self.counts("fn"), self.counts("fp"), _error_cost)


def select_min_cost_thresholds(
    cost_settings: DataFrame, test_period: Period
) -> DataFrame:
    """Return the minimum-cost threshold (lowest on ties) and its ``test_cost`` per ``fn_cost`` and ``fp_cost`` pair."""
    threshold, cost = _min_cost_point(test_period)
    return cost_settings.select(
        "fn_cost",
        "fp_cost",
        threshold.alias("chosen_threshold"),
        cost.alias("test_cost"),
    )


def backtest_thresholds(
    chosen_thresholds: DataFrame, backtest_period: Period
) -> DataFrame:
    """Add each threshold's confusion counts and cost in a later period, the cost at 0.50 and the hindsight optimum."""
    step = SWEEP_GRID.step_shown_as(F.col("chosen_threshold"))
    threshold, cost = _min_cost_point(backtest_period)
    return chosen_thresholds.select(
        "*",
        *[backtest_period.counts(cell)[step].alias(cell) for cell in CONFUSION_CELLS],
        backtest_period.costs()[step].alias("total_cost"),
        _error_cost(
            *(F.lit(count).cast("bigint") for count in backtest_period.default_errors)
        ).alias("cost_at_05"),
        threshold.alias("hindsight_threshold"),
        cost.alias("hindsight_cost"),
    )


def _error_cost(missed: Column, false_alerts: Column) -> Column:
    return missed * F.col("fn_cost") + false_alerts * F.col("fp_cost")


def _min_cost_point(period: Period) -> tuple[Column, Column]:
    costs = period.costs()
    return SWEEP_GRID.shown(
        (F.array_position(costs, F.array_min(costs)) - 1).cast("int")
    ), F.array_min(costs)
