"""Expressions for labels, scores and confusion matrix metrics over the columns ``tp``, ``fp``, ``fn`` and ``tn``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.rounding import percent, ratio
from swipewatch.policy import FRAUD, LEGIT

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Published scores have six decimal places.
SCORE_PLACES = 6
SCORE_UNITS = 10**SCORE_PLACES

# A score cutoff, or the name of a 0/1 column holding a precomputed decision.
Threshold = float | str


def is_fraud() -> Column:
    """Return whether the row is labelled as fraud."""
    return F.col("class") == FRAUD


def is_legit() -> Column:
    """Return whether the row is labelled as legitimate."""
    return F.col("class") == LEGIT


def class_name() -> Column:
    """Return the class label as ``Fraud`` or ``Legit``."""
    return F.when(is_fraud(), "Fraud").otherwise("Legit")


def class_counts() -> list[Column]:
    """Return aggregate expressions for the ``fraud`` and ``legit`` row counts."""
    return [
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(is_legit()).alias("legit"),
    ]


def volume_and_rate(places: int = 3) -> list[Column]:
    """Return aggregate expressions for ``total_txns``, ``fraud_count`` and ``fraud_rate_pct``."""
    total_count = F.count("*")
    fraud_count = F.count_if(is_fraud())
    return [
        total_count.alias("total_txns"),
        fraud_count.alias("fraud_count"),
        percent(fraud_count, total_count, places).alias("fraud_rate_pct"),
    ]


def logistic(terms: Sequence[str]) -> Column:
    """Sum the SQL terms as log-odds and convert the result to a probability."""
    return 1 / (1 + F.exp(-F.expr(" + ".join(terms) or "0D")))


def flagged(threshold: Threshold) -> Column:
    """Return whether the score is at or above the threshold, or whether the named decision column is 1."""
    return (
        F.col(threshold) == 1
        if isinstance(threshold, str)
        else F.col("fraud_prob") >= threshold
    )


def score_units() -> Column:
    """Convert ``fraud_prob`` to integer millionths so that sums and rounding are exact."""
    return F.rint(F.col("fraud_prob") * SCORE_UNITS).cast("long")


def rounded_score(units: Column, places: int) -> Column:
    """Convert integer millionths to a score, rounded half up to ``places``."""
    return ratio(units, F.lit(SCORE_UNITS), places)


def nearest_score_step(num_steps: int) -> Column:
    """Return the index ``i`` for which ``i / num_steps`` is closest to the score, rounding half up."""
    step_size = SCORE_UNITS // num_steps
    return F.floor((score_units() + step_size // 2) / step_size).cast("int")


def mean_score(places: int) -> Column:
    """Return an aggregate expression for the mean ``fraud_prob``, rounded half up to ``places``."""
    return ratio(F.sum(score_units()), F.count("*") * SCORE_UNITS, places)


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, using ``is_flagged`` as the prediction."""
    return [
        F.count_if(is_flagged & is_fraud()).alias("tp"),
        F.count_if(is_flagged & is_legit()).alias("fp"),
        F.count_if(~is_flagged & is_fraud()).alias("fn"),
        F.count_if(~is_flagged & is_legit()).alias("tn"),
    ]


def queue_size() -> Column:
    """Return the number of rows flagged for review (predicted positives)."""
    return F.col("tp") + F.col("fp")


def fraud_total() -> Column:
    """Return the number of fraud rows (actual positives)."""
    return F.col("tp") + F.col("fn")


def row_total() -> Column:
    """Return the sum of all four confusion matrix counts."""
    return queue_size() + F.col("fn") + F.col("tn")


def precision_pct(places: int) -> Column:
    """Return precision as a percentage, or null if no rows are flagged."""
    return percent(F.col("tp"), queue_size(), places)


def recall_pct(places: int) -> Column:
    """Return recall as a percentage, or null if there are no fraud rows."""
    return percent(F.col("tp"), fraud_total(), places)


def null_to_zero(metric: Column) -> Column:
    """Replace a null metric with 0, since curves and rankings need a defined value."""
    return F.coalesce(metric, F.lit(0.0))


def f1(places: int | None = None) -> Column:
    """Return the F1 score, or 0 if undefined. The result is rounded only if ``places`` is given."""
    numerator = F.col("tp") * 2
    denominator = queue_size() + fraud_total()
    return null_to_zero(
        F.try_divide(numerator, denominator)
        if places is None
        else ratio(numerator, denominator, places)
    )


def total_cost(fn_cost: Column | int, fp_cost: Column | int) -> Column:
    """Return the total misclassification cost in dollars, given the cost per false negative and false positive."""
    return F.col("fn") * fn_cost + F.col("fp") * fp_cost
