"""Business constants shared by reports, models and real-time decisions."""

from fractions import Fraction
from typing import NamedTuple

# Label values of the ``class`` column.
FRAUD = 1
LEGIT = 0

# Score thresholds for flagging a payment by default, sending it to review in production, and blocking it outright.
DEFAULT_THRESHOLD = 0.5
OPERATING_THRESHOLD = 0.46
BLOCK_THRESHOLD = 0.9

# Fraction of rows used for training, taken in chronological order.
TRAIN_FRACTION = Fraction(4, 5)
# Percent rank at or above which an amount is considered unusually high.
HIGH_AMOUNT_RANK = Fraction(95, 100)
# Random seed for all sampling and model training.
SEED = 42


class Costs(NamedTuple):
    """Misclassification costs in dollars: a chargeback per false negative, analyst time per false positive."""

    missed_fraud: int = 500
    false_alert: int = 5


DEFAULT_COSTS = Costs()
