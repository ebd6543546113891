"""Validation rules that a transaction must pass before it is stored. Null values fail validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.policy import FRAUD, LEGIT


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def valid_time() -> Column:
    """Check that the time is finite and non-negative. Spark orders NaN above infinity, so it fails the upper bound."""
    return _null_to_false(
        (F.col("time_seconds") >= 0) & (F.col("time_seconds") < math.inf)
    )


def valid_amount() -> Column:
    """Check that the amount is non-negative."""
    return _null_to_false(F.col("amount") >= 0)


def valid_class() -> Column:
    """Check that the class is either ``FRAUD`` or ``LEGIT``."""
    return _null_to_false(F.col("class").isin(LEGIT, FRAUD))


def is_valid() -> Column:
    """Check that the row passes all three validation rules."""
    return valid_class() & valid_amount() & valid_time()


def fault() -> Column:
    """Return the error code of the first failed rule, or null for a valid transaction."""
    return (
        F.when(~valid_class(), "bad_class")
        .when(~valid_amount(), "bad_amount")
        .when(~valid_time(), "bad_time")
    )


def rules() -> dict[str, Column]:
    """Return the validation rules, keyed by error code."""
    return {
        "bad_time": valid_time(),
        "bad_amount": valid_amount(),
        "bad_class": valid_class(),
    }
