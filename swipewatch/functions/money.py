"""Expressions for dollar amounts. Arithmetic uses integer cents, which is exact and faster than wide decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.rounding import nearest_integer

# Amount buckets in ascending order, and their boundaries in dollars.
BUCKETS = ("micro", "small", "medium", "large")
BUCKET_LIMITS = (10, 100, 1000)
MICRO_LIMIT = BUCKET_LIMITS[0]


def cents() -> Column:
    """Convert ``amount`` to integer cents. Casting to double preserves 12 digits and avoids decimal multiplication."""
    return F.expr("bigint(rint(double(amount) * 100))")


def dollars(amount_cents: Column, precision: int = 20) -> Column:
    """Convert integer cents to a decimal dollar amount."""
    return (amount_cents * F.expr("0.01")).cast(f"decimal({precision},2)")


def mean_dollars(total_cents: Column, count: Column) -> Column:
    """Return the mean in dollars, rounded half up to the cent, or null if ``count`` is zero."""
    return dollars(nearest_integer(total_cents, count), 12)


def total_amount(condition: Column | None = None) -> Column:
    """Sum the amounts of rows matching ``condition``, returning 0 if none match."""
    return dollars(
        F.sum(cents() if condition is None else F.when(condition, cents()).otherwise(0))
    )


def mean_amount(condition: Column | None = None) -> Column:
    """Average the amounts of rows matching ``condition`` to the nearest cent, returning null if none match."""
    amount_cents = cents() if condition is None else F.when(condition, cents())
    return mean_dollars(F.sum(amount_cents), F.count(amount_cents))


def amount_log() -> Column:
    """Return ``ln(1 + amount)``, which reduces right skew."""
    return F.log1p("amount")


def bucket_order(right_closed: bool = False) -> Column:
    """Return the bucket index (1 to 4). Boundary amounts go in the upper bucket, or the lower if ``right_closed``."""
    amount = F.col("amount")
    boundary_checks = [
        amount > boundary if right_closed else amount >= boundary
        for boundary in BUCKET_LIMITS
    ]
    return sum((check.cast("int") for check in boundary_checks), F.lit(1))


def bucket_name(bucket_index: Column) -> Column:
    """Return the name for a bucket index (1 to 4)."""
    return F.element_at(F.lit(list(BUCKETS)), bucket_index)


def amount_bucket(right_closed: bool = False) -> Column:
    """Return the bucket name for ``amount``."""
    return bucket_name(bucket_order(right_closed))
