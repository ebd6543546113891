"""Half-up rounding that is unaffected by floating-point error or summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"

# The sum of two values below this limit cannot overflow a 64-bit integer.
_SAFE_LONG = 2**62
# Decimal places of a double that remain accurate regardless of summation order.
_TRUSTED_PLACES = 11


def nearest_integer(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half up. Returns null if the denominator is zero."""
    rounded = F.call_function(
        "div", numerator + F.shiftright(denominator, 1), denominator
    )
    return F.when(denominator != 0, rounded)


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two non-negative integers exactly and round to ``places``. Returns null if the denominator is zero."""
    return (
        nearest_integer(numerator.cast(WIDE_INTEGER) * 10**places, denominator)
        / 10**places
    )


def product_ratio(
    left: Column, right: Column, denominator: Column, places: int
) -> Column:
    """Compute ``ratio`` of ``left * right`` per row. Wide decimals are slow, so only very large products use them."""
    fits_in_long = left.cast("double") * right < float(_SAFE_LONG // 10**places)
    long_ratio = nearest_integer(left * right * 10**places, denominator) / 10**places
    return F.when(fits_in_long, long_ratio).otherwise(
        ratio(left.cast(WIDE_INTEGER) * right, denominator, places)
    )


def percent(part: Column, total: Column, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``places``, or null if ``total`` is zero."""
    return ratio(part * 100, total, places)


def round_with_tolerance(value: Column, places: int) -> Column:
    """Round a double half up, treating values within floating-point error of a tie as ties."""
    return F.round(F.round(value, _TRUSTED_PLACES), places)
