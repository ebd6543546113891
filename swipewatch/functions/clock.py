"""Time components derived from ``time_seconds``, the seconds elapsed since a reference midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Inclusive (start, end) hour ranges.
NIGHT_HOURS = (0, 5)
BUSINESS_HOURS = (9, 17)


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23)."""
    return F.floor(F.col("time_seconds") % DAY / HOUR).cast("int")


def local_hour(utc_offset_minutes: Column) -> Column:
    """Return the local hour of day (0 to 23) for the given UTC offset."""
    return F.pmod(
        F.floor((F.col("time_seconds") + utc_offset_minutes * float(MINUTE)) / HOUR), 24
    ).cast("int")


def period(duration_seconds: int) -> Column:
    """Return the zero-based period index for the given period length, or null on integer overflow."""
    return F.floor(F.col("time_seconds") / duration_seconds).try_cast("int")


def nearest_hour() -> Column:
    """Return the elapsed time in whole hours, rounded half to even."""
    return F.rint(F.col("time_seconds") / HOUR).try_cast("int")


def is_night(hour: Column | None = None) -> Column:
    """Return 1 at night, when cardholders are asleep and fraud rates peak, and 0 otherwise."""
    return (hour_of_day() if hour is None else hour).between(*NIGHT_HOURS).cast("int")


def is_business_hours() -> Column:
    """Return 1 during business hours, when most legitimate spending occurs, and 0 otherwise."""
    return hour_of_day().between(*BUSINESS_HOURS).cast("int")


def time_parts() -> dict[str, Column]:
    """Return the ``hour_of_day`` and ``day`` expressions for use with ``withColumns``."""
    return {"hour_of_day": hour_of_day(), "day": period(DAY)}
