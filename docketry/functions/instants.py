"""Timestamp arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def period_index(micros: Column, width: int) -> Column:
    """Return the index, counted from the epoch, of the ``width``-microsecond window containing a timestamp."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_index(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + minutes * 60 * MICROS_PER_SECOND
    )


def seconds_to_micros(seconds: float) -> int:
    """Convert a duration to whole microseconds, with a minimum of 1."""
    return max(1, round(seconds * MICROS_PER_SECOND))
