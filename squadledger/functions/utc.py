"""UTC date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def start_of_day(day: Column) -> Column:
    """Return the timestamp for midnight UTC on the given date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def day_of(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def micros_since_midnight(timestamp: Column, day: Column) -> Column:
    """Return microseconds since midnight UTC on ``day``; negative for earlier timestamps."""
    return F.unix_micros(timestamp) - F.unix_micros(start_of_day(day))
