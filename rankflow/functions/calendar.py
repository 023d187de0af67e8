"""Arithmetic on yyyyMMdd days, yyyyMMddHH hours and wall-clock timestamps.

Source data has no time zone, so these functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def day_of_hour(hour: Column) -> Column:
    """Truncate a yyyyMMddHH hour to its yyyyMMdd day."""
    return F.call_function("div", hour, F.lit(100))


def day_of(timestamp: Column) -> Column:
    """Convert a date or timestamp to a yyyyMMdd day."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    ).cast("long")


def hour_of(timestamp: Column) -> Column:
    """Convert a timestamp to a yyyyMMddHH hour."""
    return day_of(timestamp) * 100 + F.hour(timestamp)


def as_date(day: Column) -> Column:
    """Convert a yyyyMMdd day to a date."""
    return F.make_date(
        *(part.cast("int") for part in (day / 10_000, day / 100 % 100, day % 100))
    )


def is_valid_hour(hour: Column) -> Column:
    """Check whether a number is a valid yyyyMMddHH hour. Never returns null."""
    parts = (hour / 1_000_000, hour / 10_000 % 100, hour / 100 % 100, hour % 100)
    timestamp = F.try_make_timestamp_ntz(
        *(part.try_cast("int") for part in parts), F.lit(0), F.lit(0)
    )
    return timestamp.isNotNull() & hour.between(1000_00_00_00, 9999_99_99_99)


def add_days(day: Column, days: Column | int) -> Column:
    """Add ``days`` calendar days to a yyyyMMdd day."""
    return day_of(F.date_add(as_date(day), days))


def add_hours(hour: Column, hours: Column) -> Column:
    """Add ``hours`` wall-clock hours to a yyyyMMddHH hour."""
    hours_since_midnight = hour % 100 + hours
    day = add_days(day_of_hour(hour), floor_div(hours_since_midnight, 24).cast("int"))
    return day * 100 + F.pmod(hours_since_midnight, F.lit(24))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given day, as yyyyMMdd."""
    return add_days(day, -F.weekday(as_date(day)))


def day_number(day: Column) -> Column:
    """Return days since the Unix epoch, so consecutive days differ by one even across months."""
    return F.unix_date(as_date(day))


def hour_number(hour: Column) -> Column:
    """Convert a yyyyMMddHH hour to wall-clock hours since the Unix epoch."""
    return day_number(day_of_hour(hour)) * 24 + hour % 100


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since the Unix epoch."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))
