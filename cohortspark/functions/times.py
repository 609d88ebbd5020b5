"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

All differences use direct subtraction, because ``timestampdiff`` and ``unix_timestamp`` depend on the
session time zone and are off by an hour around daylight-saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch() -> Column:
    return expr(f"TIMESTAMP_NTZ '{EPOCH}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference in fractional seconds, negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the difference in seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the difference in hours plus 0.5, truncated toward zero: 2.5 gives 3, 2.49 gives 2 and -1.2 gives 0."""
    return (hours_between(start, end) + 0.5).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def fractional_ordinal_day(timestamp: Column) -> Column:
    """Return the proleptic Gregorian ordinal of the date (0001-01-01 is 1) plus the elapsed fraction of the day."""
    return days_between(epoch(), timestamp) + EPOCH.toordinal()
