"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_day(timestamp), "week")
