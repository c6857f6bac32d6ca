"""Date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_number(date: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer (e.g. 202509), or 0 for null."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def day_label(date: Column | str) -> Column:
    """Format a date as an axis label, e.g. ``Sep 02``."""
    return F.date_format(date, "MMM dd")
