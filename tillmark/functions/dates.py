"""Date arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def to_calendar_day(timestamp: Column) -> Column:
    """Cast the timestamp to a date."""
    return timestamp.cast("date")


def to_month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_day(timestamp), "month")


def is_posted_late(purchased_at: Column, posted_at: Column) -> Column:
    """Return whether a payment was posted more than 24 hours after the purchase."""
    return posted_at > purchased_at + F.expr("INTERVAL 24 HOURS")


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")
