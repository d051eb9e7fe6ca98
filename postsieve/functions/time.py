"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to `timestamp`. Adding an interval would apply daylight saving shifts to whole days."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )
