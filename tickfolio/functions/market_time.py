"""Column expressions for market time and calendar periods.

Local dates and times are computed from epoch microseconds. Spark's built-in formatting and casts
use the session time zone, which must not affect any result.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTC offset of South African Standard Time, which has no daylight saving time.
MARKET_OFFSET = timedelta(hours=2)
UTC_OFFSET = timedelta(0)

# Loads are scheduled at this local market time, Monday to Friday.
LOAD_TIME = timedelta(hours=18)

_DAY = timedelta(days=1)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta.resolution


def local_date(timestamp: Column, offset: timedelta = MARKET_OFFSET) -> Column:
    """Return the timestamp's local date at the given UTC offset."""
    local_micros = F.unix_micros(timestamp) + duration_to_micros(offset)
    midnight_micros = local_micros - F.pmod(
        local_micros, F.lit(duration_to_micros(_DAY))
    )
    return F.date_from_unix_date(
        (midnight_micros / duration_to_micros(_DAY)).cast("int")
    )


def format_local_time(timestamp: Column, offset: timedelta = MARKET_OFFSET) -> Column:
    """Format the timestamp as yyyy-MM-dd HH:mm:ss at the given UTC offset, truncating fractional seconds."""
    seconds = (
        F.pmod(
            F.unix_micros(timestamp) + duration_to_micros(offset),
            F.lit(duration_to_micros(_DAY)),
        )
        / 1_000_000
    )
    parts = (
        F.lpad(((seconds / unit).cast("int") % 60).cast("string"), 2, "0")
        for unit in (3600, 60, 1)
    )
    return F.concat(
        local_date(timestamp, offset).cast("string"),
        F.lit(" "),
        F.concat_ws(":", *parts),
    )


def local_time_to_timestamp(
    day: Column, time: timedelta, offset: timedelta = MARKET_OFFSET
) -> Column:
    """Convert a local ``day`` and ``time`` at the given UTC offset to a timestamp."""
    return F.timestamp_micros(
        F.unix_date(day) * duration_to_micros(_DAY) + duration_to_micros(time - offset)
    )


def next_load_time(timestamp: Column, offset: timedelta = MARKET_OFFSET) -> Column:
    """Return the first scheduled load time at or after the timestamp."""
    # Shift the offset so the date rolls over one microsecond after the load time.
    day = local_date(timestamp, offset + _DAY - LOAD_TIME - timedelta.resolution)
    return local_time_to_timestamp(
        F.when(F.weekday(day) < 5, day).otherwise(F.next_day(day, "Monday")),
        LOAD_TIME,
        offset,
    )


def calendar_quarter(date: Column | str = "date") -> list[Column]:
    """Extract ``year`` and ``quarter`` columns from a date."""
    return [F.year(date).alias("year"), F.quarter(date).alias("quarter")]
