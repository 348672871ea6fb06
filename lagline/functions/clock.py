"""Expressions for epoch seconds, hourly buckets and local time. The session time zone is assumed to be UTC."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIMEZONE = "Europe/Stockholm"
SECONDS_PER_HOUR = 3600

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Values outside the years 1 to 9999 become null."""
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))


def floor_hour(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded down to the hour."""
    return epoch_to_timestamp(
        F.try_subtract(seconds, F.pmod(seconds, SECONDS_PER_HOUR))
    )


def nearest_hour(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest hour. Ties round up."""
    return floor_hour(F.try_add(seconds, F.lit(SECONDS_PER_HOUR // 2)))


def local_clock(instant: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in `zone`, still labelled as UTC to match the weather tables."""
    return F.from_utc_timestamp(instant, zone)


def make_timestamp_in_year(
    timestamp_col: str, month: str, day: str, hour: str
) -> Column:
    """Build a timestamp from `month`, `day` and `hour` in the year of `timestamp_col`, or null if it is invalid."""
    return F.try_make_timestamp(
        F.year(timestamp_col), month, day, hour, F.lit(0), F.lit(0)
    )


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-03-25T08:00:00+00:00."""
    return F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ssxxx")


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is the partition key of the hourly tables."""
    return F.trunc(timestamp, "month")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from `start_date` to `end_date` inclusive. An empty range yields no rows."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclic value as sine and cosine, rounded to nine decimals, so that 23:00 is adjacent to 00:00."""
    angle = value * (2 * math.pi / period)
    # Adding zero normalizes -0.0 to 0.0.
    sine, cosine = (
        F.rint(trig_fn(angle) * 1e9) / 1e9 + 0.0 for trig_fn in (F.sin, F.cos)
    )
    return sine, cosine
