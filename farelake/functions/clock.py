"""Arithmetic on wall-clock (`timestamp_ntz`) timestamps.

Trip timestamps have no time zone. `date_trunc`, `date_format`, `timestampdiff` and `unix_timestamp`
all convert through the session time zone, which shifts timestamps that fall in a daylight-saving
gap. The functions in this module avoid that conversion.
"""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, lit, raise_error, when

# Matches a valid month in yyyy-MM format.
MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"


def wall_clock(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def to_timestamp_ntz(value: Column) -> Column:
    """Cast a date, timestamp or string to `timestamp_ntz`. Unparseable strings fail the job."""
    parsed = value.try_cast("timestamp_ntz")
    parse_error = raise_error(concat(lit("Not a date or time: "), value.cast("string")))
    return when(value.isNotNull(), coalesce(parsed, parse_error))


def seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the start of year 1."""
    elapsed = timestamp - wall_clock(datetime.min)
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return a timestamp's bucket index. `bucket_width` must be a whole number of seconds."""
    elapsed_seconds = (timestamp - wall_clock(datetime.min)).cast("bigint")
    return floor(elapsed_seconds / int(bucket_width.total_seconds()))


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return day.cast("timestamp_ntz") + lit(timedelta(hours=1)) * hour


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_hour(timestamp.cast("date"), F.hour(timestamp))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return timestamp.cast("date").cast("string").substr(1, 7)


def month_start(month: Column) -> Column:
    """Return the first date of a yyyy-MM month."""
    return month.try_cast("date")


def in_month(timestamp: Column, month: Column) -> Column:
    """Return whether a timestamp falls in a yyyy-MM month, or null if either input is null."""
    return format_month(timestamp) == month


def list_month_dates(month: str) -> list[date]:
    """List every date in a yyyy-MM month. Raise ValueError if the month is invalid."""
    first_day = date.fromisoformat(f"{month}-01")
    num_days = calendar.monthrange(first_day.year, first_day.month)[1]
    return [first_day + timedelta(days=offset) for offset in range(num_days)]
