"""Date and time expressions. Sources use timezone-naive local time, so none depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    substring,
    when,
)

from stallbook.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Matches 'YYYY-MM-DD HH:MM:SS' from year 1. A plain cast would also accept bare dates, fractional seconds and zones.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string as `timestamp_ntz`, returning null unless it is a valid timestamp in the exact format."""
    text = as_column(text)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a timestamp string and return its date, or null if it is invalid."""
    return parse_timestamp(text).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down: -0.5 seconds gives -1."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour days, rounded down: 26 hours gives 1 and -6 hours gives -1.

    `datediff` would count calendar day boundaries instead.
    """
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as 'YYYY-MM'."""
    return substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def to_month_index(year_month: ColumnOrName) -> Column:
    """Convert 'YYYY-MM' to an index where consecutive months differ by 1. Return null for ''."""
    year = substring(year_month, 1, 4)
    month = substring(year_month, 6, 2)
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def from_month_index(month_index: ColumnOrName) -> Column:
    """Convert a month index to 'YYYY-MM'. Inverse of `to_month_index`."""
    month_index = as_column(month_index)
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
