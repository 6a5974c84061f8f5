"""Extract UTC date parts from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month as a date."""
    return trunc(utc_day(timestamp), "month")


def utc_month_label(timestamp: Column) -> Column:
    """Format the UTC month as `yyyy-MM`."""
    return substring_index(utc_day(timestamp).cast("string"), "-", 2)


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year as an int."""
    return year(utc_day(timestamp))
