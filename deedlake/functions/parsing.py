"""Parse strings into typed values. Invalid input returns null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, try_to_timestamp, when

from deedlake.functions.numbers import finite_or_null
from deedlake.functions.text import COMPACT_TIMESTAMP, DOUBLE, INTEGER, matches

# Format of sale timestamps in the source data.
COMPACT_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"


def as_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, or `NaN` or `Infinity`.

    The format is validated first because a plain cast also accepts Java literals such as `12d` and `0x1p3`.
    """
    return when(matches(text, DOUBLE), text.try_cast("double"))


def as_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(matches(text, INTEGER), text.try_cast("int"))


def as_bigint(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def as_flag(text: Column) -> Column:
    """Parse an integer code as a boolean, where values greater than 0 are true."""
    return as_bigint(text) > 0


def as_count(text: Column) -> Column:
    """Parse a finite number and round it down to an int, so 0.75 bathrooms becomes 0."""
    return floor(finite_or_null(as_double(text))).try_cast("int")


def as_timestamp(text: Column) -> Column:
    """Parse a valid timestamp such as `20240131T093000` as UTC, regardless of the session time zone."""
    utc_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit(f"{COMPACT_TIMESTAMP_FORMAT}X")
    )
    return when(matches(text, COMPACT_TIMESTAMP), utc_timestamp)


def as_text(text: Column) -> Column:
    """Return the string unchanged, preserving leading zeros in codes."""
    return text
