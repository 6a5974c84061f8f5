"""Numeric helpers that safely handle nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Check whether the value is finite; null for null input. NaN is false because Spark orders it above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_positive_finite(value: Column) -> Column:
    """Check whether the value is positive and finite, as required for prices and areas."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def safe_floor(value: Column) -> Column:
    """Return the floor as a double. Unlike `floor`, this preserves NaN, infinities and very large values."""
    return when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, floor(value).cast("double")
    ).otherwise(value)


def has_fraction(value: Column) -> Column:
    """Check whether the value is finite and has a fractional part."""
    return value != safe_floor(value)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))
