"""Building blocks for derived columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_subtract, when

from deedlake.functions.numbers import is_true


def years_since(year: Column, as_of_year: int) -> Column:
    """Return the number of years from `year` to `as_of_year`, or null on integer overflow."""
    return try_subtract(lit(as_of_year), year)


def positive_flag(value: Column) -> Column:
    """Return true if the value is greater than 0, and false otherwise (including for null)."""
    return is_true(value > 0)


def size_class(
    value: Column, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound is >= the value, or `default` if none is or the value is null."""
    cases = [when(value <= bound, label) for label, bound in upper_bounds.items()]
    return coalesce(*cases, lit(default))
