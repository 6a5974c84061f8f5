"""Helpers for combining conditions and escaping column names and SQL literals."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str | None) -> str:
    """Escape a string as a Spark SQL literal, also preventing `${variable}` substitution."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column(name: str) -> Column:
    """Reference a top-level column by its exact name. Use this for names that come from external headers."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Check whether all of the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)
