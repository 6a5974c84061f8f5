"""Row-level cleaning transformations for string data. None of them triggers a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, when
from pyspark.sql.types import StringType

from deedlake.functions.logic import column, all_not_null
from deedlake.functions.text import matches, join_matching_names, remove_whitespace
from deedlake.operators.phases import add_optimizer_barrier

ColumnFunction = Callable[[Column], Column]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def strip_whitespace(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove all ASCII whitespace from `columns`, which defaults to every string column.

    Few rows contain whitespace, so a single check per row lets most of them skip the per-column replacements.
    """
    is_clean, strip_exprs = _build_strip_expressions(
        tuple(get_string_columns(df) if columns is None else columns)
    )
    return add_optimizer_barrier(
        df.withColumn("_tidy", is_clean).withColumns(strip_exprs).drop("_tidy")
    )


@cache
def _build_strip_expressions(
    columns: tuple[str, ...],
) -> tuple[Column, dict[str, Column]]:
    is_clean = F.col("_tidy")
    inputs = {name: column(name) for name in columns}
    strip_exprs = {
        name: when(is_clean, col).otherwise(remove_whitespace(col))
        for name, col in inputs.items()
    }
    return matches(concat_ws("", *inputs.values()), r"\S*+"), strip_exprs


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns`. Empty strings and NaN are not treated as null."""
    return df.where(all_not_null(*(df.columns if columns is None else columns)))


def transform_columns(
    df: DataFrame, transforms: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Apply each transform to its named column in a single projection."""
    return df.withColumns(
        {name: transform(column(name)) for name, transform in transforms.items()}
    )


def parse_columns_with_failures(
    df: DataFrame, parsers: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Parse the named columns and add `failed_columns`, listing those whose non-null input parsed to null."""
    was_not_null = F.col("_had_value")
    failure_conditions = {
        name: was_not_null[i] & column(name).isNull() for i, name in enumerate(parsers)
    }
    flagged_df = df.withColumn(
        "_had_value", array(*[column(name).isNotNull() for name in parsers])
    )
    parsed_df = add_optimizer_barrier(transform_columns(flagged_df, parsers))
    return parsed_df.withColumn(
        "failed_columns", join_matching_names(failure_conditions)
    ).drop("_had_value")
