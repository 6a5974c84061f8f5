"""Data profiling for raw sales, before any rules are applied. Whitespace is stripped first, as in silver."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack, when

from deedlake.functions import text
from deedlake.operators import profiling
from deedlake.operators.cleaning import strip_whitespace
from deedlake.sales.schema import PLAIN_NUMBER_COLUMNS

_ALL_COLUMNS = "*"


def bronze_profile(raw: DataFrame) -> DataFrame:
    """Report missing values, duplicates, price formats, date patterns and code frequencies in long format."""
    stripped = strip_whitespace(raw)
    missing = profiling.missing_counts(stripped).select(
        stack(lit(2), lit("null_count"), "n_null", lit("empty_count"), "n_empty").alias(
            "measure", "n"
        ),
        "column_name",
        lit(_ALL_COLUMNS).alias("item"),
    )
    duplicates = profiling.count_duplicate_groups(stripped).withColumns(
        {
            "measure": lit("duplicate_groups"),
            "column_name": lit(_ALL_COLUMNS),
            "item": lit(_ALL_COLUMNS),
        }
    )
    items = strip_whitespace(
        raw.select("price", "date", "waterfront", "view", "floors")
    ).withColumns(
        {"price": text.number_format(col("price")), "date": text.mask(col("date"))}
    )
    column_name = col("column_name")
    measure = (
        when(column_name == "price", "number_format")
        .when(column_name == "date", "mask")
        .otherwise("value")
    )
    frequencies = (
        profiling.value_counts(items)
        .withColumnRenamed("value", "item")
        .withColumn("measure", measure)
    )
    report = reduce(DataFrame.unionByName, [missing, duplicates, frequencies])
    return report.select("measure", "column_name", "item", "n")


def invalid_format_conditions() -> dict[str, Column]:
    """Return an invalid-format condition for each column with its own format. Null is invalid only for price."""
    return {
        "price": text.number_format(col("price")) == text.INVALID_LABEL,
        "long": ~text.matches(
            col("long"), text.signed_pattern(text.POINT_OR_COMMA_NUMBER)
        ),
        "id": ~text.matches(col("id"), text.DIGITS),
    }


def invalid_text_values(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct malformed values in the given columns (default: price, longitude and id)."""
    checks = {
        name: check
        for name, check in invalid_format_conditions().items()
        if name in columns or not columns
    }
    return profiling.invalid_values(strip_whitespace(raw.select(*checks)), checks)


def numeric_text_audit(raw: DataFrame) -> DataFrame:
    """Find rows where a plain numeric column is not an unsigned number. Unlike silver, accept decimal commas."""
    stripped = strip_whitespace(raw.select("id", *PLAIN_NUMBER_COLUMNS))
    return profiling.audit_formats(
        stripped, PLAIN_NUMBER_COLUMNS, text.POINT_OR_COMMA_NUMBER, "id"
    )
