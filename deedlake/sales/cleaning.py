"""Repair, cast and validate raw sales to produce silver rows.

All transformations are narrow, so they run in one pass without a shuffle, in both batch and streaming jobs.
Column expressions are cached because they take thousands of JVM calls to build and are session-independent.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, isnull, lit, when

from deedlake.functions import parsing, text
from deedlake.functions.logic import all_of, all_not_null
from deedlake.operators.cleaning import (
    ColumnFunction,
    transform_columns,
    parse_columns_with_failures,
    strip_whitespace,
)
from deedlake.operators.phases import add_optimizer_barrier, filter_without_pushdown
from deedlake.operators.validation import Rules, first_failure
from deedlake.sales.business_rules import business_rules, apply_half_floor_rule
from deedlake.sales.features import with_features
from deedlake.sales.schema import (
    PLAIN_NUMBER_COLUMNS,
    SALE_COLUMNS,
    SILVER_SCHEMA,
    sale_columns_except,
)

ACCEPTED = "accepted"

# Per-column repairs for silver, applied after stripping whitespace.
REPAIRS: dict[str, ColumnFunction] = {
    "id": text.digits_only,
    "price": text.decimal_comma_to_point,
    "long": text.decimal_comma_to_point,
}

# Parser for each raw string column.
PARSERS: dict[str, ColumnFunction] = dict.fromkeys(SALE_COLUMNS, parsing.as_double) | {
    "id": parsing.as_bigint,
    "date": parsing.as_timestamp,
    "bathrooms": parsing.as_count,
    "bedrooms": parsing.as_count,
    "waterfront": parsing.as_flag,
    "view": parsing.as_int,
    "yr_built": parsing.as_int,
    "yr_renovated": parsing.as_int,
    "zipcode": parsing.as_text,
}
SILVER_PARSERS = PARSERS | {"floors": parsing.as_count}

_COUNT_COLUMNS = ["bathrooms", "bedrooms", "floors"]


def raw_value(name: str) -> Column:
    """Return the column holding a validated field's original string value."""
    return col(f"raw_{name}")


def repaired_value(name: str) -> Column:
    """Return the column holding a validated field's repaired string value."""
    return col(f"repaired_{name}")


def validation_outcome() -> Column:
    """Return a validated row's first failed rule, or `accepted` if it passed them all."""
    return coalesce(col("rule"), lit(ACCEPTED))


@cache
def silver_rules() -> Rules:
    """Return the silver validation rules, which check a row's typed, raw and repaired values."""
    business_checks = business_rules()
    return {
        "incomplete": all_of(raw_value(name).isNotNull() for name in SALE_COLUMNS),
        "numeric_text": col("has_plain_numbers"),
        "price": business_checks["price"],
        "date_shape": text.matches(repaired_value("date"), text.COMPACT_TIMESTAMP),
        "waterfront": all_not_null("waterfront"),
        "view": coalesce("view", parsing.as_bigint(repaired_value("view"))) >= 0,
        "longitude": text.matches(
            repaired_value("long"), text.signed_pattern(text.POINT_NUMBER)
        ),
        "id": all_not_null("id"),
        "areas": business_checks["areas"],
        "calendar": all_not_null("date"),
        "cast": all_not_null("view", "yr_built", "yr_renovated", *_COUNT_COLUMNS),
        "years": business_checks["years"],
    }


def rule_names() -> list[str]:
    """Return the silver rule names in evaluation order."""
    return list(silver_rules())


def validate_raw_sales(raw_df: DataFrame) -> DataFrame:
    """Cast raw rows and add a `rule` column with the first failed rule, or null for accepted rows.

    No rows are dropped, but only accepted rows are guaranteed to be fully cast. Each field's raw and repaired
    strings are retained, and other columns pass through.
    """
    return add_optimizer_barrier(
        _apply_repairs(raw_df)
        .withColumns(_parse_silver_columns())
        .withColumn("rule", _failed_rule())
    )


def _apply_repairs(raw_df: DataFrame) -> DataFrame:
    with_raw_df = raw_df.selectExpr(
        "*", *[f"{name} AS raw_{name}" for name in SALE_COLUMNS]
    )
    repaired_df = transform_columns(
        strip_whitespace(with_raw_df, SALE_COLUMNS), REPAIRS
    )
    renamed_df = repaired_df.withColumnsRenamed(
        {name: f"repaired_{name}" for name in SALE_COLUMNS}
    )
    has_plain_numbers = text.all_match(
        [*map(repaired_value, PLAIN_NUMBER_COLUMNS)], text.POINT_NUMBER
    )
    return renamed_df.withColumn("has_plain_numbers", has_plain_numbers)


@cache
def _parse_silver_columns() -> dict[str, Column]:
    """Build the cast expressions, sharing a single regex check across all plain numeric columns.

    Rows that fail the check skip those casts, because every failed cast throws and catches an exception.
    """

    def cast_numeric(name: str) -> Column:
        value = when(col("has_plain_numbers"), repaired_value(name))
        if name in _COUNT_COLUMNS:
            value = floor(value.try_cast("double"))
        return value.try_cast(SILVER_SCHEMA[name].dataType.simpleString())

    numeric_columns = set(PLAIN_NUMBER_COLUMNS) - {"zipcode"}
    return {
        name: (
            cast_numeric(name)
            if name in numeric_columns
            else PARSERS[name](repaired_value(name))
        )
        for name in SALE_COLUMNS
    }


@cache
def _failed_rule() -> Column:
    return first_failure(silver_rules())


def select_accepted(
    validated_df: DataFrame, as_of_year: int, *extra_columns: str
) -> DataFrame:
    """Return the rows that passed validation as silver rows, without deduplicating."""
    accepted_df = filter_without_pushdown(validated_df, col("rule").isNull())
    return with_features(accepted_df, as_of_year).select(
        *SILVER_SCHEMA.names, *extra_columns
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and first failed rule."""
    rejected_df = filter_without_pushdown(validated_df, col("rule").isNotNull())
    return rejected_df.select(
        *[raw_value(name).alias(name) for name in SALE_COLUMNS], "rule"
    )


def build_validation_results(raw_df: DataFrame) -> DataFrame:
    """Build compact validation results that feed both silver and quarantine, so the rules only run once.

    Accepted rows keep their typed values. Rejected rows keep only `rule` and their raw values in `delivered`.
    """
    is_rejected = all_not_null("rule")
    raw_values = when(is_rejected, array(*map(raw_value, SALE_COLUMNS))).alias(
        "delivered"
    )
    return validate_raw_sales(raw_df).select(
        *[when(~is_rejected, col(name)).alias(name) for name in SALE_COLUMNS],
        "rule",
        raw_values,
    )


def split_silver_and_quarantine(
    results_df: DataFrame, as_of_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split the persisted output of `build_validation_results` into silver and quarantine rows."""
    accepted_df = results_df.where(isnull("rule"))
    rejected_df = results_df.where(all_not_null("rule"))
    raw_columns = [
        col("delivered")[index].alias(name) for index, name in enumerate(SALE_COLUMNS)
    ]
    return with_features(accepted_df, as_of_year).select(
        *SILVER_SCHEMA.names
    ), rejected_df.select(*raw_columns, "rule")


def clean(raw_df: DataFrame, as_of_year: int, *extra_columns: str) -> DataFrame:
    """Transform raw sales into silver rows."""
    return select_accepted(validate_raw_sales(raw_df), as_of_year, *extra_columns)


def filter_by_rule(raw_df: DataFrame, rule_name: str) -> DataFrame:
    """Return the rows that pass the given silver rule as repaired strings, ignoring all other rules."""
    parsed_columns = {
        name: parse(repaired_value(name)) for name, parse in SILVER_PARSERS.items()
    }
    passed_df = filter_without_pushdown(
        _apply_repairs(raw_df).withColumns(parsed_columns), silver_rules()[rule_name]
    )
    return passed_df.select(
        *[repaired_value(name).alias(name) for name in SALE_COLUMNS]
    )


def repair_leniently(raw_df: DataFrame) -> DataFrame:
    """Repair rejected rows by stripping units from `floors` and fixing decimal commas in measures, even if negative."""
    repairs = dict.fromkeys(
        sale_columns_except("id", "date", "zipcode"),
        lambda value: text.decimal_comma_to_point(value, allow_minus=True),
    )
    return add_optimizer_barrier(
        transform_columns(
            strip_whitespace(raw_df, SALE_COLUMNS),
            repairs | {"floors": text.number_characters},
        )
    )


def cast_raw_sales(raw_df: DataFrame) -> DataFrame:
    """Cast raw sales without repairing or dropping rows; `failed_columns` lists the columns that failed to parse."""
    return parse_columns_with_failures(strip_whitespace(raw_df, SALE_COLUMNS), PARSERS)


def repair_floors(raw_df: DataFrame) -> DataFrame:
    """Parse malformed floor counts and apply the half-floor rule, keeping rows with a non-negative count.

    Neither step affects silver, which rejects malformed counts up front and stores floors as integers.
    """
    parsed_df = raw_df.select(
        "id",
        col("floors").alias("floors_raw"),
        "sqft_basement",
        parsing.as_double(text.number_characters(col("floors"))).alias("floors"),
    )
    basement_area = parsing.as_double(text.remove_whitespace(col("sqft_basement")))
    floors = col("floors")
    return filter_without_pushdown(parsed_df, floors >= 0).withColumn(
        "floors", apply_half_floor_rule(floors, basement_area)
    )
