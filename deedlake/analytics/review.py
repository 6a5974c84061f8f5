"""Full data quality review of raw sales before cleaning, covering string formats and invalid values."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    find_in_set,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from deedlake.analytics import raw_profile
from deedlake.functions import text
from deedlake.functions.logic import all_of
from deedlake.functions.numbers import has_fraction
from deedlake.operators import profiling
from deedlake.operators.cleaning import strip_whitespace
from deedlake.sales import business_rules
from deedlake.sales.cleaning import cast_raw_sales
from deedlake.sales.schema import PLAIN_NUMBER_COLUMNS, SALE_COLUMNS

_ALL_COLUMNS = "*"
_SUMMARY_STATS = ("mean", "stddev", "min", "max")


def review(raw: DataFrame, preview_rows: int = 10) -> dict[str, DataFrame]:
    """Return the summary `report`, the schema, a preview and each audit's detail rows, keyed by name."""
    typed = cast_raw_sales(raw)
    fractional_floors = typed.where(has_fraction(col("floors"))).select(
        "id", "floors", "sqft_basement"
    )
    return {
        "report": review_report(raw),
        "schema": profiling.describe_schema(typed.select(*SALE_COLUMNS)),
        "preview": profiling.preview(raw, preview_rows),
        "numeric_text": raw_profile.numeric_text_audit(raw),
        "cast_failures": typed.where(col("failed_columns") != ""),
        "fractional_floors": fractional_floors.withColumn(
            "no_basement", business_rules.violates_half_floor_rule()
        ),
        "rule_violations": business_rules.list_violations(typed),
    }


def review_report(raw: DataFrame) -> DataFrame:
    """Combine the profile and price summary with counts of format errors, cast failures and rule violations."""
    prices = profiling.numeric_summary(strip_whitespace(raw.select("price")))
    invalid = raw_profile.invalid_text_values(raw).withColumnRenamed("value", "item")
    invalid_number_conditions = {
        ("numeric_text", name, _ALL_COLUMNS): ~text.matches(
            col(name), text.POINT_OR_COMMA_NUMBER
        )
        for name in PLAIN_NUMBER_COLUMNS
    }
    sections = [
        raw_profile.bronze_profile(raw),
        prices.unpivot(
            ["column_name", "n"], _SUMMARY_STATS, "item", "value"
        ).withColumn("measure", lit("summary")),
        invalid.withColumn("measure", lit("invalid_text")),
        _count_conditions(
            strip_whitespace(raw.select(*PLAIN_NUMBER_COLUMNS)),
            invalid_number_conditions,
        ),
        _typed_audits(cast_raw_sales(raw)),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )


def _typed_audits(typed: DataFrame) -> DataFrame:
    """Count cast failures and audit results. Each rule counts only rows known to pass all earlier rules."""
    failed = col("failed_columns")
    floors = col("floors")
    basement_area = col("sqft_basement")
    audits = {
        "fractional_floors": has_fraction(floors),
        "no_basement": business_rules.violates_half_floor_rule(),
    }
    prior_checks = []
    for name, is_violated in business_rules.violations().items():
        audits[name] = all_of(prior_checks) & is_violated
        prior_checks.append(~is_violated)
    is_uncorrected = has_fraction(
        business_rules.apply_half_floor_rule(floors, basement_area)
    ) & (basement_area <= 0)
    error = raise_error(
        "The half-floor rule left a fractional floor on a sale without a basement."
    )
    audits["kept"] = when(is_uncorrected, error).otherwise(
        all_of(business_rules.business_rules().values())
    )

    conditions = {
        ("cast_failure", name, _ALL_COLUMNS): find_in_set(lit(name), failed) > 0
        for name in SALE_COLUMNS
    }
    return _count_conditions(
        typed,
        conditions
        | {("audit", _ALL_COLUMNS, name): cond for name, cond in audits.items()},
    )


def _count_conditions(
    df: DataFrame, conditions: dict[tuple[str, str, str], Column]
) -> DataFrame:
    """Count the rows matching each condition in a single pass, returning one row per (measure, column, item)."""
    counts = array(
        *[
            struct(*map(lit, labels), count_if(cond))
            for labels, cond in conditions.items()
        ]
    )
    return (
        df.agg(counts.alias("counts"))
        .select(inline("counts"))
        .toDF("measure", "column_name", "item", "n")
    )
