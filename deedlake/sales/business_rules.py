"""Business rules for typed sales, independent of the raw text format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from deedlake.functions.dates import utc_year
from deedlake.functions.logic import all_of, any_of
from deedlake.functions.numbers import has_fraction, is_true, safe_floor
from deedlake.operators.validation import Rules, explode_violations
from deedlake.sales.features import with_features


def business_rules() -> Rules:
    """Return the conditions a valid sale must satisfy. A renovation after the sale is allowed."""
    yr_built = col("yr_built")
    yr_renovated = col("yr_renovated")
    return {
        "price": col("price") > 0,
        "areas": (col("sqft_living") > 0) & (col("sqft_lot") > 0),
        "years": yr_built.between(1, utc_year(col("date")))
        & ((yr_renovated == 0) | (yr_renovated >= yr_built)),
    }


def violations() -> Rules:
    """Return the violation conditions by name. A null fails a business rule but does not count as a violation."""
    yr_built = col("yr_built")
    yr_renovated = col("yr_renovated")
    return {
        "nonpositive_price": col("price") <= 0,
        "nonpositive_area": (col("sqft_living") <= 0) | (col("sqft_lot") <= 0),
        "built_after_sale": yr_built > utc_year(col("date")),
        "renovated_before_built": (yr_renovated > 0) & (yr_renovated < yr_built),
    }


def has_no_basement(basement_area: Column) -> Column:
    """Return true only if the basement area is non-null and 0 or less."""
    return is_true(basement_area <= 0)


def apply_half_floor_rule(floors: Column, basement_area: Column) -> Column:
    """Round the floor count down if there is no basement, since fractional floors are only valid with one."""
    return when(has_no_basement(basement_area), safe_floor(floors)).otherwise(floors)


def violates_half_floor_rule() -> Column:
    """Return whether a typed sale has a fractional floor count and no basement."""
    return has_fraction(col("floors")) & has_no_basement(col("sqft_basement"))


def with_corrected_floors(sales: DataFrame) -> DataFrame:
    """Apply the half-floor rule to typed sales."""
    return sales.withColumn(
        "floors", apply_half_floor_rule(col("floors"), col("sqft_basement"))
    )


def apply_business_rules(sales: DataFrame, as_of_year: int) -> DataFrame:
    """Keep the typed sales that pass every rule, correct their floor counts and add the derived columns."""
    return with_features(
        with_corrected_floors(sales.where(all_of(business_rules().values()))),
        as_of_year,
    )


def list_violations(sales: DataFrame) -> DataFrame:
    """Return one row per typed sale and violation, including the columns the rules check."""
    conditions = violations()
    output_columns = [
        "id",
        "date",
        "price",
        "sqft_living",
        "sqft_lot",
        "yr_built",
        "yr_renovated",
    ]
    return explode_violations(
        sales.where(any_of(conditions.values())), conditions, "rule", output_columns
    )
