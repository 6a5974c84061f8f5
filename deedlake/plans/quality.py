"""Business rules, derived columns and plausibility checks on typed sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedlake.analytics import anomalies, plausibility
from deedlake.jobs import cleanup
from deedlake.operators.versions import find_key_conflicts
from deedlake.plans.common import AS_OF_YEAR, build_silver_sales, typed_sales
from deedlake.sales import business_rules
from deedlake.sales.features import with_features
from deedlake.sales.schema import AGE, BASEMENT, LOT_CLASS, RENOVATED, SALE_KEY


def business_rule_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter typed sales by the business rules and add derived columns; nulls that fail no rule are kept."""
    return cleanup.clean_up(typed_sales(spark, data_dir), AS_OF_YEAR)


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale and violation: non-positive price or area, or years out of order."""
    return business_rules.list_violations(typed_sales(spark, data_dir))


def nonpositive_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a non-positive price."""
    return _filter_by_violation(spark, data_dir, "nonpositive_price")


def nonpositive_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a non-positive living or lot area."""
    return _filter_by_violation(spark, data_dir, "nonpositive_area")


def built_after_sale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales where the year built is after the sale year."""
    return _filter_by_violation(spark, data_dir, "built_after_sale")


def renovated_before_built_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales where the renovation year is before the year built."""
    return _filter_by_violation(spark, data_dir, "renovated_before_built")


def half_floor_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed sales, with floor counts rounded down for properties without a basement."""
    return business_rules.with_corrected_floors(typed_sales(spark, data_dir))


def half_floor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List half-floor rule violations `before` and `after` correction. The `after` stage should be empty."""
    before_df = typed_sales(spark, data_dir).withColumn("stage", lit("before"))
    after_df = half_floor_rule(spark, data_dir).withColumn("stage", lit("after"))
    violations_df = before_df.unionByName(after_df).where(
        business_rules.violates_half_floor_rule()
    )
    return violations_df.select("stage", "id", "floors", "sqft_basement")


def fractional_floors_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a fractional floor count and the result of applying the half-floor rule to each."""
    return cleanup.audit_fractional_floors(typed_sales(spark, data_dir))


def property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four derived columns for each sale, alongside their source columns."""
    source_columns = ["yr_built", "yr_renovated", "sqft_basement", "sqft_lot"]
    return _select_features(
        spark, data_dir, *source_columns, AGE, RENOVATED, BASEMENT, LOT_CLASS
    )


def property_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each sold property in the as-of year."""
    return _select_features(spark, data_dir, "yr_built", AGE)


def renovated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sold property was ever renovated."""
    return _select_features(spark, data_dir, "yr_renovated", RENOVATED)


def basement_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sold property has a basement."""
    return _select_features(spark, data_dir, "sqft_basement", BASEMENT)


def lot_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sold property's lot as small, medium or large."""
    return _select_features(spark, data_dir, "sqft_lot", LOT_CLASS)


def conflicting_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale keys with conflicting values, and list the columns that differ."""
    return find_key_conflicts(typed_sales(spark, data_dir), SALE_KEY)


def plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass silver validation but fail plausibility checks."""
    return plausibility.find_implausible_sales(build_silver_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price per square foot is an outlier for their ZIP code and year."""
    return plausibility.price_outliers(typed_sales(spark, data_dir))


def clipped_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible range of price per square foot for each ZIP code."""
    return plausibility.clipped_price_bounds(typed_sales(spark, data_dir))


def yearly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift in the main numeric columns."""
    return plausibility.yearly_drift(typed_sales(spark, data_dir))


def fill_missing_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing attributes from sales in the same ZIP code, without dropping any rows."""
    sales = typed_sales(spark, data_dir).select(
        *SALE_KEY, "zipcode", *plausibility.IMPUTED_COLUMNS
    )
    return plausibility.fill_missing_by_zipcode(sales)


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain each sale's anomaly score based on price, size, age and location."""
    return anomalies.anomaly_scores(typed_sales(spark, data_dir))


def _filter_by_violation(
    spark: SparkSession, data_dir: str, violation: str
) -> DataFrame:
    return typed_sales(spark, data_dir).where(business_rules.violations()[violation])


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return with_features(typed_sales(spark, data_dir), AS_OF_YEAR).select(
        *SALE_KEY, *columns
    )
