"""Queries that run each cleaning step in isolation, and audit reports on the combined steps.

In the silver pipeline, an earlier rule often masks a later one. A step run in isolation sees the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedlake.analytics import cleaning_audit
from deedlake.functions import parsing, text
from deedlake.operators import cleaning as steps
from deedlake.operators.phases import filter_without_pushdown
from deedlake.plans.common import raw_sales
from deedlake.sales import cleaning
from deedlake.sales.cleaning import PARSERS, REPAIRS, SILVER_PARSERS, filter_by_rule
from deedlake.sales.schema import SALE_COLUMNS
from deedlake.sources.tables import read_table


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all ASCII whitespace from the raw sales."""
    return steps.strip_whitespace(read_table(spark, data_dir, "raw_sales"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw sales that have a null in any column."""
    return steps.drop_incomplete(read_table(spark, data_dir, "raw_sales"), SALE_COLUMNS)


def repair_price_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the decimal comma in `price` with a decimal point."""
    return _transform_raw_sales(spark, data_dir, price=REPAIRS["price"])


def repair_longitude_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the decimal comma in unsigned `long` values with a decimal point."""
    return _transform_raw_sales(spark, data_dir, long=REPAIRS["long"])


def id_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-digit characters from `id`."""
    return _transform_raw_sales(spark, data_dir, id=REPAIRS["id"])


def repair_floors_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove everything except digits and decimal separators from `floors`."""
    return _transform_raw_sales(spark, data_dir, floors=text.number_characters)


def waterfront_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `waterfront` as a flag. Non-integer values become null."""
    return _transform_raw_sales(spark, data_dir, waterfront=PARSERS["waterfront"])


def parse_sale_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `date` as a timestamp in the source format. Invalid values become null."""
    return _transform_raw_sales(spark, data_dir, date=PARSERS["date"])


def floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round `bathrooms`, `bedrooms` and `view` down to integers."""
    return _transform_raw_sales(
        spark,
        data_dir,
        **dict.fromkeys(["bathrooms", "bedrooms", "view"], parsing.as_count)
    )


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sales to the silver column types. Unparseable values become null."""
    return _transform_raw_sales(spark, data_dir, **SILVER_PARSERS)


def require_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose plain numeric columns all contain unsigned numbers."""
    return filter_by_rule(raw_sales(spark, data_dir), "numeric_text")


def require_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose price is a positive number."""
    return filter_by_rule(raw_sales(spark, data_dir), "price")


def require_date_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose date matches the source format, whether or not it is a valid calendar date."""
    return filter_by_rule(raw_sales(spark, data_dir), "date_shape")


def require_view_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose view score is a non-negative integer."""
    return filter_by_rule(raw_sales(spark, data_dir), "view")


def require_longitude_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose longitude is a plain number."""
    return filter_by_rule(raw_sales(spark, data_dir), "longitude")


def require_valid_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose ID has digits that fit in a 64-bit integer."""
    return filter_by_rule(raw_sales(spark, data_dir), "id")


def require_positive_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose living and lot areas are positive."""
    return filter_by_rule(raw_sales(spark, data_dir), "areas")


def require_consistent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose build year is no later than the sale year or the renovation year, if any."""
    return filter_by_rule(raw_sales(spark, data_dir), "years")


def require_floors_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales whose unrepaired floor count is a non-negative number."""
    return filter_without_pushdown(
        strip_whitespace(spark, data_dir), parsing.as_double(col("floors")) >= 0
    )


def floors_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dirty floor counts before and after applying the repair and the half-floor rule."""
    return cleaning.repair_floors(raw_sales(spark, data_dir))


def cast_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to typed values and list the fields that failed to parse."""
    return cleaning.cast_raw_sales(raw_sales(spark, data_dir))


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reach, fail and pass each silver validation rule."""
    return cleaning_audit.rejection_funnel(raw_sales(spark, data_dir))


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value changed by the silver repairs, along with its repaired value."""
    return cleaning_audit.repair_log(raw_sales(spark, data_dir))


def id_repair_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct raw IDs that the repair normalizes to the same number."""
    return cleaning_audit.id_repair_collisions(raw_sales(spark, data_dir))


def zipcode_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues by ZIP code and issue type."""
    return cleaning_audit.zipcode_scorecard(raw_sales(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty random raw rows for each silver validation outcome."""
    return cleaning_audit.review_sample(raw_sales(spark, data_dir))


def _transform_raw_sales(
    spark: SparkSession, data_dir: str, **transforms: steps.ColumnFunction
) -> DataFrame:
    return steps.transform_columns(strip_whitespace(spark, data_dir), transforms)
