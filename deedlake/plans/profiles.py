"""Profiling reports that identify data quality issues in the raw sales before cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from deedlake.analytics import raw_profile
from deedlake.functions.parsing import as_flag
from deedlake.functions.text import number_format
from deedlake.operators import profiling, sketches
from deedlake.operators.cleaning import strip_whitespace
from deedlake.operators.discovery import discover_rules
from deedlake.plans.common import raw_sales, build_silver_sales
from deedlake.sales.schema import SALE_COLUMNS, sale_columns_except
from deedlake.sources.tables import read_table


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, duplicates, price formats, date formats and categorical codes in one report."""
    return raw_profile.bronze_profile(raw_sales(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column names and types before and after cleaning."""
    stages = {
        "bronze": raw_sales(spark, data_dir),
        "silver": build_silver_sales(spark, data_dir),
    }
    return _union_with_labels(
        "stage", {stage: profiling.describe_schema(df) for stage, df in stages.items()}
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw rows in a deterministic order."""
    return profiling.preview(raw_sales(spark, data_dir), 10)


def empty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty or whitespace-only values per column."""
    return profiling.missing_counts(_read_stripped_sales(spark, data_dir)).drop(
        "n_null"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column."""
    return profiling.missing_counts(raw_sales(spark, data_dir)).drop("n_empty")


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are missing together, to show the impact of dropping incomplete rows."""
    return profiling.missing_patterns(raw_sales(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups of full-row duplicates."""
    return profiling.count_duplicate_groups(_read_stripped_sales(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-row duplicates with their occurrence counts."""
    return profiling.duplicate_rows(_read_stripped_sales(spark, data_dir))


def describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of prices that parse as finite numbers."""
    return profiling.numeric_summary(_read_stripped_sales(spark, data_dir, "price"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of every numeric column."""
    return profiling.numeric_summary(
        _read_stripped_sales(
            spark, data_dir, *sale_columns_except("id", "date", "zipcode")
        )
    )


def number_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prices by number format: decimal point, decimal comma or neither."""
    by_format = _read_stripped_sales(spark, data_dir, "price").groupBy(
        number_format(col("price")).alias("padrao")
    )
    return by_format.agg(count("*").alias("n"))


def invalid_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices, longitudes and IDs with an invalid format."""
    return raw_profile.invalid_text_values(raw_sales(spark, data_dir))


def invalid_format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are not plain unsigned numbers."""
    return raw_profile.invalid_text_values(raw_sales(spark, data_dir), "price")


def longitude_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return longitudes that are not plain numbers."""
    return raw_profile.invalid_text_values(raw_sales(spark, data_dir), "long")


def id_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that contain non-digit characters."""
    return raw_profile.invalid_text_values(raw_sales(spark, data_dir), "id")


def numeric_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per row, which plain numeric columns contain something other than an unsigned number."""
    return raw_profile.numeric_text_audit(raw_sales(spark, data_dir))


def mask_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format masks in each column, most frequent first."""
    return profiling.mask_frequencies(
        _read_stripped_sales(spark, data_dir)
    ).withColumnRenamed("mask", "padrao")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of `view`, `waterfront`, and `waterfront` parsed as a boolean."""
    codes_df = _read_stripped_sales(spark, data_dir, "waterfront", "view")
    return profiling.value_counts(
        codes_df.withColumn(
            "waterfront_flag", as_flag(col("waterfront")).cast("string")
        )
    )


def distinct_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `floors` strings after stripping whitespace."""
    return _read_stripped_sales(spark, data_dir, "floors").distinct()


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values and the exact distinct count for each column."""
    return profiling.top_values(_read_stripped_sales(spark, data_dir), 20)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost approximate distinct counts for each column and for full rows."""
    return sketches.distinct_profile(_read_stripped_sales(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of rows, such as high-volume ZIP codes and placeholders."""
    return sketches.frequent_values(_read_stripped_sales(spark, data_dir), share=0.01)


def validation_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest format, range and cross-column validation rules that nearly all raw sales satisfy."""
    return discover_rules(_read_stripped_sales(spark, data_dir))


def any_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and duplicate values in three non-sales tables: `documents`, `customer` and `events`."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("documents", "customer", "events")
    }
    profiles = {
        name: profiling.column_profile(strip_whitespace(df))
        for name, df in tables.items()
    }
    return _union_with_labels("table_name", profiles)


def _read_stripped_sales(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return strip_whitespace(
        raw_sales(spark, data_dir).select(*(columns or SALE_COLUMNS))
    )


def _union_with_labels(label_col: str, reports: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(name).alias(label_col), "*") for name, df in reports.items()],
    )
