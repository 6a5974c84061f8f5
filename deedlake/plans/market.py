"""Market, property and geospatial reports."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import geography, market, properties, silver_reports
from deedlake.plans.common import AS_OF_YEAR, build_silver_sales, typed_sales
from deedlake.sales.business_rules import apply_business_rules
from deedlake.workspace import materialize


def zipcode_monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale counts, turnover and median prices per ZIP code and month, with a year-over-year comparison."""
    return market.monthly_market(typed_sales(spark, data_dir))


def feature_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver into a cube over lot class, renovation, basement and waterfront."""
    return silver_reports.feature_cube(build_silver_sales(spark, data_dir))


def top_sales_per_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priced sales per ZIP code and year."""
    return market.top_sales_by_price(typed_sales(spark, data_dir))


def price_rank_in_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's price percentile rank within its ZIP code and the overall market for its year."""
    return market.price_percentile_ranks(typed_sales(spark, data_dir))


def trailing_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day rolling median price and sale count per ZIP code."""
    return market.trailing_median_price(typed_sales(spark, data_dir))


def renovation_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly price premium of renovated properties over comparable unrenovated ones."""
    return market.renovation_premium(
        apply_business_rules(typed_sales(spark, data_dir), AS_OF_YEAR)
    )


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric attribute's Pearson and Spearman correlation with price."""
    return market.price_correlations(typed_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per ZIP code and for the overall market."""
    return market.approx_price_percentiles(typed_sales(spark, data_dir))


def approx_property_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per ZIP code and year, then estimate distinct properties at every rollup level."""
    sketches_df = materialize(
        market.build_property_sketches(typed_sales(spark, data_dir)),
        "property-summaries",
    )
    return market.rollup_property_sketches(sketches_df)


def latest_property_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale and the sale count for each property."""
    return properties.latest_state(typed_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of each property and compute the holding period and price gain."""
    return properties.repeat_sale_pairs(typed_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index, which controls for the mix of properties sold."""
    return properties.repeat_sales_index(typed_sales(spark, data_dir))


def property_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the IDs of each renumbered property to one canonical ID."""
    return properties.property_identity(typed_sales(spark, data_dir))


def nearest_15_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean areas of each property's 15 nearest neighbours, alongside the source values."""
    return geography.neighbourhood_areas(
        properties.latest_sales(typed_sales(spark, data_dir))
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's value from the five nearest comparable sales in the preceding year."""
    return geography.comparable_sales(typed_sales(spark, data_dir))


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale counts and median price per square foot on a map grid at three zoom levels."""
    return geography.price_map(typed_sales(spark, data_dir))


def dense_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sold properties by location into contiguous dense areas, independent of ZIP code boundaries."""
    return geography.dense_areas(typed_sales(spark, data_dir))
