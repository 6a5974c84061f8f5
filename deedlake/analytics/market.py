"""Price and volume metrics by zipcode and time period, computed from typed sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, month, try_divide, year

from deedlake.analytics.measures import (
    has_price,
    has_price_per_sqft,
    price_per_sqft,
    sale_year,
)
from deedlake.functions.dates import utc_day, utc_month
from deedlake.functions.logic import all_not_null
from deedlake.functions.numbers import is_finite
from deedlake.operators.ordered import top_per_group, with_cume_dist
from deedlake.operators.quantiles import exact_quantiles, median
from deedlake.operators.rolling import trailing_median
from deedlake.operators.sketches import (
    distinct_sketch,
    estimate_merged_cardinality,
    quantiles_with_total,
)
from deedlake.operators.skew import lookup_join
from deedlake.operators.statistics import correlations
from deedlake.sales.schema import RENOVATED, sale_columns_except


def monthly_market(sales: DataFrame) -> DataFrame:
    """Compute sale count, total value, median prices and the year-over-year price ratio per zipcode and month."""
    valid_sales = sales.where(all_not_null("zipcode", "date") & has_price_per_sqft())
    monthly_stats = exact_quantiles(
        valid_sales.select(
            "zipcode",
            utc_month(col("date")).alias("sale_month"),
            "price",
            price_per_sqft(),
        ),
        ["zipcode", "sale_month"],
        {
            "median_price": median("price"),
            "median_price_per_sqft": median("price_per_sqft"),
        },
        F.count("*").alias("n_sales"),
        F.sum("price").alias("total_price"),
    )
    month_index = year("sale_month") * 12 + month("sale_month")
    prior_year_window = (
        Window.partitionBy("zipcode").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_stats.withColumn(
        "year_ago_ratio",
        try_divide("median_price", F.max("median_price").over(prior_year_window)),
    )


def top_sales_by_price(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` highest-priced sales per zipcode and year, deduplicating before ranking."""
    valid_sales = sales.where(all_not_null("id", "date", "zipcode") & has_price())
    deduplicated = (
        valid_sales.select("zipcode", "id", "date", "price")
        .distinct()
        .withColumn("sale_year", sale_year())
    )
    top_sales = top_per_group(
        deduplicated,
        ["zipcode", "sale_year"],
        [desc("price"), asc("date"), asc("id")],
        count,
    )
    return top_sales.select("zipcode", "sale_year", "rank", "id", "date", "price")


def price_percentile_ranks(sales: DataFrame) -> DataFrame:
    """Compute each sale's price percentile (`cume_dist`) within its year, both by zipcode and market-wide."""
    valid_sales = sales.where(all_not_null("zipcode", "date") & has_price()).select(
        "id", "date", "zipcode", "price", sale_year()
    )
    partition_keys = {
        "zipcode_position": ["sale_year", "zipcode"],
        "market_position": ["sale_year"],
    }
    return with_cume_dist(valid_sales, "price", partition_keys).drop("sale_year")


def trailing_median_price(sales: DataFrame, days: int = 90) -> DataFrame:
    """Compute the sale count and median price over a trailing window of `days` days, per zipcode and sale day."""
    valid_sales = sales.where(all_not_null("zipcode", "date") & has_price()).withColumn(
        "sale_day", utc_day(col("date"))
    )
    medians = trailing_median(valid_sales, ["zipcode"], "sale_day", "price", days)
    return medians.withColumnsRenamed({"n": "n_sales", "median": "median_price"})


def renovation_premium(validated_sales: DataFrame) -> DataFrame:
    """Compute the yearly median ratio of a renovated property's price per square foot to its peer group's median.

    Peers are unrenovated sales with the same year, zipcode and grade. The input must include the derived columns.
    """
    peer_keys = ["sale_year", "zipcode", "grade"]
    eligible_sales = validated_sales.where(
        all_not_null("zipcode") & has_price_per_sqft() & is_finite(col("grade"))
    )
    eligible_sales = eligible_sales.select(
        sale_year(), "zipcode", "grade", RENOVATED, price_per_sqft()
    )
    peer_medians = exact_quantiles(
        eligible_sales.where(~col(RENOVATED)),
        peer_keys,
        {"peer_rate": median("price_per_sqft")},
    )
    renovated_sales = lookup_join(
        eligible_sales.where(RENOVATED), peer_medians, peer_keys
    )
    return exact_quantiles(
        renovated_sales.select(
            "sale_year", try_divide("price_per_sqft", "peer_rate").alias("ratio")
        ),
        ["sale_year"],
        {"median_ratio": median("ratio")},
        F.count("*").alias("n_renovated"),
        F.count("ratio").alias("n_matched"),
    )


def price_correlations(sales: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between price and each numeric attribute."""
    attributes = sale_columns_except("id", "date", "price", "waterfront", "zipcode")
    return correlations(sales.where(has_price()), "price", attributes)


def approx_price_percentiles(
    sales: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate price percentiles per zipcode. Market-wide rows have a null `zipcode`."""
    estimates = quantiles_with_total(
        sales.where(all_not_null("zipcode") & has_price()), "zipcode", "price", percents
    )
    return estimates.select(
        "zipcode", "percent", "n", col("estimate").alias("approx_price")
    )


def build_property_sketches(sales: DataFrame) -> DataFrame:
    """Compute the row count and a compact, mergeable distinct-count sketch of property ids per zipcode and year."""
    valid_sales = sales.where(all_not_null("id", "date", "zipcode"))
    return valid_sales.groupBy("zipcode", sale_year()).agg(
        F.count("*").alias("n_rows"), distinct_sketch("id").alias("properties")
    )


def rollup_property_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct property counts per zipcode and year, per zipcode, per year and overall."""
    return sketches.cube("zipcode", "sale_year").agg(
        F.sum("n_rows").alias("n_rows"),
        estimate_merged_cardinality("properties").alias("approx_properties"),
    )
