"""Plausibility checks, outlier detection and imputation for typed sales, based on per-zipcode statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from deedlake.analytics.measures import has_price_per_sqft, price_per_sqft, sale_year
from deedlake.functions.dates import utc_day, utc_month
from deedlake.functions.logic import any_of, all_not_null
from deedlake.functions.numbers import finite_or_null, is_finite
from deedlake.operators.clipping import clip_log_outliers
from deedlake.operators.quantiles import (
    Quantile,
    exact_quantiles,
    lower_median,
    overall_quantiles,
)
from deedlake.operators.skew import lookup_join
from deedlake.operators.statistics import distribution_drift
from deedlake.operators.validation import explode_violations
from deedlake.sales.changes import has_sale_key
from deedlake.sales.schema import SALE_KEY
from deedlake.session import concurrently
from deedlake.workspace import materialize

IMPUTED_COLUMNS = ("bedrooms", "bathrooms", "sqft_living", "condition", "grade")
DRIFT_COLUMNS = ("price", "sqft_living", "sqft_lot", "grade", "yr_built")


def find_implausible_sales(silver: DataFrame, max_degrees: float = 1.0) -> DataFrame:
    """Find implausible sales that passed silver validation, returning one row per failed check."""
    area_diff = F.abs(col("sqft_above") + col("sqft_basement") - col("sqft_living"))
    row_checks = {
        "area_sum": area_diff > 1,
        "renovated_after_sale": col("yr_renovated") > sale_year(),
        "price_not_finite": ~is_finite(col("price")),
    }
    output_columns = ["id", "date", "zipcode"]
    coordinates = ["lat", "long"]
    sales = materialize(
        silver.withColumns(row_checks).select(
            *output_columns, *coordinates, *row_checks
        ),
        "doubts",
    )
    zipcode_centres = exact_quantiles(
        sales,
        ["zipcode"],
        {f"usual_{axis}": lower_median(axis) for axis in coordinates},
    )
    is_far = any_of(
        F.abs(col(axis) - col(f"usual_{axis}")) > max_degrees for axis in coordinates
    )
    checks = {name: col(name) for name in row_checks} | {"far_from_zipcode": is_far}
    return explode_violations(
        lookup_join(sales, zipcode_centres, ["zipcode"]),
        checks,
        "finding",
        output_columns,
    )


def price_outliers(sales: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find sales whose price per square foot is outside the Tukey (IQR) fences for their zipcode and year."""
    keys = ["zipcode", "sale_year"]
    valid_sales = sales.where(all_not_null("zipcode", "date") & has_price_per_sqft())
    valid_sales = valid_sales.select(
        "id", "date", "zipcode", sale_year(), price_per_sqft()
    )
    quartiles = {
        "q1": Quantile("price_per_sqft", 25),
        "q3": Quantile("price_per_sqft", 75),
    }
    unit_price = col("price_per_sqft")
    q1 = col("q1")
    q3 = col("q3")
    side = when(unit_price < q1 - iqr_multiplier * (q3 - q1), "low").when(
        unit_price > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    with_quartiles = lookup_join(
        valid_sales, exact_quantiles(valid_sales, keys, quartiles), keys, "inner"
    )
    return (
        with_quartiles.withColumn("side", side)
        .where(all_not_null("side"))
        .drop("sale_year")
    )


def clipped_price_bounds(sales: DataFrame, n_stddevs: float = 3.0) -> DataFrame:
    """Compute price per square foot bounds for each zipcode by sigma-clipping outliers until none remain."""
    valid_sales = sales.where(all_not_null("zipcode") & has_price_per_sqft()).select(
        "zipcode", price_per_sqft()
    )
    bounds = clip_log_outliers(valid_sales, "zipcode", "price_per_sqft", n_stddevs)
    return bounds.withColumnRenamed("passes", "rounds")


def fill_missing_by_zipcode(
    sales: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> DataFrame:
    """Impute nulls with the zipcode median, falling back to the global median. `n_filled` counts imputed values."""
    finite_df = sales.select(
        "zipcode", *[finite_or_null(col(name)).alias(name) for name in columns]
    )
    medians = {f"usual_{name}": lower_median(name) for name in columns}
    with_zipcode_medians, global_medians = concurrently(
        sales.sparkSession,
        lambda: lookup_join(
            sales,
            exact_quantiles(
                finite_df.where(all_not_null("zipcode")), ["zipcode"], medians
            ),
            ["zipcode"],
        ),
        lambda: overall_quantiles(finite_df, medians),
    )
    fill_values = {
        name: coalesce(f"usual_{name}", lit(global_medians[f"usual_{name}"])).cast(
            sales.schema[name].dataType
        )
        for name in columns
    }
    n_filled = sum(
        (isnull(name) & fill_value.isNotNull()).cast("int")
        for name, fill_value in fill_values.items()
    )
    imputed = {
        name: coalesce(name, fill_value) for name, fill_value in fill_values.items()
    }
    return with_zipcode_medians.withColumns({**imputed, "n_filled": n_filled}).drop(
        *medians
    )


def yearly_drift(sales: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure each column's distribution drift from one sale year to the next."""
    return distribution_drift(
        sales.where(all_not_null("date")).select(sale_year(), *columns),
        "sale_year",
        columns,
    )


def report_lag(changes: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Compute the reporting lag of new sales in days, per sale month, to help size the refresh lookback window."""
    inserts = changes.where((col("change_type") == "insert") & has_sale_key())
    first_reported = inserts.groupBy(*SALE_KEY).agg(
        F.min("recorded_at").alias("reported_at")
    )
    lags = first_reported.select(
        utc_month(col("date")).alias("sale_month"),
        datediff(utc_day(col("reported_at")), utc_day(col("date"))).alias("lag"),
    )
    monthly_stats = exact_quantiles(
        materialize(lags, "lags"),
        ["sale_month"],
        {"median_lag": Quantile("lag", 50), "p95_lag": Quantile("lag", 95)},
        count("*").alias("n_sales"),
        count_if(col("lag") > late_after_days).alias("n_late"),
        F.max("lag").alias("max_lag"),
    )
    lag_percentiles = [col(name).cast("int") for name in ("median_lag", "p95_lag")]
    return monthly_stats.select(
        "sale_month", "n_sales", "n_late", *lag_percentiles, "max_lag"
    )
