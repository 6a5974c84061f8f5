"""Property-level analytics: latest state, repeat sales and entity resolution."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    datediff,
    exp,
    lead,
    lit,
    log,
    year,
)

from deedlake.analytics.measures import has_price
from deedlake.functions.dates import utc_day
from deedlake.functions.logic import all_of, all_not_null
from deedlake.functions.numbers import is_finite
from deedlake.operators.components import connected_components, label_components
from deedlake.operators.skew import lookup_join
from deedlake.operators.versions import latest_per_key
from deedlake.sales.schema import SALE_KEY, sale_columns_except
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

# Ids that match on all of these columns are treated as the same property.
SIGNATURE_COLUMNS = ["lat", "long", "yr_built", "sqft_lot"]


def latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest sale per property, breaking ties by highest price, then by the remaining columns in order."""
    return latest_per_key(
        sales.where(all_not_null("id")), ["id"], sale_columns_except("id")
    )


def latest_state(sales: DataFrame) -> DataFrame:
    """Return the latest sale per property, with the property's sale count and first sale timestamp."""
    sale_stats = sales.groupBy("id").agg(
        count_distinct("date").alias("n_sales"), F.min("date").alias("first_date")
    )
    return latest_sales(sales).join(sale_stats, "id")


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each sale with the property's next sale. Same-day rows are deduplicated, keeping the highest price."""
    valid_sales = sales.where(all_not_null(*SALE_KEY) & has_price())
    daily = valid_sales.groupBy("id", utc_day(col("date")).alias("first_day")).agg(
        F.max("price").alias("first_price")
    )
    # One row per calendar day keeps window partitions small, even for a hot key.
    window = Window.partitionBy("id").orderBy("first_day")
    pairs = daily.select(
        "id",
        "first_day",
        lead("first_day").over(window).alias("second_day"),
        "first_price",
        lead("first_price").over(window).alias("second_price"),
    )
    return pairs.where(all_not_null("second_day")).withColumns(
        {
            "days_held": datediff("second_day", "first_day"),
            "price_ratio": col("second_price") / col("first_price"),
        }
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Compute a quarterly repeat-sales price index using the Bailey-Muth-Nourse least squares method.

    Spark aggregates the sale pairs to a count and a sum per pair of quarters. The fit needs only that table,
    whose size is bounded by the number of quarters rather than the data volume. The index is null for quarters
    that are not connected to the first quarter through sale pairs.
    """
    quarter_columns = [
        (year(day) * 4 + F.quarter(day) - 1).alias(day)
        for day in ("first_day", "second_day")
    ]
    edges = (
        repeat_sale_pairs(sales)
        .groupBy(*quarter_columns)
        .agg(
            F.count("*").alias("n"),
            F.sum(log("second_price") - log("first_price")).alias("gain"),
        )
        .where(col("first_day") != col("second_day"))
    )
    first_quarters, second_quarters, n_pairs, log_returns = (
        values.to_numpy() for values in edges.toArrow().columns
    )
    quarters, components = label_components(first_quarters, second_quarters)
    start_idx = np.searchsorted(quarters, first_quarters)
    end_idx = np.searchsorted(quarters, second_quarters)
    degrees = np.bincount(
        np.concatenate([start_idx, end_idx]), np.tile(n_pairs, 2), len(quarters)
    )
    levels = _fit_levels(start_idx, end_idx, n_pairs, log_returns, degrees)
    rows = [
        (
            int(quarter),
            int(count),
            float(level - levels[0]) if component == quarters[0] else None,
        )
        for quarter, count, level, component in zip(
            quarters, degrees, levels, components, strict=True
        )
    ]
    fitted = create_local_dataframe(
        sales.sparkSession, rows, "quarter int, n_pairs bigint, level double"
    )
    quarter_start = add_months(lit(date(2000, 1, 1)), (col("quarter") - 2000 * 4) * 3)
    return fitted.select(
        quarter_start.alias("quarter_start"),
        "n_pairs",
        (100 * exp("level")).alias("price_index"),
    )


def _fit_levels(
    start_idx: np.ndarray,
    end_idx: np.ndarray,
    n_pairs: np.ndarray,
    log_returns: np.ndarray,
    degrees: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations with the conjugate gradient method, which avoids building the full matrix."""

    def net_inflow(flow: np.ndarray) -> np.ndarray:
        return np.bincount(end_idx, flow, len(degrees)) - np.bincount(
            start_idx, flow, len(degrees)
        )

    levels = np.zeros(len(degrees))
    residual = net_inflow(log_returns)
    direction = residual / degrees
    error = residual @ direction
    tolerance = 1e-26 * (log_returns @ (log_returns / n_pairs))
    # With exact arithmetic, this would converge within one iteration per quarter.
    for _ in range(100 * len(degrees) + 1):
        if error <= tolerance:
            return levels
        matvec = net_inflow(n_pairs * (direction[end_idx] - direction[start_idx]))
        step = error / (direction @ matvec)
        levels = levels + step * direction
        residual = residual - step * matvec
        previous_error = error
        error = residual @ (residual / degrees)
        direction = residual / degrees + error / previous_error * direction
    raise ArithmeticError("The fit of the price index does not converge.")


def property_identity(sales: DataFrame) -> DataFrame:
    """Map all ids of a renumbered property to a canonical `property_id`, the smallest of those ids.

    Each id is linked only to the smallest id with the same signature, so the number of edges for a common
    signature grows linearly rather than quadratically.
    """
    sales_with_id = sales.where(all_not_null("id"))
    has_valid_signature = all_of(
        is_finite(col(name)) & (col(name) != 0) for name in SIGNATURE_COLUMNS
    )
    signatures = sales_with_id.where(has_valid_signature).select(
        "id", *SIGNATURE_COLUMNS
    )
    shared = signatures.groupBy(*SIGNATURE_COLUMNS).agg(
        F.min("id").alias("smallest"), F.max("id").alias("greatest")
    )
    shared = shared.where(col("smallest") < col("greatest")).drop("greatest")
    edges = lookup_join(signatures, shared, SIGNATURE_COLUMNS, "inner").select(
        "id", "smallest"
    )

    id_map = materialize(
        connected_components(edges).toDF("id", "property_id"), "identities"
    )
    with_counts = lookup_join(
        id_map,
        id_map.groupBy("property_id").agg(F.count("*").alias("n_ids")),
        ["property_id"],
    )
    singleton_defaults = {
        "property_id": coalesce("property_id", "id"),
        "n_ids": coalesce("n_ids", lit(1)),
    }
    return (
        sales_with_id.select("id")
        .distinct()
        .join(with_counts, "id", "left")
        .withColumns(singleton_defaults)
    )
