"""Geospatial sales analytics: neighbourhoods, comparable sales, price grids and market areas."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    size,
    try_divide,
)

from deedlake.analytics.measures import (
    has_valid_coordinates,
    has_price_per_sqft,
    grid_cell,
    price_per_sqft,
)
from deedlake.functions.logic import all_not_null
from deedlake.functions.numbers import is_positive_finite
from deedlake.operators.components import connected_components
from deedlake.operators.neighbours import nearest_neighbours
from deedlake.operators.quantiles import exact_quantiles, median
from deedlake.operators.skew import lookup_join
from deedlake.operators.versions import latest_per_key
from deedlake.sales.schema import SALE_KEY, sale_columns_except
from deedlake.workspace import materialize

# Stride for row-major cell ids. Must be more than twice the magnitude of any `cell_x`.
_ROW_STRIDE = 2**32


def neighbourhood_areas(properties: DataFrame, count: int = 15) -> DataFrame:
    """Compute the mean living and lot area of each property's nearest neighbours, alongside the reported values.

    `properties` must have one row per id.
    """
    area_columns = ["sqft_living", "sqft_lot"]
    reported_columns = ["sqft_living15", "sqft_lot15"]
    has_areas = is_positive_finite(col("sqft_living")) & is_positive_finite(
        col("sqft_lot")
    )
    valid_properties = properties.where(has_valid_coordinates() & has_areas).select(
        "id", "lat", "long", *area_columns, *reported_columns
    )
    valid_properties = materialize(valid_properties, "properties")
    return nearest_neighbours(
        valid_properties.drop(*area_columns), valid_properties, count, area_columns
    ).select(
        "id",
        size("neighbours").alias("n_neighbours"),
        _mean(col("neighbours.sqft_living")).alias("mean_living"),
        _mean(col("neighbours.sqft_lot")).alias("mean_lot"),
        *reported_columns,
    )


def comparable_sales(
    sales: DataFrame, count: int = 5, lookback: timedelta = timedelta(days=365)
) -> DataFrame:
    """Estimate prices from the nearest recent sales of other properties with the same zipcode and bedroom count."""
    match_keys = ["zipcode", "bedrooms"]
    valid_sales = sales.where(
        all_not_null(*SALE_KEY, *match_keys)
        & has_valid_coordinates()
        & has_price_per_sqft()
    )
    deduplicated = latest_per_key(valid_sales, SALE_KEY, sale_columns_except(*SALE_KEY))
    deduplicated = materialize(
        deduplicated.select(
            *SALE_KEY, *match_keys, "lat", "long", "price", "sqft_living"
        ),
        "sales",
    )
    candidates = deduplicated.withColumn("rate", price_per_sqft())
    return nearest_neighbours(
        deduplicated,
        candidates,
        count,
        ["rate"],
        same=match_keys,
        lookback=("date", lookback),
    ).select(
        *SALE_KEY,
        "price",
        size("neighbours").alias("n_comparables"),
        (col("sqft_living") * _mean(col("neighbours.rate"))).alias("estimate"),
    )


def price_map(sales: DataFrame, zoom_levels: Sequence[int] = (4, 32, 256)) -> DataFrame:
    """Compute the sale count and median price per square foot by grid cell at each zoom level (cells per degree)."""
    valid_sales = sales.where(has_valid_coordinates() & has_price_per_sqft())
    sales_by_zoom = valid_sales.withColumn(
        "cells_per_degree", explode(lit(list(zoom_levels)))
    )
    return exact_quantiles(
        sales_by_zoom.select(
            "cells_per_degree", *grid_cell(col("cells_per_degree")), price_per_sqft()
        ),
        ["cells_per_degree", "cell_y", "cell_x"],
        {"median_price_per_sqft": median("price_per_sqft")},
        F.count("*").alias("n_sales"),
    )


def dense_areas(sales: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Merge adjacent grid cells with above-average property counts into contiguous market areas.

    Each area is identified by its first cell, ordered south to north and then west to east.
    """
    valid_sales = sales.where(all_not_null("id") & has_valid_coordinates())
    cells = valid_sales.groupBy(*grid_cell(cells_per_degree)).agg(
        count_distinct("id").alias("n_properties")
    )
    cells = materialize(cells, "cells")
    n_cells, n_properties = cells.agg(F.count("*"), F.sum("n_properties")).first()
    dense_cells = cells.where(
        col("n_properties") > (n_properties or 0) // max(n_cells, 1)
    )
    dense_cells = dense_cells.withColumn(
        "node", col("cell_y").cast("bigint") * _ROW_STRIDE + col("cell_x")
    )

    east_north_offsets = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]
    adjacent_node = explode(
        array(*[col("node") + offset for offset in east_north_offsets])
    )
    edges = dense_cells.select(
        col("node").alias("origin"), adjacent_node.alias("node")
    ).join(dense_cells, "node", "left_semi")
    labelled = dense_cells.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node")), "areas"
    )
    areas = labelled.groupBy("component").agg(
        F.min("cell_y").alias("area_y"),
        min_by("cell_x", "node").alias("area_x"),
        F.count("*").alias("area_cells"),
    )
    return lookup_join(labelled, areas, ["component"]).drop("node", "component")


def _mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
