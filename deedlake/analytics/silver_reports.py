"""Price summaries grouped by silver's derived columns. NaN and infinite prices, which silver allows, are ignored."""

from collections import defaultdict
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    grouping,
    inline,
    lit,
    try_divide,
    when,
)

from deedlake.analytics.measures import sale_year
from deedlake.functions.logic import sql_text
from deedlake.functions.numbers import finite_or_null, is_finite
from deedlake.operators.quantiles import exact_quantiles, median
from deedlake.sales.features import LARGEST_LOT_CLASS, LOT_CLASS_BOUNDS
from deedlake.sales.schema import AGE, BASEMENT, LOT_CLASS, RENOVATED

# Cube dimensions and their possible values, as strings.
CUBE_DIMENSIONS = {
    LOT_CLASS: (*LOT_CLASS_BOUNDS, LARGEST_LOT_CLASS),
    **dict.fromkeys([RENOVATED, BASEMENT, "waterfront"], ("false", "true")),
}


def prices_by_age(silver: DataFrame) -> DataFrame:
    """Aggregate sale counts, renovation counts and prices by property age."""
    price = finite_or_null(col("price"))
    return exact_quantiles(
        silver.withColumn("rate", try_divide(price, col("sqft_living"))),
        [AGE],
        {"median_price_per_sqft": median("rate")},
        count("*").alias("n_sales"),
        count_if(RENOVATED).alias("n_renovated"),
        avg(price).alias("mean_price"),
    )


def prices_by_renovation_year(silver: DataFrame) -> DataFrame:
    """Aggregate renovated sales by renovation year. Partition pruning applies on the copy partitioned by renovation."""
    renovation_year = col("yr_renovated")
    return (
        silver.where(RENOVATED)
        .groupBy(RENOVATED, renovation_year)
        .agg(
            count("*").alias("n_sales"),
            count_if(sale_year() < renovation_year).alias("n_sold_before"),
            avg(renovation_year - col("yr_built")).alias("mean_age_at_renovation"),
            avg(finite_or_null(col("price"))).alias("mean_price"),
        )
    )


def prices_by_lot_class(silver: DataFrame) -> DataFrame:
    """Compute each lot class's share of sales and median price per year."""
    sales = silver.select(
        LOT_CLASS, sale_year(), finite_or_null(col("price")).alias("price")
    )
    class_stats = exact_quantiles(
        sales,
        [LOT_CLASS, "sale_year"],
        {"median_price": median("price")},
        count("*").alias("n_sales"),
    )
    share = col("n_sales") / F.sum("n_sales").over(Window.partitionBy("sale_year"))
    return class_stats.select(
        LOT_CLASS, "sale_year", "n_sales", share.alias("year_share"), "median_price"
    )


def feature_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of sale counts, distinct property counts and prices over four features, with all subtotals.

    The built-in cube would shuffle every id 16 times. Here each id is shuffled once, with a bitmask marking which
    of the 24 base cells it was sold in. Each subtotal then counts the ids whose bitmask overlaps its own.
    """
    cells = list(product(*CUBE_DIMENSIONS.values()))
    cell_key = concat_ws(" ", *CUBE_DIMENSIONS)
    bitmasks = create_map(
        *[
            lit(item)
            for i, cell in enumerate(cells)
            for item in (" ".join(cell), 1 << i)
        ]
    )
    sales = silver.where(is_finite(col("price"))).withColumns(
        {"cell": bitmasks[cell_key], "n_sales": lit(1)}
    )

    # A single pass produces one row per property (for distinct counts) and one row per cell (for sums).
    is_property_row = grouping("cell") == 1
    sum_columns = ["n_sales", "price", "sqft_living"]
    partial_aggregates = (
        sales.withColumn("cells", col("cell"))
        .groupingSets([["id"], ["cell"]], "id", "cell")
        .agg(
            bit_or("cells").alias("cells"),
            is_property_row.cast("int").alias("n_properties"),
            *[when(~is_property_row, F.sum(name)).alias(name) for name in sum_columns],
        )
    )
    totals = [F.sum(name).alias(name) for name in ["n_properties", *sum_columns]]
    return (
        partial_aggregates.groupBy("cells")
        .agg(*totals)
        .select("*", inline(_subtotals(cells)).alias(*CUBE_DIMENSIONS, "covered"))
        .where(col("cells").bitwiseAND(col("covered")) != 0)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_properties").alias("n_properties"),
            (F.sum("price") / F.sum("n_sales")).alias("mean_price"),
            (F.sum("price") / F.sum("sqft_living")).alias("price_per_sqft"),
        )
    )


def _subtotals(cells: list[tuple[str, ...]]) -> Column:
    """Build an array with one struct per cube group, holding its labels and the bitmask of the cells it covers."""
    bitmasks: dict[tuple[str, ...], int] = defaultdict(int)
    for i, cell in enumerate(cells):
        for group in product(*[(value, "all") for value in cell]):
            bitmasks[group] |= 1 << i
    groups = [
        f"struct({', '.join(map(sql_text, group))}, {bitmask})"
        for group, bitmask in bitmasks.items()
    ]
    return expr(f"array({', '.join(groups)})")
