"""Validity predicates and derived column expressions shared by reports on typed sales."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, try_divide

from deedlake.functions.dates import utc_year
from deedlake.functions.numbers import is_positive_finite


def has_price() -> Column:
    """Check that the price is positive and finite."""
    return is_positive_finite(col("price"))


def has_price_per_sqft() -> Column:
    """Check that both the price and the living area are positive and finite."""
    return has_price() & is_positive_finite(col("sqft_living"))


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return col("lat").between(-90, 90) & col("long").between(-180, 180)


def price_per_sqft() -> Column:
    """Return the price per square foot of living area."""
    return try_divide("price", "sqft_living").alias("price_per_sqft")


def sale_year() -> Column:
    """Return the UTC year of the sale."""
    return utc_year(col("date")).alias("sale_year")


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return a sale's `cell_y` and `cell_x` indices on a regular grid. Assumes valid coordinates."""
    return [
        floor(col(coordinate) * cells_per_degree).try_cast("int").alias(name)
        for name, coordinate in (("cell_y", "lat"), ("cell_x", "long"))
    ]
