"""The four feature columns derived for every sale."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deedlake.functions.features import positive_flag, size_class, years_since
from deedlake.sales.schema import AGE, BASEMENT, LOT_CLASS, RENOVATED

# Inclusive upper bounds in square feet for small and medium lots; anything above is large.
LOT_CLASS_BOUNDS = {"pequeno": 5000, "medio": 10000}
LARGEST_LOT_CLASS = "grande"


def current_year() -> int:
    """Return the current UTC year, the default as-of year. Jobs call this once so ages match across outputs."""
    return datetime.now(UTC).year


def feature_columns(as_of_year: int) -> dict[str, Column]:
    """Build the age, renovation, basement and lot class columns. Age is relative to `as_of_year`, not the sale date."""
    return {
        AGE: years_since(col("yr_built"), as_of_year),
        RENOVATED: positive_flag(col("yr_renovated")),
        BASEMENT: positive_flag(col("sqft_basement")),
        LOT_CLASS: size_class(col("sqft_lot"), LOT_CLASS_BOUNDS, LARGEST_LOT_CLASS),
    }


def with_features(sales: DataFrame, as_of_year: int) -> DataFrame:
    """Add the derived columns to typed sales."""
    return sales.withColumns(feature_columns(as_of_year))
