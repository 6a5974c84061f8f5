"""Change data capture (CDC) semantics for the source. Each change is either a sale's full new state or a delete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deedlake.functions.logic import all_not_null
from deedlake.operators.versions import latest_per_key, build_scd2_versions
from deedlake.sales.schema import SALE_COLUMNS, SALE_KEY, sale_columns_except

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ["recorded_at", "change_id"]


def has_sale_key() -> Column:
    """Return whether `id` and `date` are both non-null. Changes without a complete key cannot be applied."""
    return all_not_null(*SALE_KEY)


def is_delete() -> Column:
    """Return whether a change is a delete. All other change types are upserts."""
    return col("change_type") == "delete"


def get_latest_changes(changes_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each combination of sale key and any `extra_keys` columns."""
    return latest_per_key(
        changes_df.where(has_sale_key()), [*SALE_KEY, *extra_keys], CHANGE_ORDER
    )


def changes_to_sales(latest_changes_df: DataFrame) -> DataFrame:
    """Convert each sale's latest change to a sale row, excluding deletes."""
    return latest_changes_df.where(~is_delete()).select(*SALE_COLUMNS)


def version_history(changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sale, with a validity period for every version."""
    versions_df = build_scd2_versions(
        changes_df.where(has_sale_key()),
        SALE_KEY,
        CHANGE_ORDER,
        sale_columns_except(*SALE_KEY),
        is_delete(),
    )
    return versions_df.select(
        "change_id", "version", "valid_from", "valid_to", *SALE_COLUMNS
    )
