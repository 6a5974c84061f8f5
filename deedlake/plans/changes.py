"""Change data capture (CDC) queries that apply the change log to stored sales without a full reload."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from deedlake.analytics.plausibility import report_lag
from deedlake.jobs.history import refresh_history
from deedlake.jobs.market_totals import MarketTotals
from deedlake.jobs.sales_store import SalesStore, merge_changes
from deedlake.operators.versions import diff_tables
from deedlake.plans.common import sale_changes, create_scratch_lake, typed_sales
from deedlake.sales.schema import SALE_KEY
from deedlake.workspace import materialize, new_scratch_path


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the sales store, merge inserts, updates and deletes into it, and return the table."""
    store = _create_sales_store(spark, data_dir)
    for batch in _split_change_batches(spark, data_dir):
        store.merge(batch)
    return store.read()


def touched_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes, and report each month partition's row count before and after, and whether it was rewritten."""
    store = _create_sales_store(spark, data_dir)
    before_df = materialize(store.month_sizes("n_before"), "month-sizes")
    rewritten = reduce(
        DataFrame.union, map(store.merge, _split_change_batches(spark, data_dir))
    )
    rewritten = rewritten.distinct().withColumn("rewritten", lit(True))
    months = before_df.join(store.month_sizes("n_after"), "sale_month", "full").join(
        rewritten, "sale_month", "full"
    )
    return months.fillna({"n_before": 0, "n_after": 0, "rewritten": False})


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history: every recorded version of each sale with its validity period."""
    return refresh_history(sale_changes(spark, data_dir), create_scratch_lake(spark))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the sales table before and after merging the changes."""
    old_df = typed_sales(spark, data_dir)
    return diff_tables(
        old_df, merge_changes(old_df, sale_changes(spark, data_dir)), SALE_KEY
    )


def incremental_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and turnover per ZIP code after each monthly batch of changes."""
    totals = MarketTotals(spark, new_scratch_path(spark, "market-totals"))
    totals.seed(typed_sales(spark, data_dir))
    for batch in _split_change_batches(spark, data_dir):
        totals.apply(batch)
    return totals.read()


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting lag of each month's new sales."""
    return report_lag(sale_changes(spark, data_dir))


def _create_sales_store(spark: SparkSession, data_dir: str) -> SalesStore:
    store = SalesStore(spark, new_scratch_path(spark, "sales-store"))
    store.seed(typed_sales(spark, data_dir))
    return store


def _split_change_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the change log into two batches by hash rather than by time, so that many changes arrive out of order."""
    changes = sale_changes(spark, data_dir)
    in_first_batch = F.hash("change_id") < 0
    return [changes.where(in_first_batch), changes.where(~in_first_batch)]
