"""Plans that replay stored tables through the streaming jobs in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.plans.common import (
    AS_OF_YEAR,
    raw_sales,
    sale_changes,
    source_lines,
    typed_sales,
)
from deedlake.streaming.changes import ChangeLog, ServingSalesStream
from deedlake.streaming.cleaning import RuleMonitor, SilverStream
from deedlake.streaming.market import (
    PriceAlerts,
    QuickResales,
    SlidingWindowMarketStats,
)
from deedlake.streaming.replay import release_deliveries, replay
from deedlake.workspace import new_scratch_path


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales as they arrive, and return the resulting silver dataset."""
    return replay(
        raw_sales(spark, data_dir),
        SilverStream(spark, *_create_stream_paths(spark), AS_OF_YEAR),
    )


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected records per sale month and rule as CSV files arrive."""
    return replay(
        source_lines(spark, data_dir),
        RuleMonitor(spark, *_create_stream_paths(spark)),
        release_deliveries,
    )


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed into a log that contains each change exactly once."""
    return replay(
        sale_changes(spark, data_dir), ChangeLog(spark, *_create_stream_paths(spark))
    )


def stream_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the serving dataset, handling out-of-order arrival."""
    job = ServingSalesStream(spark, *_create_stream_paths(spark), AS_OF_YEAR)
    job.seed(typed_sales(spark, data_dir))
    return replay(sale_changes(spark, data_dir), job)


def stream_sliding_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices per ZIP code in four-week windows sliding weekly, including all late data."""
    return replay(
        typed_sales(spark, data_dir),
        SlidingWindowMarketStats(spark, *_create_stream_paths(spark)),
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for incoming sales whose price is an outlier against their ZIP code's history."""
    job = PriceAlerts(spark, *_create_stream_paths(spark))
    job.seed(typed_sales(spark, data_dir))
    return replay(sale_changes(spark, data_dir), job)


def stream_quick_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect properties resold within 180 days, regardless of arrival order."""
    return replay(
        typed_sales(spark, data_dir), QuickResales(spark, *_create_stream_paths(spark))
    )


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_path(spark, "stream")
    return f"{root}/landing", f"{root}/job"
