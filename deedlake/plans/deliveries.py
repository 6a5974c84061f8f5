"""Per-file validation and ingestion of the source's CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import delivery_audit
from deedlake.jobs.intake import (
    IncrementalSilver,
    gate_deliveries,
    quarantine_malformed_lines,
)
from deedlake.jobs.rule_set import RuleSet
from deedlake.plans import common
from deedlake.plans.common import AS_OF_YEAR, source_lines
from deedlake.sales.schema import SALE_COLUMNS
from deedlake.sources.deliveries import Deliveries
from deedlake.streaming.replay import release_deliveries
from deedlake.workspace import new_scratch_path


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery's header differs from the expected columns."""
    return delivery_audit.header_drift(source_lines(spark, data_dir), SALE_COLUMNS)


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's inferred column types, and the leading zeros that schema inference would drop."""
    return delivery_audit.inferred_types(source_lines(spark, data_dir), SALE_COLUMNS)


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that a permissive read would pad, truncate or mistake for data."""
    return quarantine_malformed_lines(
        source_lines(spark, data_dir), common.create_scratch_lake(spark)
    )


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the deliveries that pass file-level quality checks, and report the result for each."""
    deliveries = Deliveries.find(spark, common.create_landing_folder(spark, data_dir))
    return gate_deliveries(deliveries, common.create_scratch_lake(spark), AS_OF_YEAR)


def discovered_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rules inferred from the raw sales, and report which of them each delivery passes or fails."""
    rules = RuleSet(spark, new_scratch_path(spark, "rules"))
    rules.learn(common.raw_sales(spark, data_dir))
    return rules.check(
        Deliveries.find(spark, common.create_landing_folder(spark, data_dir))
    )


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into silver over two runs, skipping redelivered files, and report each file's status."""
    landing_dir = new_scratch_path(spark, "landing")
    target = IncrementalSilver(spark, new_scratch_path(spark, "silver"))
    for _ in release_deliveries(
        source_lines(spark, data_dir), landing_dir, instalments=2
    ):
        target.load_new(landing_dir, AS_OF_YEAR)
    return target.report()
