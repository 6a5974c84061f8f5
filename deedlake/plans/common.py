"""Shared query helpers: as-of dates, input readers and scratch output locations."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.jobs.gold import catalog_table
from deedlake.jobs.lake import Lake
from deedlake.sales.cleaning import clean
from deedlake.sources.deliveries import restore_deliveries
from deedlake.sources.serving import CatalogTable
from deedlake.sources.tables import read_table
from deedlake.workspace import new_scratch_path

# Fixed, so that a query gives the same result whenever it is run.
AS_OF_YEAR = 2026
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table, in which every column is a string."""
    return read_table(spark, data_dir, "raw_sales")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unvalidated sales table."""
    return read_table(spark, data_dir, "typed_sales")


def sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales change log."""
    return read_table(spark, data_dir, "sale_changes")


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV deliveries, one row per line."""
    return read_table(spark, data_dir, "source_lines")


def build_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales into silver rows without writing the silver table."""
    return clean(raw_sales(spark, data_dir), AS_OF_YEAR)


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries as CSV files in a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    restore_deliveries(source_lines(spark, data_dir), landing_dir)
    return landing_dir


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake under a new scratch path."""
    return Lake.under(new_scratch_path(spark, "lake"))


def create_scratch_table(spark: SparkSession, lake: Lake) -> CatalogTable:
    """Return a serving table for a scratch lake, in a unique SQL schema isolated from live tables."""
    return catalog_table(spark, lake, sql_schema=f"gold_{uuid.uuid4().hex[:12]}")
