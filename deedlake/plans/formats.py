"""Queries that exercise individual readers and writers, returning the data as a consumer of each format reads it."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.jobs import gold, silver
from deedlake.plans import common
from deedlake.sales.schema import GOLD_TABLE_SCHEMA, TYPED_SCHEMA
from deedlake.sources.csv_files import overwrite_csv
from deedlake.sources.parquet import read_parquet
from deedlake.sources.serving import conformed


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver rows as headerless CSV in the serving table's column order, and read them back."""
    lake = common.create_scratch_lake(spark)
    overwrite_csv(
        conformed(common.build_silver_sales(spark, data_dir), GOLD_TABLE_SCHEMA),
        lake.gold_csv,
        header=False,
    )
    return gold.read_gold_csv(spark, lake)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales with an explicit schema."""
    return read_parquet(spark, f"{data_dir}/typed_sales.parquet", TYPED_SCHEMA)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the main silver dataset without writing its copies."""
    return silver.store_silver(
        common.raw_sales(spark, data_dir),
        common.create_scratch_lake(spark),
        common.AS_OF_YEAR,
    )


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the serving table without writing the gold files."""
    lake = common.create_scratch_lake(spark)
    table = common.create_scratch_table(spark, lake)
    gold.load_table(parquet_overwrite(spark, data_dir), table, lake.gold_set_aside)
    return table.read()
