"""Plans that build each medallion layer from the input tables and return the persisted result."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedlake.analytics import silver_reports
from deedlake.analytics.review import review_report
from deedlake.jobs import bronze, gold, quarantine, refresh, silver
from deedlake.jobs.star_schema import StarSchema
from deedlake.plans import common
from deedlake.plans.common import AS_OF_YEAR
from deedlake.workspace import materialize


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files into bronze without modifying their values."""
    lake = common.create_scratch_lake(spark)
    bronze.ingest_csv(spark, common.create_landing_folder(spark, data_dir), lake)
    return bronze.read_bronze(spark, lake)


def bronze_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files and report on bronze's profile, text formats, types and business rules."""
    return review_report(bronze_ingest(spark, data_dir))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and enrich the raw sales, then write silver and its three partitioned copies."""
    return silver.refresh_silver(
        common.raw_sales(spark, data_dir), common.create_scratch_lake(spark), AS_OF_YEAR
    )


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver to the serving table, Parquet and CSV, and return the table."""
    lake = common.create_scratch_lake(spark)
    table = common.create_scratch_table(spark, lake)
    silver.store_silver(common.raw_sales(spark, data_dir), lake, AS_OF_YEAR)
    gold.publish_gold(spark, lake, table)
    return table.read()


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into a star schema and return the facts joined to the date, location and property dimensions."""
    lake = common.create_scratch_lake(spark)
    silver.store_silver(common.raw_sales(spark, data_dir), lake, AS_OF_YEAR)
    star_schema = StarSchema(spark, lake)
    star_schema.load()
    return star_schema.read()


def gold_table_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen and describe the serving table as a downstream consumer, after the initial load and a full refresh."""
    lake = common.create_scratch_lake(spark)
    sql_schema = common.create_scratch_table(spark, lake).sql_schema

    def reopen_and_describe(load_no: int) -> DataFrame:
        with closing(gold.open_table(spark, lake, sql_schema)) as reopened:
            return materialize(
                gold.describe_table(reopened).select(
                    lit(load_no).alias("load_no"), "*"
                ),
                "columns",
            )

    silver.store_silver(common.raw_sales(spark, data_dir), lake, AS_OF_YEAR)
    with closing(gold.catalog_table(spark, lake, sql_schema)) as table:
        gold.publish_gold(spark, lake, table)
    initial_load_df = reopen_and_describe(1)
    with closing(gold.catalog_table(spark, lake, sql_schema)) as table:
        refresh.refresh(
            spark,
            common.create_landing_folder(spark, data_dir),
            lake,
            table,
            AS_OF_YEAR,
        )
    return initial_load_df.unionByName(reopen_and_describe(2))


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the source CSV files to gold, and return the serving table."""
    lake = common.create_scratch_lake(spark)
    table = common.create_scratch_table(spark, lake)
    refresh.refresh(
        spark, common.create_landing_folder(spark, data_dir), lake, table, AS_OF_YEAR
    )
    return table.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that fails silver validation, with its first failed rule."""
    return quarantine.refresh_quarantine(
        common.raw_sales(spark, data_dir), common.create_scratch_lake(spark)
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined rows with lenient repairs, and return the sales recovered into silver."""
    lake = common.create_scratch_lake(spark)
    silver.refresh_silver(common.raw_sales(spark, data_dir), lake, AS_OF_YEAR)
    return quarantine.recover(spark, lake, AS_OF_YEAR)


def partition_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver copy partitioned by property age."""
    return _write_and_read_copy(
        silver.BY_AGE, common.build_silver_sales(spark, data_dir)
    )


def partition_by_renovation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver copy partitioned by renovation flag, then renovation year."""
    # Materialize the input because this copy scans it twice, once per renovation flag value.
    return _write_and_read_copy(
        silver.BY_RENOVATION,
        materialize(common.build_silver_sales(spark, data_dir), "silver"),
    )


def partition_by_lot_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver copy partitioned by lot class."""
    return _write_and_read_copy(
        silver.BY_LOT_CLASS, common.build_silver_sales(spark, data_dir)
    )


def age_copy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by property age from the copy partitioned by age."""
    return silver_reports.prices_by_age(partition_by_age(spark, data_dir))


def renovation_copy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by renovation year, reading only the renovated partitions of the renovation copy."""
    return silver_reports.prices_by_renovation_year(
        partition_by_renovation(spark, data_dir)
    )


def lot_class_copy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly market share and price per lot class from the copy partitioned by lot class."""
    return silver_reports.prices_by_lot_class(partition_by_lot_class(spark, data_dir))


def _write_and_read_copy(silver_copy: silver.SilverCopy, rows: DataFrame) -> DataFrame:
    lake = common.create_scratch_lake(rows.sparkSession)
    silver_copy.write(rows, lake)
    return silver_copy.read(rows.sparkSession, lake)
