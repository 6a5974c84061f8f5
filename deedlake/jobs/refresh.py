"""Full refresh from source files to gold, and reconciliation of its outputs."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from deedlake.jobs.bronze import ingest_csv, read_bronze
from deedlake.jobs.gold import publish_gold, read_gold_csv, read_gold_parquet
from deedlake.jobs.lake import Lake
from deedlake.jobs.silver import (
    COPIES,
    OnWritten,
    log_written,
    read_silver,
    refresh_silver,
)
from deedlake.sources.serving import ServingTable
from deedlake.sources.storage import Storage
from deedlake.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    source: str,
    lake: Lake,
    table: ServingTable,
    as_of_year: int | None = None,
    run_id: str | None = None,
    on_written: OnWritten = log_written,
) -> None:
    """Run the bronze, silver, table creation and gold steps. Data passes between steps only through storage.

    A failure stops the downstream steps, so gold keeps serving the last successful load. Rerunning with the
    same `run_id`, such as the run date, resumes from the first incomplete step.
    """
    steps = {
        "bronze": lambda: ingest_csv(spark, source, lake),
        "silver": lambda: refresh_silver(
            read_bronze(spark, lake), lake, as_of_year, on_written
        ),
        "table": table.create_if_missing,
        "gold": lambda: publish_gold(spark, lake, table, on_written),
    }
    run_id = run_id or uuid.uuid4().hex
    for step_name, run_step in steps.items():
        Storage(spark).once(f"{lake.progress(run_id)}/{step_name}", run_step)
        log.info("Run %s: %s is done", run_id, step_name)


def reconcile(spark: SparkSession, lake: Lake, table: ServingTable) -> DataFrame:
    """Count the rows, distinct IDs and leaf partitions in each of the eight stored outputs."""
    outputs = {
        "bronze": read_bronze(spark, lake),
        "silver": read_silver(spark, lake),
        **{f"silver_{copy.name}": copy.read(spark, lake) for copy in COPIES},
        "gold_table": table.read(),
        "gold_parquet": read_gold_parquet(spark, lake),
        "gold_csv": read_gold_csv(spark, lake),
    }
    partition_counts = dict.fromkeys(outputs, 0) | {
        f"silver_{copy.name}": Storage(spark).count_partitions(
            lake.silver_copy(copy.name), len(copy.partition_by)
        )
        for copy in COPIES
    }
    id_dfs = [
        df.select(lit(name).alias("output"), col("id").cast("string"))
        for name, df in outputs.items()
    ]
    id_counts = reduce(DataFrame.unionByName, id_dfs).groupBy("output", "id").count()
    counts = id_counts.groupBy("output").agg(
        F.sum("count").alias("n_rows"), count("id").alias("n_ids")
    )
    return (
        create_local_dataframe(
            spark, partition_counts.items(), "output string, n_partitions bigint"
        )
        .join(counts, "output", "left")
        .fillna(0)
        .select("output", "n_rows", "n_ids", "n_partitions")
    )
