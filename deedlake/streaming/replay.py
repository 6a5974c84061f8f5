"""Incremental replay of stored data through a streaming job, for backfills and restart testing."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from deedlake.sources.deliveries import Deliveries, restore_deliveries
from deedlake.sources.storage import Storage
from deedlake.streaming.runner import StreamingJob
from deedlake.workspace import new_scratch_path

DEFAULT_INCREMENTS = 3

FileReleaser = Callable[[DataFrame, str, int], Iterator[int]]


def release_rows(rows: DataFrame, landing: str, instalments: int) -> Iterator[int]:
    """Write a DataFrame to a landing directory in increments, yielding after each one.

    Rows are assigned to increments independently of their order and values, which simulates late and
    out-of-order data and spreads duplicates across increments.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "instalments")
    increment = pmod(F.hash(monotonically_increasing_id()), lit(instalments))
    rows.withColumn("instalment", increment).write.partitionBy("instalment").parquet(
        staging_dir
    )
    partition_dirs = [
        name
        for name in Storage(spark).names(staging_dir)
        if name.startswith("instalment=")
    ]
    return _release_files(spark, staging_dir, partition_dirs, landing, instalments)


def release_deliveries(
    lines: DataFrame, landing: str, instalments: int
) -> Iterator[int]:
    """Restore archived deliveries to a landing directory in order, yielding after each increment."""
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    restore_deliveries(lines, staging_dir)
    entries = Deliveries.find(spark, staging_dir).entries
    return _release_files(
        spark,
        staging_dir,
        [entries[file_id] for file_id in sorted(entries)],
        landing,
        instalments,
    )


def replay(
    rows: DataFrame,
    job: StreamingJob,
    release: FileReleaser = release_rows,
    instalments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Run a job over stored rows, stopping it after each increment, and return its output."""
    for _ in release(rows, job.landing, instalments):
        job.catch_up()
    return job.result()


def _release_files(
    spark: SparkSession,
    staging_dir: str,
    names: Sequence[str],
    landing: str,
    instalments: int,
) -> Iterator[int]:
    storage = Storage(spark)
    storage.make_folder(landing)
    for increment in range(instalments):
        for name in names[
            len(names)
            * increment
            // instalments : len(names)
            * (increment + 1)
            // instalments
        ]:
            storage.move(f"{staging_dir}/{name}", f"{landing}/{name}")
        yield increment
