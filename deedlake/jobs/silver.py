"""The silver layer: a main dataset of accepted sales, three partitioned copies, and a quarantine of rejected rows."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deedlake.jobs.lake import Lake
from deedlake.sales.cleaning import (
    split_silver_and_quarantine,
    clean,
    build_validation_results,
)
from deedlake.sales.features import current_year
from deedlake.sales.schema import (
    AGE,
    LOT_CLASS,
    QUARANTINE_SCHEMA,
    RENOVATED,
    SILVER_SCHEMA,
)
from deedlake.session import concurrently, parquet_codec
from deedlake.sources.parquet import (
    append_once,
    rebalance_by_partition,
    read_parquet,
    replace_parquet,
)
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.storage import Storage
from deedlake.workspace import materialize, passing_scratch

log = logging.getLogger(__name__)

OnWritten = Callable[[str], None]
"""Callback invoked with an output's name after it is written. Raising an exception aborts the job."""


def log_written(output: str) -> None:
    """Log that an output was written."""
    log.info("Wrote %s", output)


@dataclass(frozen=True)
class SilverCopy:
    """A partitioned copy of silver. `common` is a SQL predicate for rows that can be written without a shuffle."""

    name: str
    partition_by: tuple[str, ...]
    common: str = "false"

    def write(self, silver: DataFrame, lake: Lake) -> None:
        """Overwrite the copy with the given silver rows."""
        rebalanced = rebalance_by_partition(
            silver, self.partition_by, expr(self.common)
        )
        replace_parquet(rebalanced, lake.silver_copy(self.name), self.partition_by)

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Read the copy with the silver schema's column order and types."""
        return read_parquet(spark, lake.silver_copy(self.name), SILVER_SCHEMA)


BY_AGE = SilverCopy("by_age", (AGE,))
# Most properties were never renovated, so the data is skewed toward that one partition.
BY_RENOVATION = SilverCopy(
    "by_renovation", (RENOVATED, "yr_renovated"), common=f"NOT {RENOVATED}"
)
BY_LOT_CLASS = SilverCopy("by_lot_class", (LOT_CLASS,), common="true")
COPIES = (BY_AGE, BY_RENOVATION, BY_LOT_CLASS)


def refresh_silver(
    raw: DataFrame,
    lake: Lake,
    as_of_year: int | None = None,
    on_written: OnWritten = log_written,
) -> DataFrame:
    """Rebuild the four silver outputs and the quarantine from raw sales, and return the stored main dataset.

    Validation runs once and routes every raw row to either the main dataset or the quarantine. Previously
    recovered rows return to the quarantine. Both are written before the copies are built from the main dataset,
    so they stay consistent with each other if writing the copies fails.
    """
    spark = raw.sparkSession
    with passing_scratch(spark):
        validated = materialize(
            build_validation_results(raw), "verdicts", parquet_codec(spark)
        )
        accepted, rejected = split_silver_and_quarantine(
            validated, as_of_year or current_year()
        )
        write_quarantine = partial(quarantine(spark, lake).replace, rejected)
        concurrently(
            spark, partial(replace_parquet, accepted, lake.silver), write_quarantine
        )
    on_written("silver")
    refresh_copies(spark, lake)
    on_written("silver copies")
    return read_silver(spark, lake)


def quarantine(spark: SparkSession, lake: Lake) -> PartitionedDataset:
    """Return the quarantine dataset, partitioned by rule."""
    return PartitionedDataset(spark, lake.quarantine, QUARANTINE_SCHEMA, ["rule"])


def store_silver(
    raw: DataFrame, lake: Lake, as_of_year: int | None = None
) -> DataFrame:
    """Overwrite only the main dataset and read it back. Ages are computed as of the current year by default."""
    replace_parquet(clean(raw, as_of_year or current_year()), lake.silver)
    return read_silver(raw.sparkSession, lake)


def refresh_copies(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the partitioned copies from the main dataset."""
    silver = read_silver(spark, lake)
    concurrently(spark, *[partial(copy.write, silver, lake) for copy in COPIES])


def add_to_silver(df: DataFrame, lake: Lake, idempotency_key: str) -> None:
    """Append silver rows to all four outputs, once per idempotency key."""
    spark = df.sparkSession
    targets = [
        (lake.silver, ()),
        *[(lake.silver_copy(copy.name), copy.partition_by) for copy in COPIES],
    ]
    append_tasks = [
        partial(append_once, df, path, idempotency_key, partition_by)
        for path, partition_by in targets
    ]
    # A copy rebuilt from the main dataset has these rows but not the key, so rely on the main dataset's marker.
    Storage(spark).once(
        f"{lake.silver}/_added/{idempotency_key}",
        partial(concurrently, spark, *append_tasks),
    )


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the main silver dataset."""
    return read_parquet(spark, lake.silver, SILVER_SCHEMA)
