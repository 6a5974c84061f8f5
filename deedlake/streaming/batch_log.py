"""A dataset that stores each streaming micro-batch in its own directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedlake.sources.parquet import replace_parquet
from deedlake.sources.storage import Storage
from deedlake.sources.tables import create_local_dataframe

SNAPSHOT_INTERVAL = "spark.deedlake.batchesPerSnapshot"


@dataclass(frozen=True)
class BatchLog:
    """A micro-batch log. A retried batch overwrites its own directory, and only committed batches are visible.

    If `condense` is set, it periodically compacts the log into a snapshot that readers start from. Snapshots
    alternate between two directories, each overwriting the older one, so they do not accumulate.
    """

    spark: SparkSession
    path: str
    columns: str
    condense: Callable[[DataFrame], DataFrame] | None = None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit a batch, then return its rows read back from storage."""
        if (
            self.condense
            and batch_id
            and batch_id % int(self.spark.conf.get(SNAPSHOT_INTERVAL, "30")) == 0
        ):
            self._snapshot(batch_id - 1)
        replace_parquet(
            df.withColumn("batch", lit(batch_id).cast("bigint")),
            f"{self.path}/batches/{batch_id}",
        )
        Storage(self.spark).mark(f"{self.path}/complete_batches/{batch_id}")
        return self._read([f"batches/{batch_id}"]).drop("batch")

    def read(self) -> DataFrame:
        """Read the latest snapshot, if any, and all later committed batches, including the `batch` column."""
        snapshots = self._complete("snapshots")
        snapshot_dirs = [f"snapshots/{len(snapshots) % 2}"] if snapshots else []
        newer_batch_ids = [
            batch_id
            for batch_id in self._complete("batches")
            if batch_id > max(snapshots, default=-1)
        ]
        return self._read(
            snapshot_dirs + [f"batches/{batch_id}" for batch_id in newer_batch_ids]
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, considering only batch IDs below `before` if it is given."""
        return self._read(
            [
                f"batches/{batch_id}"
                for batch_id in self._complete("batches", before)[-1:]
            ]
        ).drop("batch")

    def _snapshot(self, last_batch_id: int) -> None:
        if last_batch_id not in (snapshots := self._complete("snapshots")):
            replace_parquet(
                self.condense(self.read()),
                f"{self.path}/snapshots/{(len(snapshots) + 1) % 2}",
            )
            Storage(self.spark).mark(f"{self.path}/complete_snapshots/{last_batch_id}")

    def _complete(self, kind: str, before: int | None = None) -> list[int]:
        batch_ids = sorted(
            map(int, Storage(self.spark).names(f"{self.path}/complete_{kind}"))
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _read(self, subdirs: list[str]) -> DataFrame:
        schema_ddl = f"{self.columns}, batch bigint"
        if not subdirs:
            return create_local_dataframe(self.spark, [], schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(
            *[f"{self.path}/{subdir}" for subdir in subdirs]
        )
