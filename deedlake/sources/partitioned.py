"""A partitioned Parquet dataset that supports in-place partition rewrites."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from deedlake.functions.logic import quoted, sql_text
from deedlake.session import concurrently
from deedlake.sources.parquet import (
    append_parquet,
    rebalance_by_partition,
    read_parquet,
    read_parquet_folders,
    replace_parquet,
    replace_parquet_partitions,
)
from deedlake.sources.storage import Storage, WorkFolder

Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedDataset:
    """A partitioned dataset that assumes one writer at a time.

    Overwriting a directory is not atomic, so a failure midway would lose the rows needed for a retry.
    Each rewrite is therefore staged in a write-ahead journal inside the dataset, and replayed from there
    until it succeeds.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    @classmethod
    def discover(cls, spark: SparkSession, path: str) -> "PartitionedDataset":
        """Open a dataset using partition discovery. Partition values stay strings to preserve their formatting."""
        storage, directory, partition_by = Storage(spark), path, []
        while subdir := next(
            (name for name in storage.names(directory) if "=" in name), None
        ):
            partition_by.append(unquote(subdir.partition("=")[0]))
            directory = f"{directory}/{subdir}"
        if not partition_by:
            raise ValueError(f"There are no partition folders in {path}")
        fields = [
            field
            for field in read_parquet(spark, path).schema
            if field.name not in partition_by
        ]
        fields += [StructField(name, StringType()) for name in partition_by]
        return cls(spark, path, StructType(fields), partition_by)

    def read(self) -> DataFrame:
        """Read the entire dataset."""
        return read_parquet(self.spark, self.path, self.schema)

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read rows whose first partition column is in `values`, formatted as in the directory names."""
        dir_names = {f"{self.partition_by[0]}={value}" for value in values}
        return read_parquet_folders(self.spark, self.path, self.schema, dir_names)

    def finish_rewrites(self) -> None:
        """Replay incomplete rewrites from earlier runs. Call this before reading rows to rewrite."""
        storage = Storage(self.spark)
        for name in storage.names(self._journal):
            entry_path = f"{self._journal}/{name}"
            if storage.exists(f"{entry_path}/ready") and not storage.exists(
                f"{entry_path}/applied"
            ):
                self._apply(entry_path, self._gathered)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire dataset."""
        replace_parquet(
            self._gathered(rows.select(*self.schema.names)),
            self.path,
            self.partition_by,
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Pending rewrites finish first, as a later replay would overwrite the new rows."""
        self.finish_rewrites()
        append_parquet(
            self._gathered(rows.select(*self.schema.names)),
            self.path,
            self.partition_by,
        )

    def rewrite(
        self, partitions: DataFrame, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving files in other partitions untouched.

        `layout` distributes rows across write tasks, and may use columns outside the dataset schema.
        """
        entry = WorkFolder(self.spark, self._journal, "rewrite")
        concurrently(
            self.spark,
            lambda: rows.write.parquet(f"{entry.path}/rows"),
            lambda: partitions.select(*self.partition_by).write.parquet(
                f"{entry.path}/partitions"
            ),
        )
        Storage(self.spark).mark(f"{entry.path}/ready")
        self._apply(entry.path, layout or self._gathered)
        entry.discard()

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rebalance_by_partition(rows, self.partition_by)

    def _apply(self, entry_path: str, layout: Layout) -> None:
        rows = self.spark.read.parquet(f"{entry_path}/rows")

        def write_nonempty_partitions() -> None:
            replace_parquet_partitions(
                layout(rows).select(*self.schema.names), self.path, self.partition_by
            )

        def find_empty_partitions() -> list[Row]:
            partitions_df = self.spark.read.parquet(f"{entry_path}/partitions")
            empty_partitions_df = partitions_df.subtract(
                rows.select(*self.partition_by).distinct()
            )
            return empty_partitions_df.select(
                *[col(name).cast("string") for name in self.partition_by]
            ).collect()

        _, empty_partitions = concurrently(
            self.spark, write_nonempty_partitions, find_empty_partitions
        )
        for partition in empty_partitions:
            self._overwrite_with_nothing(partition)
        Storage(self.spark).mark(f"{entry_path}/applied")

    def _overwrite_with_nothing(self, partition: Row) -> None:
        """Truncate a partition explicitly, since dynamic overwrite only affects partitions that receive rows."""
        view = f"dataset_{uuid.uuid4().hex}"
        partition_spec = ", ".join(
            f"{quoted(name)} = {sql_text(partition[name])}"
            for name in self.partition_by
        )
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        existing_df = self.spark.read.schema(self.schema).parquet(self.path)
        if not existing_df.inputFiles():
            return
        existing_df.createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )
        finally:
            self.spark.catalog.dropTempView(view)
