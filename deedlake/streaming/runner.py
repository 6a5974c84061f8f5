"""Base classes for Structured Streaming jobs that read from a landing directory."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deedlake.sales.features import current_year
from deedlake.session import default_settings, is_single_machine
from deedlake.sources.storage import Storage
from deedlake.workspace import passing_scratch

MAX_BATCH_BYTES = "spark.deedlake.maxBatchBytes"

_MAX_BATCH_PATHS = 1_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A job that streams new files from `landing` and stores its outputs and checkpoints under `path`."""

    spark: SparkSession
    landing: str
    path: str

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Build the job's stream writers, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def seed(self, sales: DataFrame) -> None:
        """Initialize the job from historical typed sales. Only jobs that depend on history support this."""
        raise TypeError(
            f"{type(self).__name__} starts from nothing, and takes no earlier sales."
        )

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with a trigger such as `processingTime="1 minute"`."""
        conf = dict(_ROCKSDB_STATE_STORE_CONF)
        if is_single_machine(self.spark):
            # Every batch opens a state store per partition, and Spark's default of 200 is meant for a cluster.
            conf["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, conf):
            return [writer.trigger(**trigger).start() for writer in self.writers()]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _arrivals(self, schema: StructType) -> DataFrame:
        """Read the Parquet files in the landing directory as a stream."""
        max_batch_bytes = self.spark.conf.get(MAX_BATCH_BYTES, str(4 * 2**30))
        reader = self.spark.readStream.schema(schema)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
        ).parquet(self.landing)

    def _arriving_paths(self) -> DataFrame:
        """Stream the `path` of each new file without reading its content."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=_MAX_BATCH_PATHS
        )
        return reader.load(self.landing).select("path")

    def _append_to(self, output_name: str, df: DataFrame) -> DataStreamWriter:
        """Build a Parquet writer. Spark's file sink logs each batch's files, so readers see every row exactly once."""
        Storage(self.spark).make_folder(f"{self.path}/{output_name}")
        return df.writeStream.format("parquet").options(
            path=f"{self.path}/{output_name}",
            checkpointLocation=f"{self.path}/progress/{output_name}",
        )

    def _for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a `foreachBatch` writer. `handler` must be idempotent, as Spark may retry the last batch on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_scratch(self.spark):
                handler(batch_df, batch_id)

        return df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.path}/progress/batches"
        )


@dataclass(frozen=True)
class ReferenceYearStreamingJob(StreamingJob):
    """A job that computes property ages relative to a reference year fixed on its first run."""

    as_of_year: int | None = None

    @cached_property
    def year(self) -> int:
        """The persisted reference year, initially `as_of_year` or the current year. Raises if `as_of_year` differs."""
        storage = Storage(self.spark)
        marker_dir = f"{self.path}/as_of_year"
        [year] = map(
            int, storage.names(marker_dir) or [self.as_of_year or current_year()]
        )
        if self.as_of_year not in (None, year):
            raise ValueError(
                f"The ages in {self.path} count to {year}, not to {self.as_of_year}."
            )
        storage.mark(f"{marker_dir}/{year}")
        return year
