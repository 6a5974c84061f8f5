"""Streaming jobs that apply the silver validation rules to incoming raw sales."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring, when
from pyspark.sql.streaming import DataStreamWriter

from deedlake.functions.text import COMPACT_TIMESTAMP, matches
from deedlake.operators.versions import latest_per_key
from deedlake.sales.cleaning import (
    split_silver_and_quarantine,
    validate_raw_sales,
    validation_outcome,
    repaired_value,
    build_validation_results,
)
from deedlake.sales.schema import (
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SALE_COLUMNS,
    SILVER_SCHEMA,
)
from deedlake.session import concurrently
from deedlake.sources.csv_files import read_with_per_file_headers
from deedlake.sources.parquet import append_once, rebalance_small_output, read_parquet
from deedlake.sources.storage import Storage, escape_glob
from deedlake.streaming.batch_log import BatchLog
from deedlake.streaming.runner import ReferenceYearStreamingJob, StreamingJob
from deedlake.workspace import materialize


@dataclass(frozen=True)
class SilverStream(ReferenceYearStreamingJob):
    """Appends valid rows to the silver dataset and quarantines invalid rows with the rule they failed."""

    def writers(self) -> list[DataStreamWriter]:
        """Return a single stateless writer that feeds both outputs."""
        for output in ("silver", "quarantine"):
            Storage(self.spark).make_folder(f"{self.path}/{output}")
        return [
            self._for_each_batch(
                self._arrivals(RAW_SCHEMA), partial(self._add, as_of_year=self.year)
            )
        ]

    def _add(self, raw_df: DataFrame, batch_id: int, as_of_year: int) -> None:
        valid_df, invalid_df = split_silver_and_quarantine(
            materialize(build_validation_results(raw_df), "verdicts"), as_of_year
        )
        concurrently(
            self.spark,
            lambda: append_once(valid_df, f"{self.path}/silver", str(batch_id)),
            lambda: append_once(
                rebalance_small_output(invalid_df),
                f"{self.path}/quarantine",
                str(batch_id),
            ),
        )

    def result(self) -> DataFrame:
        """Read the valid rows from the silver dataset."""
        return read_parquet(self.spark, f"{self.path}/silver", SILVER_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows."""
        return read_parquet(self.spark, f"{self.path}/quarantine", QUARANTINE_SCHEMA)


@dataclass(frozen=True)
class RuleMonitor(StreamingJob):
    """Maintains running record counts for incoming CSV files, by sale month and validation outcome."""

    def writers(self) -> list[DataStreamWriter]:
        """Return a writer over file paths. Headers vary by file, so each micro-batch reads its own files."""
        return [self._for_each_batch(self._arriving_paths(), self.add)]

    def add(self, files: DataFrame, batch_id: int) -> None:
        """Add the record counts from a batch of files to the previous batch's totals and write the result."""
        paths = [escape_glob(row.path) for row in files.collect()]
        validated_df = validate_raw_sales(
            read_with_per_file_headers(
                self.spark, paths, SALE_COLUMNS, allow_empty=True
            )
        )
        date = repaired_value("date")
        month = when(matches(date, COMPACT_TIMESTAMP), substring(date, 1, 6)).otherwise(
            "unknown"
        )
        records = validated_df.select(
            month.alias("sale_month"),
            validation_outcome().alias("outcome"),
            lit(1).alias("n_records"),
        )
        counts = self._counts.read_last(before=batch_id).unionByName(records)
        self._counts.write(
            counts.groupBy("sale_month", "outcome").agg(
                F.sum("n_records").alias("n_records")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Read the latest running counts."""
        return self._counts.read_last()

    @property
    def _counts(self) -> BatchLog:
        keep_latest = partial(
            latest_per_key, keys=["sale_month", "outcome"], order=["batch"]
        )
        schema_ddl = "sale_month string, outcome string, n_records bigint"
        return BatchLog(
            self.spark, f"{self.path}/counts", schema_ddl, condense=keep_latest
        )
