"""Per-delivery silver ingestion: quality gating and incremental loads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from deedlake.analytics.delivery_audit import malformed_records
from deedlake.functions.fingerprint import fingerprint
from deedlake.functions.numbers import is_true
from deedlake.jobs.lake import Lake
from deedlake.operators.skew import lookup_join
from deedlake.sales.cleaning import select_accepted, clean, validate_raw_sales
from deedlake.sales.features import current_year
from deedlake.sales.schema import SALE_COLUMNS, SILVER_SCHEMA
from deedlake.session import concurrently
from deedlake.sources.deliveries import Deliveries, parse_records
from deedlake.sources.parquet import (
    append_parquet,
    rebalance_small_output,
    read_parquet,
    replace_parquet,
    replace_parquet_partitions,
)
from deedlake.sources.storage import Storage
from deedlake.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_MAX_REJECT_RATE = 0.25

_SILVER_WITH_FILE_ID = StructType(
    [*SILVER_SCHEMA.fields, StructField("file_id", LongType())]
)


def quarantine_malformed_lines(lines: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return the quarantine of lines that do not match their file's header."""
    malformed = malformed_records(lines)
    replace_parquet(rebalance_small_output(malformed), lake.malformed_lines)
    return read_parquet(lines.sparkSession, lake.malformed_lines, malformed.schema)


def gate_deliveries(
    deliveries: Deliveries,
    lake: Lake,
    as_of_year: int | None = None,
    max_reject_rate: float = DEFAULT_MAX_REJECT_RATE,
) -> DataFrame:
    """Overwrite the main silver dataset with the accepted rows of passing deliveries; return a per-delivery report.

    A delivery fails the quality gate if it has no records or its reject rate exceeds `max_reject_rate`.
    None of its rows are published, and all of its lines are stored for review.
    """
    spark = deliveries.spark
    validated = validate_raw_sales(deliveries.records(SALE_COLUMNS)).select(
        *SALE_COLUMNS, "rule", "file_id"
    )
    validated = materialize(validated, "judged")
    counts = validated.groupBy("file_id").agg(
        count("*").alias("n_records"), count("rule").alias("n_rejected")
    )
    gate_results = (
        deliveries.file_ids()
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("reject_rate", try_divide("n_rejected", "n_records"))
        .withColumn("passed", is_true(col("reject_rate") <= max_reject_rate))
    )
    gate_results = materialize(gate_results, "verdicts")
    failed_file_ids = gate_results.where(~col("passed")).select("file_id")

    def publish_passed() -> None:
        passed_records = lookup_join(
            validated, failed_file_ids, ["file_id"], "left_anti"
        )
        replace_parquet(
            select_accepted(passed_records, as_of_year or current_year(), "file_id"),
            lake.silver,
        )

    def quarantine_failed() -> None:
        replace_parquet(deliveries.only(failed_file_ids).lines(), lake.held_deliveries)

    concurrently(spark, publish_passed, quarantine_failed)
    return _with_stored_row_counts(
        gate_results,
        read_parquet(spark, lake.silver, _SILVER_WITH_FILE_ID),
        "n_published",
    )


@dataclass(frozen=True)
class IncrementalSilver:
    """A silver dataset partitioned by delivery, with a ledger of processed deliveries."""

    spark: SparkSession
    path: str

    def load_new(self, landing_path: str, as_of_year: int | None = None) -> int:
        """Process deliveries missing from the ledger and return their count. Only these are read, once each.

        A delivery with the same lines as an earlier one is a resend, and is recorded but not loaded. Rows are
        written before the ledger and each delivery overwrites its own partition, so an interrupted run is
        safe to retry.
        """
        Storage(self.spark).make_folder(self._ledger_path)
        available = Deliveries.find(self.spark, landing_path)
        new_deliveries = available.only(
            available.file_ids().join(self._ledger(), "file_id", "left_anti")
        )
        if not new_deliveries.entries:
            return 0
        lines = new_deliveries.lines()
        entries = materialize(self._identify(new_deliveries, lines), "deliveries")
        original_file_ids = entries.where(col("same_as").isNull()).select("file_id")
        records = parse_records(
            lookup_join(lines, original_file_ids, ["file_id"], "left_semi"),
            SALE_COLUMNS,
        )
        replace_parquet_partitions(
            clean(records, as_of_year or current_year(), "file_id"),
            self.path,
            ["file_id"],
        )
        self._record(entries)
        log.info(
            "Loaded %d of %d new deliveries",
            original_file_ids.count(),
            len(new_deliveries.entries),
        )
        return len(new_deliveries.entries)

    def read(self) -> DataFrame:
        """Read the stored silver rows with their source `file_id`."""
        return read_parquet(self.spark, self.path, _SILVER_WITH_FILE_ID)

    def report(self) -> DataFrame:
        """Return the status (loaded or resend) and stored row count of each processed delivery."""
        status = when(col("same_as").isNull(), "loaded").otherwise("resend")
        processed = self._ledger().select("file_id", status.alias("status"), "same_as")
        return _with_stored_row_counts(processed, self.read(), "n_loaded")

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/_ledger/deliveries"

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema(
            "file_id bigint, content string, same_as bigint"
        ).parquet(self._ledger_path)

    def _record(self, entries: DataFrame) -> None:
        append_parquet(entries, self._ledger_path)

    def _identify(self, new_deliveries: Deliveries, lines: DataFrame) -> DataFrame:
        """Build ledger entries with each new delivery's fingerprint and, for duplicates, the original's file ID."""
        fingerprints = lines.groupBy("file_id").agg(
            fingerprint(["line_no", "line"]).alias("content")
        )
        fingerprints = (
            new_deliveries.file_ids()
            .join(fingerprints, "file_id", "left")
            .fillna({"content": "no lines"})
        )
        loaded = self._ledger().where(col("same_as").isNull()).drop("same_as")
        candidates = loaded.withColumn("is_new", lit(False)).unionByName(
            fingerprints.withColumn("is_new", lit(True))
        )
        first_file_id = min_by("file_id", struct("is_new", "file_id")).alias("first")
        return fingerprints.join(
            candidates.groupBy("content").agg(first_file_id), "content"
        ).select("file_id", "content", nullif("first", "file_id").alias("same_as"))


def _with_stored_row_counts(
    deliveries: DataFrame, silver: DataFrame, count_col: str
) -> DataFrame:
    row_counts = silver.groupBy("file_id").agg(count("*").alias(count_col))
    return deliveries.join(row_counts, "file_id", "left").fillna({count_col: 0})
