"""Quarantine rows that fail silver validation, and recover those that can be repaired."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import StructField, StructType

from deedlake.functions.logic import all_not_null
from deedlake.jobs.lake import Lake
from deedlake.jobs.silver import add_to_silver, quarantine
from deedlake.sales.cleaning import (
    select_accepted,
    validate_raw_sales,
    raw_value,
    repair_leniently,
)
from deedlake.sales.features import current_year
from deedlake.sales.schema import QUARANTINE_SCHEMA, SALE_COLUMNS, SILVER_SCHEMA
from deedlake.session import concurrently
from deedlake.sources.parquet import (
    rebalance_small_output,
    read_parquet,
    replace_parquet,
)
from deedlake.sources.storage import Storage
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

log = logging.getLogger(__name__)

_RECOVERED_SCHEMA = StructType(
    [*SILVER_SCHEMA.fields, StructField("stored", QUARANTINE_SCHEMA)]
)


class RowCountMismatchError(RuntimeError):
    """The accepted, recovered and quarantined row counts do not add up to the input count."""


def refresh_quarantine(raw: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the quarantine with the rejected rows of `raw`, reconcile row counts, and return the stored rows.

    Recovered rows are already in silver, so each one excludes a single matching rejected row.
    """
    spark = raw.sparkSession
    dataset = quarantine(spark, lake)
    recovery_log = _RecoveryLog(spark, lake)
    recovery_log.finish()
    # Store each accepted row as a single null, which takes no space and lets it be counted without
    # rerunning validation.
    raw_record = struct(*[raw_value(name).alias(name) for name in SALE_COLUMNS], "rule")
    validated = validate_raw_sales(raw).select(
        when(all_not_null("rule"), raw_record).alias("reject")
    )
    validated = materialize(validated, "verdicts")
    rejected = validated.where(all_not_null("reject")).select("reject.*")
    n_recovered = 0
    if recovery_log.numbers():
        unrecovered = materialize(
            rejected.exceptAll(recovery_log.rows().select("stored.*")), "unrecovered"
        )
        rejected, n_recovered = unrecovered, rejected.count() - unrecovered.count()
    _, n_read, n_accepted = concurrently(
        spark,
        partial(dataset.replace, rejected),
        raw.count,
        validated.where(isnull("reject.rule")).count,
    )
    quarantined = dataset.read()
    n_rejected = quarantined.count()
    summary = f"Of {n_read} rows, {n_accepted} are accepted, {n_recovered} recovered and {n_rejected} quarantined"
    if n_accepted + n_recovered + n_rejected != n_read:
        raise RowCountMismatchError(summary)
    log.info(summary)
    return quarantined


def recover(
    spark: SparkSession, lake: Lake, as_of_year: int | None = None
) -> DataFrame:
    """Move quarantined rows that pass validation after lenient repairs into silver and its copies.

    Returns all rows recovered since silver was last refreshed, each with its `former_rule`. Any interrupted
    recovery is completed first, which removes its rows from the quarantine, so a retry adds no duplicates.
    """
    recovery_log = _RecoveryLog(spark, lake)
    recovery_log.finish()
    quarantined = (
        quarantine(spark, lake)
        .read()
        .select(*SALE_COLUMNS, struct("*").alias("stored"))
    )
    revalidated = materialize(
        validate_raw_sales(repair_leniently(quarantined)).select(
            *SALE_COLUMNS, "rule", "stored"
        ),
        "replay",
    )
    recovered = select_accepted(revalidated, as_of_year or current_year(), "stored")
    if n_recovered := recovered.count():
        recovery_log.move(
            recovered, revalidated.where(all_not_null("rule")).select("stored.*")
        )
    log.info("Recovered %d rows from the quarantine", n_recovered)
    return recovery_log.rows().select(
        *SILVER_SCHEMA.names, col("stored.rule").alias("former_rule")
    )


@dataclass(frozen=True)
class _RecoveryLog:
    """A write-ahead log of sequentially numbered recoveries from the quarantine into silver.

    The log is stored inside the main silver dataset, so a refresh clears it along with the recovered rows.
    """

    spark: SparkSession
    lake: Lake

    def numbers(self) -> range:
        return range(len(Storage(self.spark).names(self._path("ready"))))

    def rows(self, *recovery_ids: int) -> DataFrame:
        """Read the silver rows of the given recoveries (default: all). `stored` holds the original quarantined row."""
        if paths := [
            self._path(f"rows/{recovery_id}")
            for recovery_id in recovery_ids or self.numbers()
        ]:
            return self.spark.read.schema(_RECOVERED_SCHEMA).parquet(*paths)
        return create_local_dataframe(self.spark, [], _RECOVERED_SCHEMA.toDDL())

    def move(self, recovered: DataFrame, still_rejected: DataFrame) -> None:
        recovery_id = len(self.numbers())
        concurrently(
            self.spark,
            partial(
                replace_parquet,
                rebalance_small_output(recovered),
                self._path(f"rows/{recovery_id}"),
            ),
            partial(replace_parquet, still_rejected, self._path("still_rejected")),
        )
        Storage(self.spark).mark(self._path(f"ready/{recovery_id}"))
        self.finish()

    def finish(self) -> None:
        """Apply the latest recovery if it is still pending. Earlier recoveries are always complete."""
        for recovery_id in self.numbers()[-1:]:
            Storage(self.spark).once(
                self._path(f"done/{recovery_id}"), partial(self._carry_out, recovery_id)
            )

    def _carry_out(self, recovery_id: int) -> None:
        add_to_silver(
            self.rows(recovery_id).drop("stored"), self.lake, f"recovery-{recovery_id}"
        )
        still_rejected = read_parquet(
            self.spark, self._path("still_rejected"), QUARANTINE_SCHEMA
        )
        quarantine(self.spark, self.lake).replace(still_rejected)

    def _path(self, name: str) -> str:
        return f"{self.lake.silver}/_recovered/{name}"
