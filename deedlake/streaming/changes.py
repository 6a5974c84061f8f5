"""Streaming jobs for the source's change feed, which contains duplicate and out-of-order events."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from deedlake.jobs.sales_store import SalesStore
from deedlake.sales.business_rules import apply_business_rules
from deedlake.sales.schema import CHANGE_SCHEMA, SERVING_SCHEMA
from deedlake.sources.parquet import read_parquet
from deedlake.streaming.runner import ReferenceYearStreamingJob, StreamingJob


@dataclass(frozen=True)
class ChangeLog(StreamingJob):
    """Appends changes to a log, deduplicating by `change_id` no matter how late a duplicate arrives."""

    def writers(self) -> list[DataStreamWriter]:
        """Return the deduplicating writer. Its state holds only the change IDs seen so far."""
        return [
            self._append_to(
                "changes", self._arrivals(CHANGE_SCHEMA).dropDuplicates(["change_id"])
            )
        ]

    def result(self) -> DataFrame:
        """Read the deduplicated change log."""
        return read_parquet(self.spark, f"{self.path}/changes", CHANGE_SCHEMA)


@dataclass(frozen=True)
class ServingSalesStream(ReferenceYearStreamingJob):
    """Merges changes into a serving table of sales that pass the business rules.

    Each merge is idempotent, and reads and writes only the sale months that the batch references.
    """

    @property
    def store(self) -> SalesStore:
        """The store backing the serving table."""
        return SalesStore(self.spark, f"{self.path}/served", SERVING_SCHEMA)

    def seed(self, sales: DataFrame) -> None:
        """Seed the table from typed sales, unless it is already seeded."""
        self.store.seed(apply_business_rules(sales, self.year))

    def writers(self) -> list[DataStreamWriter]:
        """Return a writer that runs one merge per micro-batch."""
        apply_rules = partial(apply_business_rules, as_of_year=self.year)
        return [
            self._for_each_batch(
                self._arrivals(CHANGE_SCHEMA),
                lambda df, _: self.store.merge(df, apply_rules),
            )
        ]

    def result(self) -> DataFrame:
        """Read the serving table."""
        return self.store.read()
