"""A stored sales table that supports upserts and deletes without a full reload."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StringType, StructField, StructType

from deedlake.functions.dates import utc_month_label
from deedlake.operators.skew import lookup_join
from deedlake.sales.changes import get_latest_changes, has_sale_key, changes_to_sales
from deedlake.sales.schema import CHANGE_SCHEMA, SALE_KEY, TYPED_SCHEMA
from deedlake.session import concurrently
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.storage import Storage
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

UNKNOWN_MONTH = "unknown"


def merge_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the sales without writing the result. Unmatched rows are kept, including duplicates."""
    latest_changes = materialize(get_latest_changes(changes), "deciding")
    return _exclude_by_sale_key(sales, latest_changes).unionByName(
        changes_to_sales(latest_changes)
    )


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add the `sale_month` partition column."""
    return sales.withColumn(
        "sale_month", coalesce(utc_month_label(col("date")), lit(UNKNOWN_MONTH))
    )


@dataclass(frozen=True)
class SalesStore:
    """A sales table partitioned by sale month.

    The date is part of the sale key, so a change never moves a sale between partitions, and a merge reads and
    writes only the affected months. The latest change per sale, including deletes, is stored with the same
    partitioning so that out-of-order changes can be detected.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: TYPED_SCHEMA)

    @property
    def dataset(self) -> PartitionedDataset:
        """The stored sales, partitioned by `sale_month`."""
        return self._by_month("sales", self.schema)

    @property
    def decided(self) -> PartitionedDataset:
        """The latest change for each changed sale, partitioned by `sale_month`."""
        return self._by_month("decided", CHANGE_SCHEMA)

    @property
    def _unusable(self) -> PartitionedDataset:
        return self._by_month("set_aside", CHANGE_SCHEMA, "recorded_month")

    def _by_month(
        self, folder: str, schema: StructType, month_col: str = "sale_month"
    ) -> PartitionedDataset:
        full_schema = StructType([*schema.fields, StructField(month_col, StringType())])
        return PartitionedDataset(
            self.spark, f"{self.path}/{folder}", full_schema, [month_col]
        )

    def seed(self, sales: DataFrame) -> None:
        """Load the initial sales snapshot, before any changes. No-op if already seeded."""
        Storage(self.spark).once(
            f"{self.path}/seeded", lambda: self.dataset.replace(with_sale_month(sales))
        )

    def read(self) -> DataFrame:
        """Read the stored sales."""
        return self.dataset.read().drop("sale_month")

    def merge(
        self,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda sales: sales,
    ) -> DataFrame:
        """Apply the latest change for each sale and return the rewritten months.

        The merge is idempotent and independent of arrival order, within and across calls. `transform` converts
        the changed sales to table rows and may filter some out.
        """
        valid_changes = with_sale_month(
            changes.where(has_sale_key()).select(*CHANGE_SCHEMA.names)
        )
        _, month_rows = concurrently(
            self.spark,
            lambda: self.set_aside(changes),
            valid_changes.select("sale_month").distinct().collect,
        )
        partitions = create_local_dataframe(self.spark, month_rows, "sale_month string")
        months = [row.sale_month for row in month_rows]
        concurrently(
            self.spark, self.decided.finish_rewrites, self.dataset.finish_rewrites
        )
        if month_rows:
            combined_changes = self.decided.read_partitions(months).unionByName(
                valid_changes
            )
            latest_changes = materialize(
                get_latest_changes(combined_changes), "deciding"
            )
            # Write the changes first so the table is never ahead of them and any merge of a month applies them all.
            self.decided.rewrite(partitions, latest_changes)
            self.replace_sales(
                months, latest_changes, transform(changes_to_sales(latest_changes))
            )
        return partitions

    def replace_sales(
        self, months: Sequence[str], sale_keys: DataFrame, replacements: DataFrame
    ) -> None:
        """Replace all rows matching `sale_keys` with `replacements`. The sales must fall within `months`."""
        unchanged = _exclude_by_sale_key(
            self.dataset.read_partitions(months), sale_keys
        )
        partitions = create_local_dataframe(
            self.spark, zip(months), "sale_month string"
        )
        self.dataset.rewrite(
            partitions, unchanged.unionByName(with_sale_month(replacements))
        )

    def month_sizes(self, count_col: str) -> DataFrame:
        """Return the stored row count per month in the column `count_col`."""
        return (
            self.dataset.read().groupBy("sale_month").agg(count("*").alias(count_col))
        )

    def set_aside(self, changes: DataFrame) -> None:
        """Quarantine changes missing an ID or date, deduplicated by `change_id`. Duplicates share a recorded month."""
        invalid = changes.where(~has_sale_key()).withColumn(
            "recorded_month", utc_month_label(col("recorded_at"))
        )
        if months := [
            row.recorded_month
            for row in invalid.select("recorded_month").distinct().collect()
        ]:
            existing_ids = self._unusable.read_partitions(months).select("change_id")
            self._unusable.append(
                invalid.dropDuplicates(["change_id"]).join(
                    existing_ids, "change_id", "left_anti"
                )
            )

    def read_set_aside(self) -> DataFrame:
        """Read the quarantined changes that could not be applied."""
        months = Storage(self.spark).partition_values(self._unusable.path)
        return self._unusable.read_partitions(months).drop("recorded_month")


def _exclude_by_sale_key(sales: DataFrame, sale_keys: DataFrame) -> DataFrame:
    return lookup_join(sales, sale_keys.select(*SALE_KEY), SALE_KEY, "left_anti")
