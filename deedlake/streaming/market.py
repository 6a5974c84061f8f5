"""Streaming jobs that monitor the market from incoming sales and change events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from deedlake.analytics.measures import has_price, has_price_per_sqft, price_per_sqft
from deedlake.functions.dates import utc_day
from deedlake.functions.logic import all_not_null
from deedlake.operators.quantiles import exact_quantiles, lower_median
from deedlake.operators.skew import LookupTable, lookup_join
from deedlake.operators.versions import latest_per_key
from deedlake.sales.changes import is_delete, has_sale_key
from deedlake.sales.schema import CHANGE_SCHEMA, TYPED_SCHEMA
from deedlake.sources.parquet import rebalance_small_output, replace_parquet
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.streaming.batch_log import BatchLog
from deedlake.streaming.runner import StreamingJob
from deedlake.workspace import materialize

# Windows are aligned to 1970-01-01, a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


@dataclass(frozen=True)
class SlidingWindowMarketStats(StreamingJob):
    """Maintains sale counts and price statistics per zipcode over four-week windows starting every Monday."""

    def writers(self) -> list[DataStreamWriter]:
        """Build the windowed aggregation writer. Each micro-batch writes only the windows it updated."""
        sales = self._arrivals(TYPED_SCHEMA).where(
            all_not_null("zipcode", "date") & has_price()
        )
        window_stats = (
            sales.groupBy(
                "zipcode", window("date", "28 days", "7 days", _MONDAY_WINDOW_OFFSET)
            )
            .agg(
                count("*").alias("n_sales"),
                avg("price").alias("mean_price"),
                F.max("price").alias("max_price"),
            )
            .select(
                "zipcode",
                col("window.start").alias("period_start"),
                "n_sales",
                "mean_price",
                "max_price",
            )
        )
        return [
            self._for_each_batch(window_stats, self._updates.write).outputMode("update")
        ]

    def result(self) -> DataFrame:
        """Return the latest statistics for each zipcode and window."""
        return _get_latest_window_stats(self._updates.read()).drop("batch")

    @property
    def _updates(self) -> BatchLog:
        schema = "zipcode string, period_start timestamp, n_sales bigint, mean_price double, max_price double"
        return BatchLog(
            self.spark,
            f"{self.path}/figures",
            schema,
            condense=_get_latest_window_stats,
        )


def _get_latest_window_stats(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, ["zipcode", "period_start"], ["batch"])


@dataclass(frozen=True)
class PriceAlerts(StreamingJob):
    """Flags changes whose price per square foot is more than `factor` times above or below the zipcode baseline."""

    factor: float = 3.0

    def seed(self, sales: DataFrame) -> None:
        """Write each zipcode's median price per square foot as the baseline for future changes."""
        valid_sales = sales.where(
            all_not_null("zipcode") & has_price_per_sqft()
        ).withColumn("rate", price_per_sqft())
        baselines = exact_quantiles(
            valid_sales, ["zipcode"], {"baseline": lower_median("rate")}
        )
        replace_parquet(baselines, f"{self.path}/baselines")

    def writers(self) -> list[DataStreamWriter]:
        """Build a writer that deduplicates changes, keeping only IDs in state, then looks up baselines per batch."""
        changes = self._arrivals(CHANGE_SCHEMA).where(
            ~is_delete() & all_not_null("zipcode") & has_price_per_sqft()
        )
        rates = changes.select(
            "change_id", "id", "zipcode", price_per_sqft().alias("rate")
        )
        return [self._for_each_batch(rates.dropDuplicates(["change_id"]), self._add)]

    def alerts_for(self, rates: DataFrame) -> DataFrame:
        """Return alerts for changes with a `rate`. Hot zipcodes are split if baselines are too large to broadcast."""
        baselines = LookupTable.stored_at(
            self.spark, f"{self.path}/baselines", ["zipcode"]
        )
        ratio = try_divide("rate", "baseline")
        alert = (
            when(col("baseline").isNull(), "no_baseline")
            .when(ratio > self.factor, "high")
            .when(ratio < 1 / self.factor, "low")
        )
        classified = baselines.attach(rates).withColumns(
            {"ratio": ratio, "alert": alert}
        )
        return classified.where(all_not_null("alert")).drop("rate")

    def result(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read().drop("batch")

    def _add(self, rates: DataFrame, batch_id: int) -> None:
        self._alerts.write(
            rebalance_small_output(self.alerts_for(materialize(rates, "rates"))),
            batch_id,
        )

    @property
    def _alerts(self) -> BatchLog:
        schema = "change_id bigint, id bigint, zipcode string, baseline double, ratio double, alert string"
        return BatchLog(self.spark, f"{self.path}/alerts", schema)


@dataclass(frozen=True)
class QuickResales(StreamingJob):
    """Records every pair of sales of the same property at most `max_days` apart, regardless of arrival order."""

    max_days: int = 180

    def writers(self) -> list[DataStreamWriter]:
        """Build a writer that joins each batch's new sale dates to the known dates of the same properties."""
        sales = self._arrivals(TYPED_SCHEMA).where(has_sale_key())
        return [
            self._for_each_batch(
                sales.select("id", utc_day(col("date")).alias("day")), self.add
            )
        ]

    def add(self, sale_days: DataFrame, batch_id: int) -> None:
        """Write a batch's new sale dates and the resale pairs they complete.

        Dates are binned into intervals of `max_days`. A property has one row per day, and each row joins only
        to its own and adjacent bins, so the work per sale is bounded however often the property is sold.
        """
        date_bin = floor(unix_date("day") / self.max_days)
        sale_days = materialize(
            sale_days.distinct().withColumn("stretch", date_bin), "sale-days"
        )
        seen = lookup_join(
            self.known_near(sale_days, batch_id),
            sale_days.select("id").distinct(),
            ["id"],
            "left_semi",
        )
        # Deduplicate, since a batch retried after a restart appends its dates twice.
        seen = materialize(seen.drop("batch").distinct(), "known-days")
        new_days = materialize(
            sale_days.join(seen, ["id", "day"], "left_anti"), "new-days"
        )
        self._days.append(new_days.withColumn("batch", lit(batch_id).cast("bigint")))
        candidates = (
            seen.withColumn("was_known", lit(True))
            .unionByName(new_days.withColumn("was_known", lit(False)))
            .select("id", "stretch", col("day").alias("other_day"), "was_known")
        )
        days_apart = F.abs(datediff("day", "other_day"))
        pairs = (
            new_days.withColumn(
                "stretch", explode(sequence(date_bin - 1, date_bin + 1))
            )
            .join(candidates, ["id", "stretch"])
            .where(
                (days_apart <= self.max_days)
                & (col("was_known") | (col("other_day") < col("day")))
            )
            .select(
                "id",
                least("day", "other_day").alias("first_day"),
                greatest("day", "other_day").alias("second_day"),
                days_apart.alias("days_apart"),
            )
        )
        self._pairs.write(pairs, batch_id)

    def known_near(self, sale_days: DataFrame, batch_id: int) -> DataFrame:
        """Read sale dates from earlier batches, pruning partitions to this batch's date bins and adjacent ones."""
        date_bins = [
            row.stretch for row in sale_days.select("stretch").distinct().collect()
        ]
        partitions = {
            str(date_bin + offset) for date_bin in date_bins for offset in (-1, 0, 1)
        }
        return self._days.read_partitions(partitions).where(col("batch") < batch_id)

    def result(self) -> DataFrame:
        """Return all resale pairs written so far."""
        return self._pairs.read().drop("batch")

    @property
    def _days(self) -> PartitionedDataset:
        schema = StructType.fromDDL("id bigint, day date, batch bigint, stretch bigint")
        return PartitionedDataset(
            self.spark, f"{self.path}/sale_days", schema, ["stretch"]
        )

    @property
    def _pairs(self) -> BatchLog:
        schema = "id bigint, first_day date, second_day date, days_apart int"
        return BatchLog(self.spark, f"{self.path}/pairs", schema)
