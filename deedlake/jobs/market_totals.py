"""Sale count and total price per ZIP code, updated incrementally from monthly change batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log2,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deedlake.functions.dates import utc_month_label
from deedlake.functions.logic import all_not_null
from deedlake.functions.numbers import is_positive_finite
from deedlake.operators.skew import lookup_join
from deedlake.sales.changes import CHANGE_ORDER, get_latest_changes, is_delete
from deedlake.sales.schema import SALE_KEY
from deedlake.session import concurrently
from deedlake.sources.parquet import (
    rebalance_by_partition,
    replace_parquet,
    replace_parquet_partitions,
)
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.storage import Storage
from deedlake.sources.tables import create_local_dataframe

# Subtracting a double from a sum leaves rounding errors, and one extreme price would erase the smaller ones.
# Each price is therefore stored as a decimal `amount` in units of 2 ** (32 * `magnitude`) and summed per
# magnitude. All prices from 1 to 4 billion have magnitude 0.
_MAGNITUDE_BITS = 32
_LOWEST_MAGNITUDE = -33
_AMOUNT_TYPE = "decimal(38, 12)"

_TOTALS_KEY = ["zipcode", "magnitude"]
_ENTRY_SCHEMA = f"zipcode string, magnitude int, n_sales bigint, amount {_AMOUNT_TYPE}"
_LEDGER_SCHEMA = f"id bigint, date timestamp, entry struct<{_ENTRY_SCHEMA}>"


@dataclass(frozen=True)
class MarketTotals:
    """Stored totals per batch, with a ledger of each sale's contribution.

    A batch contains all changes recorded in one UTC month. Its totals are the previous batch's totals, minus
    the old contributions of the changed sales, plus their new contributions.
    """

    spark: SparkSession
    path: str

    def seed(self, sales: DataFrame) -> None:
        """Initialize the ledger and totals from the sales snapshot before the first batch. No-op if already seeded."""
        entries = sales.where(_counts()).select(
            *SALE_KEY, _ledger_entry().alias("entry")
        )
        totals = _sum_entries(entries.select("entry.*"), *_TOTALS_KEY)

        def write_initial_state() -> None:
            concurrently(
                self.spark,
                lambda: replace_parquet(entries, f"{self.path}/opening_ledger"),
                lambda: replace_parquet(totals, f"{self.path}/opening_totals"),
            )
            for folder in ("ledger", "totals"):
                Storage(self.spark).make_folder(f"{self.path}/{folder}")

        Storage(self.spark).once(f"{self.path}/seeded", write_initial_state)

    def apply(self, changes: DataFrame) -> None:
        """Upsert changes into the ledger and write the running totals for each affected batch.

        Changes are merged with a batch's existing entries, so a batch may arrive in parts, out of order or more
        than once. A late-arriving batch also updates the totals of later batches that were already applied.
        """
        storage = Storage(self.spark)
        changes = changes.withColumn("batch", utc_month_label(col("recorded_at")))
        incoming_batches = {
            row.batch for row in changes.select("batch").distinct().collect()
        }
        # Once marked, a batch stays pending until a run has written all totals, even across restarts.
        run_id = len(storage.names(f"{self.path}/finished"))
        for batch in incoming_batches:
            storage.mark(f"{self.path}/announced/{run_id}/{batch}")
        if not (pending_batches := storage.names(f"{self.path}/announced/{run_id}")):
            return
        applied_batches = storage.names(f"{self.path}/booked")
        unaffected = [batch for batch in applied_batches if batch < pending_batches[0]]
        affected = sorted({*pending_batches, *applied_batches}.difference(unaffected))

        entry = when(~is_delete() & _counts(), _ledger_entry()).alias("entry")
        self._ledger.finish_rewrites()
        entries = changes.select(*SALE_KEY, entry, *CHANGE_ORDER, "batch")
        entries = get_latest_changes(
            self._ledger.read_partitions(incoming_batches).unionByName(entries), "batch"
        )
        self._ledger.rewrite(
            create_local_dataframe(self.spark, zip(incoming_batches), "batch string"),
            entries,
        )

        baseline = self._totals_after(
            unaffected[-1] if unaffected else None
        ).withColumn("batch", lit(affected[0]))
        deltas = _sum_entries(
            baseline.unionByName(self._movements(since=affected[0])),
            "batch",
            *_TOTALS_KEY,
        )
        target_batch = explode(
            F.filter(lit(affected), lambda candidate: candidate >= col("batch"))
        )
        totals = _sum_entries(
            deltas.withColumn("batch", target_batch), "batch", *_TOTALS_KEY
        )
        # Add a placeholder row per batch so its partition is overwritten even if no sales remain.
        totals = totals.unionByName(
            create_local_dataframe(self.spark, zip(affected), "batch string"),
            allowMissingColumns=True,
        )
        replace_parquet_partitions(
            rebalance_by_partition(totals, ["batch"]), f"{self.path}/totals", ["batch"]
        )
        for batch in affected:
            storage.mark(f"{self.path}/booked/{batch}")
        storage.mark(f"{self.path}/finished/{run_id}")

    def read(self) -> DataFrame:
        """Return the sale count and total price after each batch for every ZIP code with sales."""
        price_subtotal = col("amount").cast("double") * _scale_factor(col("magnitude"))
        return (
            self._read("totals", f"{_ENTRY_SCHEMA}, batch string")
            .where(col("n_sales") > 0)
            .groupBy(col("batch").cast("date").alias("batch_month"), "zipcode")
            .agg(
                F.sum("n_sales").alias("n_sales"),
                F.sum(price_subtotal).alias("total_price"),
            )
        )

    @property
    def _ledger(self) -> PartitionedDataset:
        """The latest change per batch and sale, with the sale's resulting contribution."""
        schema = StructType.fromDDL(
            f"{_LEDGER_SCHEMA}, recorded_at timestamp, change_id bigint, batch string"
        )
        return PartitionedDataset(self.spark, f"{self.path}/ledger", schema, ["batch"])

    def _read(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def _totals_after(self, batch: str | None) -> DataFrame:
        if batch is None:
            return self._read("opening_totals", _ENTRY_SCHEMA)
        return (
            self._read("totals", f"{_ENTRY_SCHEMA}, batch string")
            .where(col("batch") == batch)
            .drop("batch")
        )

    def _movements(self, since: str) -> DataFrame:
        """Return the ledger entries from batch `since` onward, plus reversals of the entries they supersede."""
        # A sale has at most one ledger row per batch, so this window is small even for a hot key.
        sale_window = Window.partitionBy(*SALE_KEY).orderBy("batch")
        changes = (
            self._ledger.read()
            .withColumns(
                {
                    "superseded": lag("entry").over(sale_window),
                    "nth": row_number().over(sale_window),
                }
            )
            .where(col("batch") >= since)
        )
        first_changes = changes.where(col("nth") == 1).select(*SALE_KEY, "batch")
        initial_entries = lookup_join(
            self._read("opening_ledger", _LEDGER_SCHEMA),
            first_changes,
            SALE_KEY,
            "inner",
        )
        return (
            changes.select(
                "batch", inline(array(col("entry"), _negate_entry(col("superseded"))))
            )
            .unionByName(
                initial_entries.select(
                    "batch", inline(array(_negate_entry(col("entry"))))
                )
            )
            .where(all_not_null("zipcode"))
        )


def _counts() -> Column:
    return all_not_null("zipcode") & is_positive_finite(col("price"))


def _scale_factor(magnitude: Column) -> Column:
    return F.pow(lit(2.0), magnitude * _MAGNITUDE_BITS)


def _ledger_entry() -> Column:
    magnitude = greatest(
        floor(log2("price") / _MAGNITUDE_BITS), lit(_LOWEST_MAGNITUDE)
    ).cast("int")
    return struct(
        "zipcode",
        magnitude.alias("magnitude"),
        lit(1).cast("bigint").alias("n_sales"),
        (col("price") / _scale_factor(magnitude)).cast(_AMOUNT_TYPE).alias("amount"),
    )


def _negate_entry(entry: Column) -> Column:
    return entry.withField("n_sales", -entry["n_sales"]).withField(
        "amount", -entry["amount"]
    )


def _sum_entries(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("n_sales").alias("n_sales"), F.sum("amount").alias("amount")
    )
