"""Silver as a star schema for BI tools: sales facts and day, place and home dimensions with stable surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, month, quarter, xxhash64, year

from deedlake.functions.dates import utc_day
from deedlake.jobs.lake import Lake
from deedlake.jobs.silver import read_silver
from deedlake.operators.ordered import with_global_row_number
from deedlake.operators.skew import LookupTable
from deedlake.sales.schema import AGE, SILVER_SCHEMA
from deedlake.session import concurrently, parquet_codec
from deedlake.sources.parquet import (
    append_parquet,
    rebalance_small_output,
    read_parquet,
    replace_parquet,
)
from deedlake.sources.storage import Storage

_MEASURE_COLUMNS = ["date", "price", AGE]
_PLACE_COLUMNS = ["zipcode", "lat", "long"]
_DIMENSION_COLUMNS = {
    "day": ["day"],
    "place": _PLACE_COLUMNS,
    "home": [
        name
        for name in SILVER_SCHEMA.names
        if name not in _MEASURE_COLUMNS + _PLACE_COLUMNS
    ],
}
_DIMENSION_KEYS = [f"{dimension}_key" for dimension in _DIMENSION_COLUMNS]


class ReferentialIntegrityError(RuntimeError):
    """A fact's foreign key does not match exactly one dimension row."""


@dataclass(frozen=True)
class StarSchema:
    """A star schema with append-only dimensions, so keys are never changed or reused. Loads overwrite the facts."""

    spark: SparkSession
    lake: Lake

    def load(self) -> None:
        """Append new dimension members from silver, then overwrite the fact table. Rerun if interrupted."""
        sales = read_silver(self.spark, self.lake).withColumn(
            "day", utc_day(col("date"))
        )
        concurrently(
            self.spark,
            *[
                partial(self._add_members, dimension, sales)
                for dimension in _DIMENSION_COLUMNS
            ],
        )
        sales, home_lookup = self._narrowed("home", sales)
        sales, place_lookup = self._narrowed("place", sales)
        facts = place_lookup.attach(
            home_lookup.attach(sales).drop(*home_lookup.keys), keys_as_in=sales
        )
        replace_parquet(
            facts.withColumn("day_key", _day_key()).select(
                *_MEASURE_COLUMNS, *_DIMENSION_KEYS
            ),
            self._path("sales"),
        )
        concurrently(
            self.spark,
            *[partial(self._confirm, dimension) for dimension in _DIMENSION_COLUMNS],
        )

    def table(self, name: str) -> DataFrame:
        """Read the `sales` fact table or the `day`, `place` or `home` dimension."""
        return read_parquet(self.spark, self._path(name))

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, in silver column order followed by the dimension keys."""
        facts = self.table("sales")
        joined = self._by_key("home").attach(
            self._by_key("place").attach(facts), keys_as_in=facts
        )
        return joined.select(*SILVER_SCHEMA.names, *_DIMENSION_KEYS)

    def _add_members(self, dimension: str, sales: DataFrame) -> None:
        columns = _DIMENSION_COLUMNS[dimension]
        key_col = f"{dimension}_key"
        new_members = sales.select(*columns).distinct()
        max_key = 0
        if any(
            name.endswith(".parquet")
            for name in Storage(self.spark).names(self._path(dimension))
        ):
            existing = self.table(dimension)
            new_members = new_members.join(existing, columns, "left_anti")
            max_key = existing.agg(F.max(key_col)).first()[0] or 0
        if dimension == "day":
            date_parts = {
                "year": year("day"),
                "quarter": quarter("day"),
                "month": month("day"),
            }
            keyed = rebalance_small_output(
                new_members.withColumns({key_col: _day_key(), **date_parts})
            )
        else:
            keyed = with_global_row_number(new_members, columns, key_col).withColumn(
                key_col, col(key_col) + max_key
            )
        append_parquet(
            keyed, self._path(dimension), compression=parquet_codec(self.spark)
        )

    def _narrowed(
        self, dimension: str, sales: DataFrame
    ) -> tuple[DataFrame, LookupTable]:
        """Return the sales with a dimension's columns replaced by a hash, and a lookup from hash to surrogate key.

        Every sale's dimension member is already stored, so a hash unique to one member is an exact match. Hash
        collisions are resolved first by joining on the dimension's columns.
        """
        columns = _DIMENSION_COLUMNS[dimension]
        key_col = f"{dimension}_key"
        hash_col = f"_{dimension}_hash"
        tiebreak_col = f"_{dimension}_twin"
        dim_lookup = self._by_key(dimension)
        join_keys = [hash_col]
        members, sales = (
            df.withColumn(hash_col, _member_hash(columns))
            for df in (dim_lookup.table, sales)
        )
        colliding_hashes = LookupTable.of(
            members.groupBy(hash_col).count().where("count > 1"), [hash_col]
        )
        if not colliding_hashes.table.isEmpty():
            collisions = colliding_hashes.attach(members, "left_semi")
            tiebreak_lookup = LookupTable.of(
                collisions.select(*columns, col(key_col).alias(tiebreak_col)), columns
            )
            members, sales = (
                tiebreak_lookup.attach(df).fillna({tiebreak_col: 0})
                for df in (members, sales)
            )
            join_keys = [hash_col, tiebreak_col]
        return sales.drop(*columns), LookupTable(
            members.select(*join_keys, key_col), join_keys, dim_lookup.is_small
        )

    def _confirm(self, dimension: str) -> None:
        key_col = f"{dimension}_key"
        members = self.table(dimension).select(key_col, col(key_col).alias("member"))
        all_keys = members.unionByName(
            self.table("sales").select(key_col), allowMissingColumns=True
        )
        if (
            not all_keys.groupBy(key_col)
            .agg(count("member").alias("members"))
            .where("members <> 1")
            .isEmpty()
        ):
            raise ReferentialIntegrityError(
                f"Not every sale finds exactly one row in {self._path(dimension)}"
            )

    def _by_key(self, dimension: str) -> LookupTable:
        return LookupTable.stored_at(
            self.spark, self._path(dimension), [f"{dimension}_key"]
        )

    def _path(self, name: str) -> str:
        return f"{self.lake.gold_star}/{name}"


def _member_hash(columns: Sequence[str]) -> Column:
    """Hash a member's columns. As in grouping, Spark treats -0.0 as 0.0 and all NaNs as equal."""
    return xxhash64(*columns)


def _day_key() -> Column:
    return year("day") * 10_000 + month("day") * 100 + dayofmonth("day")
