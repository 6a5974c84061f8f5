"""Size checks and skew-tolerant joins.

Operators that would process a whole group in one task, or broadcast a whole table, check its size first and
fall back to another strategy above the threshold. Both thresholds are set in the session config.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from deedlake.functions.logic import all_of, column, quoted
from deedlake.session import shuffle_partitions
from deedlake.sources.storage import Storage
from deedlake.workspace import materialize, materialize_at, new_scratch_path

MAX_GROUP_ROWS = "spark.deedlake.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.deedlake.maxBroadcastBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group to process in a single task.

    The default scales with the number of shuffle partitions: on data that needs thousands of partitions,
    a group of a million rows is normal rather than skewed.
    """
    default = min(max(250 * shuffle_partitions(spark), 100_000), 2_000_000)
    return int(spark.conf.get(MAX_GROUP_ROWS, str(default)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum Parquet size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(16 * 2**20)))


class GroupSizes(NamedTuple):
    """Row counts of the largest group and of the whole table."""

    largest: int
    total: int


def group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Return the largest group size and total row count. Reads only the keys and pre-aggregates before the shuffle."""
    sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    largest, total = sizes.agg(F.max("_rows"), F.sum("_rows")).first()
    return GroupSizes(largest or 0, total or 0)


def all_groups_fit_in_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether every group is small enough to be processed by a single task."""
    return group_sizes(df, keys).largest <= max_group_rows(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so that null keys match each other as they do in `groupBy`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized, size-checked table with one row per key, for joining to data that may have hot keys."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "LookupTable":
        """Materialize the table and record whether its stored size allows a broadcast."""
        spark = table.sparkSession
        path = new_scratch_path(spark, "lookup")
        materialized_df = materialize_at(table, path)
        return cls(
            materialized_df,
            keys,
            is_small=Storage(spark).size(path) <= max_broadcast_bytes(spark),
        )

    @classmethod
    def stored_at(
        cls, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> "LookupTable":
        """Load and size an existing Parquet table, assuming at least 8 bytes per value regardless of compression."""
        table = spark.read.parquet(path)
        max_bytes = max_broadcast_bytes(spark)
        is_small = (
            Storage(spark).size(path) <= max_bytes
            and 8 * len(table.columns) * table.count() <= max_bytes
        )
        return cls(table, keys, is_small)

    def only(self, *columns: Column | str) -> "LookupTable":
        """Return a copy projected to the join keys and the given columns."""
        return replace(self, table=self.table.select(*self.keys, *columns))

    def attach(
        self, df: DataFrame, how: str = "left", *, keys_as_in: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to this table with a `left`, `inner`, `left_semi` or `left_anti` join. Null keys never match.

        A small table is broadcast to avoid shuffling `df`. Otherwise hot keys are salted to spread their rows
        over several tasks. Detecting hot keys evaluates `df` an extra time, unless `keys_as_in` supplies a
        cheaper DataFrame with the same key frequencies, such as the input to an earlier join.
        """
        if self.is_small:
            joined_df = df.join(broadcast(self.table), list(self.keys), how)
        else:
            hot_keys = _find_hot_keys(
                df if keys_as_in is None else keys_as_in, self.keys
            )
            joined_df = _salted_join(df, self.table, self.keys, hot_keys, how)
        added_cols = [name for name in joined_df.columns if name not in df.columns]
        return joined_df.select(*map(quoted, df.columns + added_cols))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a table with one row per key, through a single-use `LookupTable`."""
    return LookupTable.of(lookup_df, keys).attach(df, how)


def group_key(keys: Sequence[str]) -> Column:
    """Combine the grouping columns into a struct join key, which matches even if its fields are null."""
    return struct(*keys)


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> LookupTable | None:
    """Return the `group_key`, as `_group`, of each group too large for a task, or None if all groups fit."""
    sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    oversized = sizes.where(col("_rows") > max_group_rows(df.sparkSession))
    groups = LookupTable.of(
        oversized.select(group_key(keys).alias("_group")), ["_group"]
    )
    return None if groups.table.isEmpty() else groups


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str,
) -> DataFrame:
    broadcast_hot_keys = broadcast(hot_keys)

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.withColumn("_key", xxhash64(*keys)).join(
            broadcast_hot_keys, "_key", "left"
        )
        return joined_df.fillna({"_ways": 1}).drop("_key")

    # The partition ID separates duplicate rows and, unlike a random salt, is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *map(column, df.columns)), "_ways")
    salted_df = add_salt_count(df).withColumn("_salt", salt)
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each hot key, capped at ten keys per shuffle partition.

    Any key beyond the cap has less than a tenth of an average partition's rows, so it needs no salting.
    """
    max_rows = max_group_rows(df.sparkSession)
    num_partitions = shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
    hot_keys = (
        key_counts.where(col("count") > max_rows)
        .orderBy(desc("count"), "_key")
        .limit(10 * num_partitions)
    )
    salt_count = least(ceil(col("count") / max_rows) * 4, lit(4 * num_partitions)).cast(
        "int"
    )
    return materialize(hot_keys.select("_key", salt_count.alias("_ways")), "hot-keys")
