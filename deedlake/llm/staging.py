"""Staging helpers for an operator's intermediate tables, and a salted join for skewed keys."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from deedlake.session import default_settings, shuffle_partitions
from deedlake.workspace import materialize, new_scratch_path

_SALT_BUCKETS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 32


def _low_memory_settings(spark: SparkSession) -> AbstractContextManager[None]:
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return default_settings(spark, settings)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its shuffle files."""
    with _low_memory_settings(df.sparkSession):
        return materialize(df, label)


def stage_bucketed(df: DataFrame, bucket_key: str, label: str) -> DataFrame:
    """Stage `df` as a bucketed table, so that a later join on `bucket_key` does not shuffle it."""
    spark = df.sparkSession
    table_name = f"deedlake_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", new_scratch_path(spark, label))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    with _low_memory_settings(spark):
        writer.bucketBy(
            min(shuffle_partitions(spark), max_buckets), bucket_key
        ).saveAsTable(table_name)
    staged_df = spark.table(table_name)
    # Safe to drop: the resolved DataFrame retains the bucket spec, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str | list[str], salt_by: Column
) -> DataFrame:
    """Join `df` to a staged lookup table that has one row per key, with that key's row count in `n_rows`.

    A key with more than a quarter of an average task's rows is salted by `salt_by`, and its lookup row is replicated.
    There are at most four such hot keys per task, which bounds the size of the broadcast.
    """
    keys = [join_key] if isinstance(join_key, str) else join_key
    total_rows = lookup_df.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(
        total_rows / (_SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)),
        _MIN_ROWS_PER_SALT,
    )
    n_salts = ceil(col("n_rows") / rows_per_salt).cast("int")
    hot_keys_df = broadcast(
        lookup_df.where(n_salts > 1).select(*keys, n_salts.alias("_ways"))
    )
    salt = pmod(F.hash(salt_by), coalesce("_ways", lit(1)))
    salted_df = (
        df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_ways")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
