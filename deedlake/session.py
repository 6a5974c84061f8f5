"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session whose time zone defaults to UTC.

    The master, memory and object-store credentials (`spark.hadoop.fs.s3a.*`) are deployment-specific.
    Set them through `spark-submit`, `spark-defaults.conf` or `settings`.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Capturing the call site of every column expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to Zstandard, which produces smaller files than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core (minimum 8) instead of one per directory."""
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    return default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def concurrently(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
