"""Parquet dataset reads, overwrites and exactly-once appends."""

from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedlake.functions.numbers import is_true
from deedlake.session import batched_listing, default_settings, parquet_codec
from deedlake.sources.storage import Storage, escape_glob
from deedlake.sources.tables import create_local_dataframe

# On object stores a move is a server-side copy, so client threads only wait on I/O.
_PARALLEL_MOVES = 32


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a dataset. An explicit schema restores partition column types and order, and avoids an inference job."""
    with batched_listing(spark):
        if schema is None:
            return spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_parquet_folders(
    spark: SparkSession, path: str, schema: StructType, dir_names: Collection[str]
) -> DataFrame:
    """Read the given top-level partition directories, skipping missing ones, without listing files in the rest."""
    existing_paths = [
        escape_glob(f"{path}/{name}")
        for name in Storage(spark).names(path)
        if name in dir_names
    ]
    if not existing_paths:
        return create_local_dataframe(spark, [], schema.toDDL())
    with batched_listing(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*existing_paths)
            .select(*schema.names)
        )


def rebalance_by_partition(
    rows: DataFrame, partition_by: Sequence[str], skip_when: Column | None = None
) -> DataFrame:
    """Rebalance rows by partition columns so that each task does not write to every partition directory.

    Rebalancing splits a hot partition across several tasks. Rows matching `skip_when` skip the shuffle; use it
    for partitions so large that each task already holds enough of their rows to fill a file.
    """
    if not partition_by:
        return rows
    if skip_when is None:
        return rows.hint("rebalance", *partition_by)
    return rows.where(skip_when).unionByName(
        rebalance_by_partition(rows.where(~is_true(skip_when)), partition_by)
    )


def rebalance_small_output(rows: DataFrame) -> DataFrame:
    """Rebalance the output of a selective filter to avoid writing one tiny file per task."""
    return rows.hint("rebalance")


def replace_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a dataset and all its existing partitions, regardless of the session's partition overwrite mode."""
    codec = parquet_codec(rows.sparkSession)
    _write(
        rows,
        path,
        partition_by,
        "overwrite",
        partitionOverwriteMode="static",
        compression=codec,
    )


def replace_parquet_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    _write(rows, path, partition_by, "overwrite", partitionOverwriteMode="dynamic")


def append_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Append rows to a dataset as new files."""
    _write(rows, path, partition_by, "append", **options)


def append_once(
    rows: DataFrame, path: str, token: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a dataset exactly once, using `token` as the idempotency key.

    Files are staged in a hidden directory inside the dataset and then moved into place, so a retry after an
    interruption moves only the remaining files. Overwriting the dataset also clears its tokens.
    """
    storage = Storage(rows.sparkSession)
    staging_dir = f"{path}/_appends/{token}/files"
    marker = f"{path}/_appends/{token}/ready"
    storage.once(
        marker,
        lambda: replace_parquet(
            rebalance_by_partition(rows, partition_by), staging_dir, partition_by
        ),
    )
    files = list(_list_data_files(storage, staging_dir, levels=len(partition_by)))
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(
            pool.map(
                lambda name: storage.move(f"{staging_dir}/{name}", f"{path}/{name}"),
                files,
            )
        )


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    # Limit AQE coalescing: even a small shuffle may span a hundred directories, which one task would write serially.
    aqe_settings = (
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
        if partition_by
        else {}
    )
    with default_settings(rows.sparkSession, aqe_settings):
        rows.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
            path
        )


def _list_data_files(storage: Storage, directory: str, levels: int) -> Iterator[str]:
    for name in storage.names(directory):
        if levels and "=" in name:
            yield from (
                f"{name}/{subpath}"
                for subpath in _list_data_files(
                    storage, f"{directory}/{name}", levels - 1
                )
            )
        elif name.endswith(".parquet"):
            yield name
