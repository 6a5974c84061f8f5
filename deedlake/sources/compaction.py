"""Compaction for partitioned datasets: merge small files and split oversized ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, pmod, xxhash64

from deedlake.operators.skew import group_key, lookup_join
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.workspace import materialize

DEFAULT_TARGET_BYTES = 256 * 2**20


def file_inventory(dataset: PartitionedDataset) -> DataFrame:
    """Return `n_files`, `n_bytes` and `largest_file` for each partition, without reading column data."""
    return _aggregate_file_stats(dataset.read(), dataset)


def compact(
    dataset: PartitionedDataset, target_bytes: int = DEFAULT_TARGET_BYTES
) -> int:
    """Compact partitions into files of about `target_bytes` and return the number of partitions rewritten.

    A partition is rewritten if its files average less than half the target size, or any file exceeds twice the
    target. Other partitions are not read. Each output file is written by a separate task, so a hot partition is
    spread across many tasks. An interrupted compaction is safe to rerun.
    """
    if target_bytes <= 0:
        raise ValueError("The target file size must be positive.")
    dataset.finish_rewrites()
    n_partitions = _compact_partitions(dataset, target_bytes)
    if n_partitions:
        # Tiny files are mostly overhead, so the first pass may greatly overestimate a partition's output size.
        _compact_partitions(dataset, target_bytes)
    return n_partitions


def _compact_partitions(dataset: PartitionedDataset, target_bytes: int) -> int:
    df = dataset.read()
    has_too_many_files = col("n_files") > greatest(
        2 * col("n_bytes") / target_bytes, lit(1)
    )
    plan = (
        _aggregate_file_stats(df, dataset)
        .where(has_too_many_files | (col("largest_file") > 2 * target_bytes))
        .select(
            *dataset.partition_by, ceil(col("n_bytes") / target_bytes).alias("_files")
        )
    )
    plan = materialize(plan, "compaction")
    n_partitions, n_files = plan.agg(count("*"), F.sum("_files")).first()
    if not n_partitions:
        return 0

    partition_key = group_key(dataset.partition_by)
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    pruned_df = _prune_partitions(df, plan, dataset).withColumns(
        {"_partition": partition_key, "_origin": position_hash}
    )
    joined_df = lookup_join(
        pruned_df,
        plan.select(partition_key.alias("_partition"), "_files"),
        ["_partition"],
        "inner",
    )
    task_id = pmod(
        F.hash("_partition").cast("bigint") + pmod("_origin", "_files"), lit(n_files)
    ).cast("int")
    dataset.rewrite(
        plan,
        joined_df.select(*dataset.schema.names, task_id.alias("_task")),
        layout=lambda journal_df: journal_df.repartitionById(n_files, "_task"),
    )
    return n_partitions


def _aggregate_file_stats(df: DataFrame, dataset: PartitionedDataset) -> DataFrame:
    files = df.select(
        *dataset.partition_by, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files.groupBy(*dataset.partition_by).agg(
        count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.max("file_size").alias("largest_file"),
    )


def _prune_partitions(
    df: DataFrame, partitions: DataFrame, dataset: PartitionedDataset
) -> DataFrame:
    """Filter on literal values to enable partition pruning. Collects at most one row per partition."""
    partition_rows = partitions.select(*dataset.partition_by).collect()
    for name in dataset.partition_by:
        values = {partition[name] for partition in partition_rows}
        df = df.where(
            col(name).isin(values - {None}) | (col(name).isNull() & lit(None in values))
        )
    return df
