"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deedlake.session import is_single_machine
from deedlake.sources.storage import WorkFolder

_run_folders: dict[str, WorkFolder] = {}
_lock = threading.Lock()
_block_folder: ContextVar[WorkFolder] = ContextVar("block_folder")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory on shared storage."""
    with _lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _run_folders:
            _run_folders[shared_dir] = WorkFolder(spark, shared_dir, "deedlake")
        return f"{_block_folder.get(_run_folders[shared_dir]).path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so long-running processes do not leak storage."""
    scratch_dir = WorkFolder(
        spark, new_scratch_path(spark, "block").rpartition("/")[0], "block"
    )
    token = _block_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        scratch_dir.discard()


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, computing it once and truncating its lineage."""
    return materialize_at(df, new_scratch_path(df.sparkSession, prefix), codec)


def materialize_at(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleanup_scratch() -> None:
    """Delete the scratch directories created by this run. Unsaved results become unreadable."""
    with _lock:
        while _run_folders:
            _, scratch_dir = _run_folders.popitem()
            scratch_dir.discard()
