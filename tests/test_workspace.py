"""Tests for the storage location of intermediate tables."""

from types import SimpleNamespace

import pytest

from deedlake.workspace import materialize, get_shared_folder


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub for resolving the shared folder."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_materialized_table_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3
