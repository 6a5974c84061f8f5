"""Spark settings that make small corpora span batch and partition boundaries as large ones do."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from deedlake.session import default_settings

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def fragmented(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches, and disable shuffle partition coalescing and automatic broadcast joins."""
    with default_settings(spark, SMALL_BATCH_CONF):
        yield
