"""Maintain the version history of each sale, which a full overwrite would lose."""

from pyspark.sql import DataFrame

from deedlake.jobs.lake import Lake
from deedlake.sales.changes import version_history
from deedlake.sources.parquet import read_parquet, replace_parquet


def refresh_history(changes: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the history table from the full change log and return the stored table."""
    history = version_history(changes)
    replace_parquet(history, lake.history)
    return read_parquet(changes.sparkSession, lake.history, history.schema)
