"""Bronze layer: raw source records, stored unmodified so that silver can always be rebuilt."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.jobs.lake import Lake
from deedlake.sales.schema import SALE_COLUMNS
from deedlake.sources.csv_files import (
    read_as_text,
    read_with_per_file_headers,
    overwrite_csv,
)


def ingest_csv(spark: SparkSession, source: str, lake: Lake) -> None:
    """Overwrite bronze with the CSV files at `source`, which can be a file, directory or glob.

    Column order is normalized and values are left unchanged. A missing or empty source raises
    `UnreadableSourceError` before the existing data is modified.
    """
    overwrite_csv(
        read_with_per_file_headers(spark, source, SALE_COLUMNS),
        lake.bronze,
        header=True,
        compressed=True,
    )


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the bronze records as 21 string columns, resolved by name."""
    return read_as_text(spark, lake.bronze, line_end="\n").select(*SALE_COLUMNS)
