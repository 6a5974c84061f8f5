"""Test data builders with valid defaults and per-field overrides. All values are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlake.sales.schema import CHANGE_SCHEMA, RAW_SCHEMA, SALE_COLUMNS, TYPED_SCHEMA


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_sale(**overrides: object) -> dict:
    """Build a typed sale whose defaults pass every validation rule."""
    return {
        "id": 1,
        "date": utc("2020-06-15"),
        "price": 400_000.0,
        "bathrooms": 1,
        "bedrooms": 3,
        "sqft_living": 2000.0,
        "sqft_lot": 6000.0,
        "floors": 2.0,
        "waterfront": False,
        "view": 0,
        "condition": 3.0,
        "grade": 7.0,
        "sqft_above": 2000.0,
        "sqft_basement": 0.0,
        "yr_built": 1990,
        "yr_renovated": 0,
        "zipcode": "00123",
        "lat": 36.5,
        "long": -120.25,
        "sqft_living15": 1900.0,
        "sqft_lot15": 5800.0,
    } | overrides


def make_raw_sale(**overrides: str | None) -> dict:
    """Build the default sale in the source's raw string format."""
    raw_values = {
        column: str(value).removesuffix(".0") for column, value in make_sale().items()
    }
    return (
        raw_values
        | {"id": "0000000001", "date": "20200615T000000", "waterfront": "0"}
        | overrides
    )


def make_change(
    change_id: int, recorded_at: str, change_type: str = "update", **fields: object
) -> dict:
    """Build a change event for the default sale, overriding the given fields."""
    return {
        "change_id": change_id,
        "recorded_at": utc(recorded_at),
        "change_type": change_type,
    } | make_sale(**fields)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_raw_sales_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of raw sales."""
    return spark.createDataFrame(make_arrow_table(rows, RAW_SCHEMA))


def make_sales_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of typed sales."""
    return spark.createDataFrame(make_arrow_table(rows, TYPED_SCHEMA))


def make_changes_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of change events."""
    return spark.createDataFrame(make_arrow_table(rows, CHANGE_SCHEMA))


def to_csv_lines(
    rows: Iterable[Mapping],
    header: Sequence[str] = SALE_COLUMNS,
    quote_all: bool = False,
) -> list[str]:
    """Serialize raw sales to CSV lines, filling missing columns with placeholder text."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        lineterminator="\n",
    )
    writer.writerows(
        [
            header,
            *(
                [row.get(column, 'see "notes", p. 2') for column in header]
                for row in rows
            ),
        ]
    )
    return buffer.getvalue().split("\n")[:-1]


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the relative paths of a directory's Parquet files, excluding hidden paths that readers ignore."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
