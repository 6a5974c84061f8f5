"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "raw_sales",
    "source_lines",
    "typed_sales",
    "sale_changes",
    "documents",
    "customer",
    "events",
)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the input tables into an in-memory DuckDB. They are copied because Parquet statistics ignore NaN."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.register("incoming", pq.read_table(path))
            connection.execute(f"CREATE TABLE {name} AS FROM incoming")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = _strip_time_zones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with floating-point tolerance and NaN treated as equal to NaN."""
    left, right = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    mismatches = [
        (row, other)
        for row, other in zip(left, right, strict=False)
        if not _rows_equal(row, other)
    ]
    assert (
        not mismatches
    ), f"{len(left)} rows against {len(right)}; first difference: {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that `result` matches the SQL query's columns, types and rows, and return the row count."""
    actual = _strip_time_zones(result.toArrow())
    expected = _strip_time_zones(connection.sql(sql).to_arrow_table())
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return len(actual)


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors rarely affect the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _rows_equal(row: tuple, other: tuple) -> bool:
    return row == other or (
        len(row) == len(other) and all(map(_values_equal, row, other))
    )


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
