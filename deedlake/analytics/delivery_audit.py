"""Audits of archived CSV deliveries for data that a reader would silently pad, truncate, drop or coerce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    when,
)

from deedlake.functions.csv_lines import field_positions, is_blank, split_fields
from deedlake.functions.parsing import as_bigint
from deedlake.functions.text import DOUBLE, matches
from deedlake.operators.phases import filter_without_pushdown
from deedlake.operators.skew import lookup_join
from deedlake.sources.deliveries import extract_headers

# Candidate types for schema inference, from narrowest to widest.
_TYPES = ["int", "bigint", "double", "string"]


def header_drift(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report missing columns, unknown columns and column order changes for each file with a header."""
    header_names = col("names")
    expected_names = lit(list(expected_columns))
    positions = col("places")
    unknown_names = F.filter(
        header_names, lambda name: ~array_contains(expected_names, name)
    )
    return (
        extract_headers(lines)
        .withColumn(
            "places", array_remove(field_positions(header_names, expected_columns), 0)
        )
        .select(
            "file_id",
            array_join(array_except(expected_names, header_names), ",").alias(
                "missing_columns"
            ),
            array_join(unknown_names, ",").alias("unknown_columns"),
            (positions != sort_array(positions)).alias("reordered"),
            "n_records",
        )
    )


def malformed_records(lines: DataFrame) -> DataFrame:
    """Find records whose field count differs from their file's header, and repeated header lines."""
    expected_count = col("expected_fields")
    actual_count = col("found_fields")
    problem = (
        when(actual_count < expected_count, "too_few")
        .when(actual_count > expected_count, "too_many")
        .when(col("line") == col("header_line"), "repeated_header")
    )
    records = (
        _parse_records(lines, "header_line", size("names").alias("expected_fields"))
        .withColumn("found_fields", size(split_fields(col("line"))))
        .withColumn("problem", problem)
    )
    malformed = filter_without_pushdown(records, col("problem").isNotNull())
    return malformed.select(
        "file_id", "line_no", "problem", expected_count, actual_count, "line"
    )


def inferred_types(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type per file and expected column, and count values at risk of losing leading zeros."""
    records = _parse_records(lines)
    cells = records.select(
        "file_id", posexplode(split_fields(col("line"))).alias("index", "value")
    )
    value = col("value")
    column_stats = (
        cells.where(value != "")
        .withColumn("integer", as_bigint(value))
        .groupBy("file_id", (col("index") + 1).alias("place"))
        .agg(
            F.max(_narrowest_type(value, col("integer"))).alias("type"),
            count("*").alias("n_values"),
            count_if(value.startswith("0") & value.rlike(r"\A0\d")).alias(
                "n_leading_zero"
            ),
        )
    )
    positions = map_from_arrays(
        lit(list(expected_columns)), field_positions(col("names"), expected_columns)
    )
    file_columns = extract_headers(lines).where(col("n_records") > 0)
    file_columns = file_columns.select(
        "file_id", explode(positions).alias("column_name", "place")
    ).where(col("place") > 0)
    return (
        file_columns.join(column_stats, ["file_id", "place"], "left")
        .fillna({"type": _TYPES.index("string"), "n_values": 0, "n_leading_zero": 0})
        .withColumn("inferred_type", get(lit(_TYPES), col("type")))
        .select("file_id", "column_name", "inferred_type", "n_values", "n_leading_zero")
    )


def _parse_records(lines: DataFrame, *header_metadata: Column | str) -> DataFrame:
    """Return the non-blank lines after each file's header, joined with the requested header metadata."""
    joined = lookup_join(
        lines,
        extract_headers(lines).select("file_id", "header_no", *header_metadata),
        ["file_id"],
        "inner",
    )
    return joined.where((col("line_no") > col("header_no")) & ~is_blank(col("line")))


def _narrowest_type(value: Column, int_value: Column) -> Column:
    return (
        when(int_value.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(int_value.isNotNull(), _TYPES.index("bigint"))
        .when(matches(value, rf"\s*+(?:{DOUBLE})\s*+"), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
