"""Line-level CSV parsing, for checks on records that a CSV reader would pad or truncate."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Matches lines where no field contains an embedded comma or quote, so any quoting is redundant.
_SIMPLE_LINE_PATTERN = r'\A(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+\z'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. In quoted fields, commas are literal and doubled quotes are unescaped."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_SIMPLE_LINE_PATTERN), split(replace(line, lit('"')), ","))
        .otherwise(transform(raw_fields, _unquote))
    )


def strip_line_ending(line: Column, is_crlf: Column) -> Column:
    """Strip the trailing carriage return from a line split on LF, if its file uses CRLF line endings."""
    return when(is_crlf & line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )


def field_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the 1-based position of each name's first occurrence in the header, or 0 if it is missing."""
    return transform(
        lit(list(names)), lambda name: array_position(header, name).cast("int")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
