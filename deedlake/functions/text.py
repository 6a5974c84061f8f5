"""Helpers for validating, cleaning and profiling string values."""

import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

# Java regex patterns: \d matches an ASCII digit, and \s matches ASCII codes 9-13 and 32.
DIGITS = r"\d+"
INTEGER = r"[+-]?\d+"
POINT_NUMBER = r"\d+(?:\.\d+)?"
COMMA_NUMBER = r"\d+,\d+"
POINT_OR_COMMA_NUMBER = r"\d+(?:[.,]\d+)?"
DOUBLE = r"[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN"
COMPACT_TIMESTAMP = r"\d{8}T\d{6}"

# Number format labels: decimal point, decimal comma, or invalid.
POINT_LABEL = "ponto"
COMMA_LABEL = "virgula"
INVALID_LABEL = "invalido"

_NULL_SENTINEL = "\t"


def signed_pattern(pattern: str) -> str:
    """Add an optional leading minus sign to the pattern."""
    return f"-?{pattern}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern; null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def all_match(columns: Sequence[Column], pattern: str) -> Column:
    """Check with a single regex that all columns are non-null and match `pattern`, which must not allow spaces."""
    return matches(
        concat_ws(" ", *columns), " ".join([f"(?:{pattern})"] * len(columns))
    )


def remove_whitespace(text: Column) -> Column:
    """Remove leading, trailing and internal ASCII whitespace. Other Unicode whitespace is preserved."""
    return translate(text, string.whitespace, "")


def is_missing(text: Column) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    return text.isNull() | matches(text, r"\s*")


def digits_only(text: Column) -> Column:
    """Keep only ASCII digits. Signs and decimal points are also removed."""
    return regexp_replace(text, r"\D+", "")


def decimal_comma_to_point(text: Column, *, allow_minus: bool = False) -> Column:
    """Convert a decimal comma to a decimal point, so `1,234` becomes `1.234`. Other strings are unchanged."""
    pattern = signed_pattern(COMMA_NUMBER) if allow_minus else COMMA_NUMBER
    return when(
        text.contains(",") & matches(text, pattern), translate(text, ",", ".")
    ).otherwise(text)


def number_characters(text: Column) -> Column:
    """Keep only digits and decimal separators, converting commas to points, so `1,5 floors` becomes `1.5`."""
    return translate(regexp_replace(text, r"[^\d.,]+", ""), ",", ".")


def mask(text: Column) -> Column:
    """Build a format mask by replacing each ASCII digit with `9` and each ASCII letter with `A`."""
    replacements = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, replacements)


def number_format(text: Column) -> Column:
    """Classify an unsigned number by its decimal separator. Nulls, signs and exponents count as invalid."""
    return (
        when(matches(text, POINT_NUMBER), POINT_LABEL)
        .when(matches(text, COMMA_NUMBER), COMMA_LABEL)
        .otherwise(INVALID_LABEL)
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def pack_key(columns: Iterable[Column]) -> Column:
    """Pack string columns into a compact, collision-free composite key. Values must not contain whitespace."""
    null_sentinel = lit(_NULL_SENTINEL)
    return concat_ws(" ", *[coalesce(text, null_sentinel) for text in columns])


def unpack_key(key: Column) -> Column:
    """Unpack a key built by `pack_key` into an array of its original values."""
    return transform(split(key, " "), lambda text: when(text != _NULL_SENTINEL, text))
