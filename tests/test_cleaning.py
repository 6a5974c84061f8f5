"""Tests for silver-layer cleaning of individual values against hand-written expected results."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedlake.operators.cleaning import drop_incomplete, strip_whitespace
from deedlake.sales.cleaning import (
    select_accepted,
    clean,
    validate_raw_sales,
    select_rejected,
    repaired_value,
    cast_raw_sales,
)
from deedlake.sales.schema import SALE_COLUMNS, SILVER_SCHEMA
from deedlake.sources.tables import create_local_dataframe
from tests.builders import make_raw_sales_df, make_raw_sale
from tests.comparing import assert_same_rows, collect_rows

# Synthetic dirty values: (column, raw text, expected silver value).
ACCEPTED_CASES = [
    ("price", " 123 456 ", 123456.0),
    ("price", "1234,50", 1234.5),
    ("price", "1,234", 1.234),
    ("price", "1.5e+006", 1_500_000.0),
    ("price", "Infinity", math.inf),
    ("id", "A-42", 42),
    ("id", "-42", 42),
    ("id", "9223372036854775807", 2**63 - 1),
    ("date", "20200229 T 235959", datetime(2020, 2, 29, 23, 59, 59)),
    ("date", "20200308T023000", datetime(2020, 3, 8, 2, 30)),
    ("bathrooms", "0.75", 0),
    ("floors", "2.5", 2),
    ("waterfront", "2", True),
    ("waterfront", "-1", False),
    ("view", "+4", 4),
    ("long", "122,25", 122.25),
    ("zipcode", "0\t1234", "01234"),
    ("yr_built", "2020", 2020),
    ("yr_renovated", "2030", 2030),
]

# Synthetic dirty values: (column, raw text, first failing rule).
REJECTED_CASES = [
    ("bedrooms", None, "incomplete"),
    ("grade", "  ", "numeric_text"),
    ("bathrooms", "2,5", "numeric_text"),
    ("floors", "2fl", "numeric_text"),
    ("lat", "-47.5", "numeric_text"),
    ("zipcode", "12345\N{NO-BREAK SPACE}", "numeric_text"),
    ("sqft_lot15", "1\N{LINE SEPARATOR}", "numeric_text"),
    ("price", "0", "price"),
    ("price", "1.234,50", "price"),
    ("date", "2020-06-15", "date_shape"),
    ("waterfront", "Y", "waterfront"),
    ("view", "-1", "view"),
    ("view", "1.5", "view"),
    ("long", "-122,25", "longitude"),
    ("id", "abc", "id"),
    ("id", "9223372036854775808", "id"),
    ("sqft_lot", "0.0", "areas"),
    ("date", "20200230T000000", "calendar"),
    ("yr_built", "1990.5", "cast"),
    ("view", "2147483648", "cast"),
    ("bedrooms", "2147483648", "cast"),
    ("yr_built", "0", "years"),
    ("yr_built", "2021", "years"),
    ("yr_renovated", "1989", "years"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return the validated row for each test case, keyed by (column, raw text)."""
    cases = [(name, text) for name, text, _ in ACCEPTED_CASES + REJECTED_CASES]
    validated_df = validate_raw_sales(
        make_raw_sales_df(
            spark, *[make_raw_sale(**{name: text}) for name, text in cases]
        )
    )
    rows = [
        dict(zip(validated_df.columns, row, strict=True))
        for row in collect_rows(validated_df)
    ]
    return dict(zip(cases, rows, strict=True))


@pytest.mark.parametrize(("name", "text", "value"), ACCEPTED_CASES)
def test_value_is_repaired_and_accepted(verdicts, name, text, value):
    assert (verdicts[name, text]["rule"], verdicts[name, text][name]) == (None, value)


@pytest.mark.parametrize(("name", "text", "rule"), REJECTED_CASES)
def test_value_is_rejected_by_expected_rule(verdicts, name, text, rule):
    assert verdicts[name, text]["rule"] == rule


def test_rejected_row_reports_first_failing_rule_and_keeps_raw_values(spark):
    row = make_raw_sale(price=" 0 ", id="none", yr_built="0")
    assert collect_rows(
        select_rejected(validate_raw_sales(make_raw_sales_df(spark, row)))
    ) == [(*row.values(), "price")]


def test_lot_class_upper_bounds_are_inclusive(spark):
    silver_df = clean(
        make_raw_sales_df(
            spark,
            *[
                make_raw_sale(sqft_lot=area)
                for area in ("5000", "5001", "10000", "10001")
            ],
        ),
        2030,
    )
    assert [row[-4:] for row in collect_rows(silver_df)] == [
        (40, False, False, label) for label in ("pequeno", "medio", "medio", "grande")
    ]


def test_resolves_columns_by_name_and_ignores_unknown_columns(spark):
    raw_df = make_raw_sales_df(spark, make_raw_sale())
    reordered_df = raw_df.selectExpr("'some words' AS remarks", *reversed(SALE_COLUMNS))
    assert clean(reordered_df, 2026).dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    assert_same_rows(clean(reordered_df, 2026), clean(raw_df, 2026))


def test_generic_operators_accept_any_column_names_and_types(spark):
    df = create_local_dataframe(
        spark,
        [(" a b", math.nan), ("", 1.0), (None, 1.0)],
        "`odd.name` string, n double",
    )
    assert_same_rows(
        drop_incomplete(strip_whitespace(df)), [("ab", math.nan), ("", 1.0)]
    )


dirty_text = (
    st.none()
    | st.text("0123456789.,+-eET \t\nNaIfity", max_size=16)
    | st.text(max_size=4)
)
dirty_rows = st.lists(
    st.dictionaries(st.sampled_from(SALE_COLUMNS), dirty_text, max_size=3),
    min_size=40,
    max_size=60,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(dirty_rows)
def test_arbitrary_text_causes_no_errors_or_row_loss_and_repairs_are_idempotent(
    spark, row_overrides
):
    raw_df = make_raw_sales_df(
        spark, *[make_raw_sale(**fields) for fields in row_overrides]
    )
    validated_df = validate_raw_sales(raw_df)
    assert len(collect_rows(select_accepted(validated_df, 2026))) + select_rejected(
        validated_df
    ).count() == len(row_overrides)
    assert len(collect_rows(cast_raw_sales(raw_df))) == len(row_overrides)

    repaired_cols = [repaired_value(name).alias(name) for name in SALE_COLUMNS]
    repaired_df = validated_df.select(*repaired_cols)
    assert_same_rows(
        validate_raw_sales(repaired_df).select(*repaired_cols), repaired_df
    )
