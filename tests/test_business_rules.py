"""Tests for the business rules applied to typed sales."""

import logging
import math

from deedlake.jobs.cleanup import audit_fractional_floors, clean_up, rule_report
from deedlake.sources.tables import read_table
from tests.builders import make_sale, make_sales_df
from tests.comparing import assert_same_rows


def test_null_fails_rule_without_counting_as_violation(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(id=1, price=math.nan, grade=None),
        make_sale(id=2, price=None),
        make_sale(id=3, price=0.0, sqft_living=0.0, sqft_lot=-1.0),
        make_sale(id=4, yr_built=2021, yr_renovated=2000),
    )
    assert rule_report(sales_df) == {
        "nonpositive_price": 1,
        "nonpositive_area": 1,
        "built_after_sale": 1,
        "renovated_before_built": 1,
        "failing_price": 2,
        "failing_areas": 1,
        "failing_years": 1,
        "half_floors_left": 0,
    }
    assert_same_rows(clean_up(sales_df).select("id", "grade"), [(1, None)])


def test_fractional_floors_round_down_only_when_basement_is_known_absent(spark, caplog):
    cases = [
        (1.5, 0.0, 1.0),
        (-1.5, -1.0, -2.0),
        (1.5, 300.0, 1.5),
        (1.5, None, 1.5),
        (1.5, math.nan, 1.5),
    ]
    sales = [
        make_sale(floors=floors, sqft_basement=basement)
        for floors, basement, _ in cases
    ]
    with caplog.at_level(logging.INFO, "deedlake"):
        audit_df = audit_fractional_floors(
            make_sales_df(
                spark, *sales, make_sale(floors=math.inf), make_sale(floors=math.nan)
            )
        )
    assert_same_rows(audit_df.select("floors", "sqft_basement", "floors_after"), cases)
    assert (
        "5 sales have fractional floors before the half-floor rule, and 3 after it"
        in caplog.text
    )


def test_clean_up_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_up(read_table(spark, awkward_dir, "typed_sales"), 2026)
    assert_same_rows(clean_up(cleaned_df, 2026), cleaned_df)
