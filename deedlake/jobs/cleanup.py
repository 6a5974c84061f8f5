"""Apply the business rules to an archive of typed but unvalidated sales."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from deedlake.functions.logic import all_of
from deedlake.functions.numbers import has_fraction, is_true
from deedlake.sales.business_rules import (
    apply_business_rules,
    business_rules,
    has_no_basement,
    violates_half_floor_rule,
    apply_half_floor_rule,
    violations,
    with_corrected_floors,
)
from deedlake.sales.features import current_year

log = logging.getLogger(__name__)


def rule_report(sales: DataFrame) -> dict[str, int]:
    """Count violations by type, rows each rule would drop and uncorrected half floors in a single pass."""
    rules = business_rules()
    conditions = {
        **violations(),
        **{f"failing_{name}": ~is_true(rule) for name, rule in rules.items()},
        "half_floors_left": all_of(rules.values()) & violates_half_floor_rule(),
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return with_corrected_floors(sales).agg(*counts).first().asDict()


def clean_up(sales: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Log business rule violation counts, then return the valid sales with derived columns added."""
    report = rule_report(sales)
    for name, count in report.items():
        log.info("%s: %d sales", name, count)
    if report["half_floors_left"]:
        raise RuntimeError(
            "The half-floor rule left fractional floors on sales without a basement."
        )
    return apply_business_rules(sales, as_of_year or current_year())


def audit_fractional_floors(sales: DataFrame) -> DataFrame:
    """Return sales with fractional floors, showing values before and after the half-floor rule; log both counts."""
    floors = col("floors")
    basement_area = col("sqft_basement")
    audit = sales.where(has_fraction(floors)).select(
        "id",
        "floors",
        "sqft_basement",
        has_no_basement(basement_area).alias("no_basement"),
        apply_half_floor_rule(floors, basement_area).alias("floors_after"),
    )
    n_before, n_after = audit.agg(
        F.count("*"), count_if(has_fraction(col("floors_after")))
    ).first()
    log.info(
        "%d sales have fractional floors before the half-floor rule, and %d after it",
        n_before,
        n_after,
    )
    return audit
