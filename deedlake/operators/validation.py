"""Named row-level validation rules: identify valid rows and report on rejected ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    try_add,
    when,
)

from deedlake.functions.numbers import is_true

Rules = Mapping[str, Column]
"""Conditions by rule name, in evaluation order."""


def first_failure(rules: Rules) -> Column:
    """Return the name of the first rule that is false or null for a row, or null if all rules pass."""
    return coalesce(
        *[when(~is_true(condition), name) for name, condition in rules.items()]
    )


def explode_violations(
    df: DataFrame, violations: Rules, label_col: str, columns: Sequence[str]
) -> DataFrame:
    """Emit each row's `columns` once per matching violation, with the violation name in `label_col`."""
    violation_names = array(
        *[when(condition, name) for name, condition in violations.items()]
    )
    return df.select(explode(violation_names).alias(label_col), *columns).where(
        col(label_col).isNotNull()
    )


def build_rule_funnel(
    validated_df: DataFrame, failed_rule: Column, rule_names: Sequence[str]
) -> DataFrame:
    """Count the rows that reach, fail and pass each rule, given each row's first failed rule."""
    totals = validated_df.agg(
        count("*").alias("total"),
        array(*[count_if(failed_rule == name) for name in rule_names]).alias(
            "failures"
        ),
    )
    per_rule = totals.select(
        "*", posexplode(lit(list(rule_names))).alias("earlier", "rule")
    )
    prior_failures = aggregate(
        F.slice("failures", 1, col("earlier")), lit(0).cast("long"), try_add
    )
    return per_rule.select(
        (col("earlier") + 1).alias("position"),
        "rule",
        (col("total") - prior_failures).alias("rows_in"),
        get("failures", col("earlier")).alias("rows_rejected"),
    ).withColumn("rows_out", col("rows_in") - col("rows_rejected"))
