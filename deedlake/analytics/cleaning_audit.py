"""Audit reports on how the silver layer's repairs and validation rules affect raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from deedlake.functions.logic import any_of, all_not_null
from deedlake.functions.parsing import as_bigint
from deedlake.functions.text import digits_only, pack_key, remove_whitespace
from deedlake.operators.cleaning import strip_whitespace
from deedlake.operators.phases import filter_without_pushdown
from deedlake.operators.sampling import stratified_sample
from deedlake.operators.validation import build_rule_funnel
from deedlake.sales.cleaning import (
    validate_raw_sales,
    validation_outcome,
    raw_value,
    repaired_value,
    rule_names,
)
from deedlake.sales.schema import SALE_COLUMNS


def rejection_funnel(raw_sales: DataFrame) -> DataFrame:
    """Count the rows that reach, fail and pass each validation rule, in evaluation order."""
    return build_rule_funnel(validate_raw_sales(raw_sales), col("rule"), rule_names())


def repair_log(raw_sales: DataFrame) -> DataFrame:
    """List each repaired raw value with its replacement and the counts of rows affected and accepted into silver."""
    change_conditions = {
        name: raw_value(name) != repaired_value(name) for name in SALE_COLUMNS
    }
    repairs = [
        when(
            is_changed,
            struct(
                lit(name).alias("column_name"),
                raw_value(name).alias("raw_value"),
                repaired_value(name).alias("repaired_value"),
            ),
        )
        for name, is_changed in change_conditions.items()
    ]
    return (
        filter_without_pushdown(
            validate_raw_sales(raw_sales), any_of(change_conditions.values())
        )
        .select("rule", inline(array(*repairs)))
        .where(all_not_null("column_name"))
        .groupBy("column_name", "raw_value", "repaired_value")
        .agg(count("*").alias("n_rows"), count_if(isnull("rule")).alias("n_accepted"))
    )


def id_repair_collisions(raw_sales: DataFrame) -> DataFrame:
    """Find collisions where multiple raw id variants normalize to the same property id."""
    variant_counts = raw_sales.groupBy(
        remove_whitespace(col("id")).alias("spelling")
    ).count()
    return (
        filter_without_pushdown(
            variant_counts.withColumn("id", as_bigint(digits_only(col("spelling")))),
            all_not_null("id"),
        )
        .groupBy("id")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("count").alias("n_rows"),
            F.min("spelling").alias("first_spelling"),
            F.max("spelling").alias("last_spelling"),
        )
        .where(col("n_spellings") > 1)
    )


def zipcode_scorecard(raw_sales: DataFrame) -> DataFrame:
    """Report accepted, repaired and duplicate row counts, the reject rate and the top failing rule per zipcode."""
    rules = rule_names()
    was_repaired = any_of(
        raw_value(name) != repaired_value(name) for name in SALE_COLUMNS
    )
    validated = validate_raw_sales(raw_sales).withColumn("was_repaired", was_repaired)
    stripped = strip_whitespace(validated, [f"raw_{name}" for name in SALE_COLUMNS])
    distinct_rows = stripped.groupBy(
        "zipcode", "rule", pack_key(map(raw_value, SALE_COLUMNS))
    ).agg(count("*").alias("copies"), count_if("was_repaired").alias("repaired_copies"))
    rule = col("rule")
    copies = col("copies")
    failures = col("failures")
    zipcode_stats = distinct_rows.groupBy("zipcode").agg(
        F.sum(copies).alias("n_rows"),
        F.sum(when(rule.isNull(), copies).otherwise(0)).alias("n_accepted"),
        F.sum(when(rule.isNull(), col("repaired_copies")).otherwise(0)).alias(
            "n_repaired"
        ),
        F.sum(copies - 1).alias("n_surplus"),
        array(*[F.sum(when(rule == name, copies)) for name in rules]).alias("failures"),
    )
    top_rule_position = array_position(failures, array_max(failures)).cast("int")
    return zipcode_stats.withColumns(
        {
            "reject_rate": (col("n_rows") - col("n_accepted")) / col("n_rows"),
            "top_rule": get(lit(rules), top_rule_position - 1),
        }
    ).drop("failures")


def review_sample(raw_sales: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Randomly sample raw rows for manual review, stratified by outcome (accepted, or the rule that failed)."""
    raw_columns = [raw_value(name).alias(name) for name in SALE_COLUMNS]
    sample = stratified_sample(
        validate_raw_sales(raw_sales).select(
            validation_outcome().alias("outcome"), *raw_columns
        ),
        "outcome",
        size,
        seed,
    )
    return sample.select("outcome", "pick", "n_rows", *SALE_COLUMNS)
