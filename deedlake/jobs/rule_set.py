"""Infer data quality rules from historical sales, store them, and validate new deliveries against them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    try_divide,
    when,
)

from deedlake.operators.cleaning import strip_whitespace
from deedlake.operators.discovery import count_violations, discover_rules
from deedlake.sales.schema import SALE_COLUMNS
from deedlake.sources.deliveries import Deliveries, extract_headers, parse_records
from deedlake.sources.parquet import read_parquet, replace_parquet

DEFAULT_MAX_VIOLATION_RATE = 0.05


@dataclass(frozen=True)
class RuleSet:
    """A Parquet table of rules, each with its `kind`, its `columns` and the SQL predicate `rule`.

    The predicates are executed verbatim, so treat the table with the same care as source code.
    """

    spark: SparkSession
    path: str

    def learn(self, raw: DataFrame) -> DataFrame:
        """Infer rules that nearly all of the raw sales satisfy, overwrite the stored rules, and return them."""
        replace_parquet(
            discover_rules(strip_whitespace(raw.select(*SALE_COLUMNS))), self.path
        )
        return read_parquet(self.spark, self.path)

    def check(
        self,
        deliveries: Deliveries,
        max_violation_rate: float = DEFAULT_MAX_VIOLATION_RATE,
    ) -> DataFrame:
        """Return checked and violating record counts per delivery and rule, with a `held` or `broken` status.

        A rule is `unchecked` if it applies to no records, including when the header lacks one of its columns.
        """
        rules = (
            read_parquet(self.spark, self.path)
            .select("kind", "columns", "rule")
            .collect()
        )
        lines = deliveries.lines()
        records = strip_whitespace(parse_records(lines, SALE_COLUMNS), SALE_COLUMNS)
        outcomes = count_violations(records, [row.rule for row in rules], "file_id")
        files = (
            deliveries.file_ids()
            .join(extract_headers(lines), "file_id", "left")
            .join(outcomes, "file_id", "left")
        )

        rule_array = array(*[struct(*map(lit, row)) for row in rules])
        rule_array = rule_array.cast(
            "array<struct<kind: string, columns: string, rule: string>>"
        )
        file_rules = files.select("*", posexplode(rule_array).alias("place", "listed"))
        has_columns = size(array_except(split("listed.columns", ","), "names")) == 0
        outcome = when(has_columns, get("outcomes", col("place")))
        counts = [outcome[name].alias(name) for name in ("n_checked", "n_violations")]
        exceeds_threshold = try_divide("n_violations", "n_checked") > max_violation_rate
        status = (
            when(col("n_checked") == 0, "unchecked")
            .when(exceeds_threshold, "broken")
            .otherwise("held")
        )
        return (
            file_rules.select("file_id", "listed.*", "n_records", *counts)
            .fillna(0)
            .withColumn("status", status)
        )
