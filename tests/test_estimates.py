"""Tests for sketch error bounds, unbiased sampling and validation rule discovery."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, expr, floor, greatest, lit

from deedlake.operators.discovery import discover_rules
from deedlake.operators.sampling import stratified_sample
from deedlake.plans import cleaning, market, profiles
from deedlake.plans.statements import expand_shared_subqueries
from deedlake.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, create_duckdb_connection, collect_rows


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def tables(request):
    """Return a data directory and a function that queries its tables in DuckDB for exact results."""
    data_dir = request.getfixturevalue(request.param)
    connection = create_duckdb_connection(data_dir)
    return (
        data_dir,
        lambda sql: connection.sql(expand_shared_subqueries(sql)).fetchall(),
    )


def assert_counts_are_close(estimated_rows, exact_rows):
    """Assert that rows match, allowing the distinct count in the last column to differ by 5% or by 2."""
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert Counter(row[:-1] for row in estimated_rows) == Counter(exact_counts.keys())
    for *key, estimate in estimated_rows:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_approx_distinct_profile_is_within_tolerance(spark, tables):
    data_dir, query_duckdb = tables
    assert_counts_are_close(
        collect_rows(profiles.approx_distinct_profile(spark, data_dir)),
        query_duckdb("""
            SELECT column_name, count(value), count(DISTINCT value) FROM ${cells} GROUP BY ALL
            UNION ALL SELECT '*', count(*), count(DISTINCT whole) FROM ${stripped} AS whole
        """),
    )


def test_approx_property_rollup_is_within_tolerance(spark, tables):
    data_dir, query_duckdb = tables
    assert_counts_are_close(
        collect_rows(market.approx_property_rollup(spark, data_dir)),
        query_duckdb("""
            SELECT zipcode, year(date), count(*), count(DISTINCT id) FROM ${sales}
            WHERE COLUMNS(['id', 'date', 'zipcode']) IS NOT NULL GROUP BY CUBE (1, 2)
        """),
    )


def test_approx_frequent_values_are_within_tolerance(spark, tables):
    data_dir, query_duckdb = tables
    [(total,)] = query_duckdb("SELECT count(*) FROM raw_sales")
    exact_counts = {
        row[:2]: row[2]
        for row in query_duckdb("SELECT *, count(value) FROM ${cells} GROUP BY ALL")
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(profiles.approx_frequent_values(spark, data_dir))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= 0.005 * total >= abs(estimate - exact_counts[value])
        )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, tables):
    data_dir, query_duckdb = tables
    prices = dict(
        query_duckdb(
            "SELECT zipcode, list(price ORDER BY price) FROM ${priced} WHERE zipcode NOTNULL GROUP BY ROLLUP (1)"
        )
    )
    estimates = collect_rows(market.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(prices)
    for zipcode, percentile, n, price in estimates:
        min_rank = bisect_left(prices[zipcode], price) + 1
        max_rank = bisect_right(prices[zipcode], price)
        assert n == len(prices[zipcode])
        assert min_rank <= max_rank
        assert (
            min_rank - math.ceil(n / 1000)
            <= math.ceil(n * percentile / 100)
            <= max_rank + math.ceil(n / 1000)
        )


def test_review_sample_contains_source_rows_for_each_outcome(spark, tables):
    data_dir, query_duckdb = tables
    population = Counter(
        query_duckdb("SELECT coalesce(rule, 'accepted'), raw.* FROM ${judged}")
    )
    stratum_sizes = Counter(row[0] for row in population.elements())
    sample = collect_rows(cleaning.review_sample(spark, data_dir))
    expected = [
        (outcome, i + 1, size)
        for outcome, size in stratum_sizes.items()
        for i in range(min(size, 20))
    ]
    assert_same_rows([row[:3] for row in sample], expected)
    assert Counter((row[0], *row[3:]) for row in sample) <= population


def test_stratified_sample_is_unbiased_for_duplicates_and_independent_of_partitioning(
    spark,
):
    stratum = floor(col("id") / 30)
    position = col("id") % 30
    df = spark.range(30_000).select(
        stratum.alias("stratum"), greatest(position, lit(9)).alias("value")
    )
    sample = collect_rows(
        stratified_sample(df, "stratum", 3, seed=1).select("stratum", "pick", "value")
    )
    assert len(sample) == 3000
    assert sum(value == 9 for *_, value in sample) / len(sample) == pytest.approx(
        1 / 3, abs=0.03
    )

    repartitioned_df = df.repartition(5)
    assert_same_rows(
        stratified_sample(repartitioned_df, "stratum", 3, seed=1).select(
            "stratum", "pick", "value"
        ),
        sample,
    )
    assert set(
        collect_rows(
            stratified_sample(df, "stratum", 3, seed=2).select(
                "stratum", "pick", "value"
            )
        )
    ) != set(sample)


def test_discovery_finds_known_rules_with_exact_violation_counts(spark, medium_dir):
    rules = profiles.validation_rule_discovery(spark, medium_dir).collect()
    assert {(rule.kind, rule.columns) for rule in rules} >= {
        ("required", "id"),
        ("format", "date"),
        ("allowed_values", "waterfront"),
        ("range", "yr_built"),
        ("order", "yr_built,yr_renovated"),
        ("order", "yr_built,date"),
        ("sum", "sqft_above,sqft_basement,sqft_living"),
    }
    assert not [
        rule for rule in rules if rule.kind == "order" and "view" in rule.columns
    ]
    violation_counts = [count_if(~expr(rule.rule)) for rule in rules]
    assert list(
        cleaning.strip_whitespace(spark, medium_dir).agg(*violation_counts).first()
    ) == [rule.n_violations for rule in rules]


def test_discovery_handles_special_characters_in_column_names_and_values(spark):
    codes = ["it's", "${0}", "a\\b"] * 50
    rows = [(code, None, "NaN" if i == 7 else str(i)) for i, code in enumerate(codes)]
    df = create_local_dataframe(
        spark, rows, "`a {code}` string, void string, `n.o` string"
    )
    rules = {(rule.kind, rule.columns): rule for rule in discover_rules(df).collect()}
    assert df.where(rules["allowed_values", "a {code}"].rule).count() == 150
    # A single 0 in an otherwise positive measure is likely invalid, like a price or an area of 0.
    out_of_range_df = df.where(f"NOT ({rules['range', 'n.o'].rule})").select("`n.o`")
    assert_same_rows(out_of_range_df, [("0",), ("NaN",)])
    assert rules["range", "n.o"].n_violations == 2


def test_discovery_allows_frequent_categories_and_rare_ordinal_values(spark):
    grades = [*[5, 6, 7, 8, 9, 10] * 332, 2, 3, 4, 11, 12, 0, 99, 99]
    rows = [(f"c{i % 20}", str(grade)) for i, grade in enumerate(grades)]
    df = create_local_dataframe(spark, rows, "code string, grade string")
    rules = {(rule.kind, rule.columns): rule for rule in discover_rules(df).collect()}
    assert rules["allowed_values", "code"].n_violations == 0
    assert ("allowed_values", "grade") not in rules
    assert rules["range", "grade"].rule.endswith("BETWEEN 2 AND 12")
