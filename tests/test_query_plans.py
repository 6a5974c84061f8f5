"""Tests for physical plan properties that affect performance at scale."""

import re
from pathlib import Path

import pytest

from deedlake.plans.catalog import all_queries
from deedlake.plans.common import build_silver_sales
from deedlake.session import default_settings

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(
    spark, small_dir, explain, scale
):
    silver_df = build_silver_sales(spark, str(Path(small_dir).with_name(scale)))
    plan = explain(silver_df.where("price > 100 AND year(date) > 2000"))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("ReadSchema") == 1
    assert plan.count("yyyyMMdd") == 1, "the date is parsed more than once"


@pytest.mark.parametrize(
    "name",
    [
        "cast_with_failures",
        "rejection_funnel",
        "repair_log",
        "zipcode_quality_scorecard",
        "feature_cube",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, explain, name):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain(QUERIES[name](spark, small_dir), "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_renovation_prices_use_partition_pruning(spark, small_dir, explain):
    plan = explain(QUERIES["renovation_copy_prices"](spark, small_dir))
    assert re.search(r"PartitionFilters: \[.*foi_renovado", plan)


def test_repeat_sale_pairs_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, explain
):
    plan = explain(QUERIES["repeat_sale_pairs"](spark, small_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<id:bigint,date:timestamp,price:double>" in plan


def test_top_sales_apply_window_group_limit_before_shuffle(spark, small_dir, explain):
    assert re.search(
        r"row_number\(\), 5, Partial",
        explain(QUERIES["top_sales_per_zipcode"](spark, small_dir)),
    )


def test_top_values_reuse_exchange(spark, small_dir, explain):
    top_values_df = QUERIES["top_values_per_column"](spark, small_dir)
    top_values_df.collect()
    assert "ReusedExchange" in explain(top_values_df)


def test_bronze_profile_prunes_columns_for_categorical_counts(
    spark, small_dir, explain
):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", explain(QUERIES["bronze_profile"](spark, small_dir))
    )
    assert sorted(schema.count(":string") for schema in read_schemas) == [5, 21, 21]
