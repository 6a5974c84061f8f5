"""Tests that skew-aware operators match their standard equivalents and distribute hot keys."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rand, spark_partition_id, when

from deedlake.operators.ordered import (
    SLICE,
    OrderedGroups,
    lead,
    group_sum,
    lag,
    running_sum,
)
from deedlake.operators.quantiles import (
    Quantile,
    exact_quantiles,
    lower_median,
    median,
    overall_quantiles,
)
from deedlake.operators.rolling import range_kth_smallest
from deedlake.operators.skew import MAX_BROADCAST_BYTES, LookupTable, lookup_join
from deedlake.session import default_settings
from deedlake.sources.parquet import replace_parquet
from deedlake.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key `hot`, a third a null key, the rest span 90 keys."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(90)}"]),
            position,
            rng.randrange(50),
        )
        for position in range(900)
    ]
    return create_local_dataframe(spark, rows, "key string, place int, value int")


def get_max_group_share(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.usefixtures("either_limits")
def test_ordered_groups_match_native_window_functions(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    groups = OrderedGroups.of(skewed, ["key"], ["place"]).where(
        ~col("place").between(100, 700)
    )
    actual = groups.calculate(
        a=running_sum(value), b=group_sum(value), c=lag(value), d=lead(value)
    )
    expected_df = skewed.where(~col("place").between(100, 700)).select(
        "*",
        F.sum(value).over(window),
        F.sum(value).over(Window.partitionBy("key")),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert_same_rows(actual.result(), expected_df)


@pytest.mark.usefixtures("low_limits")
def test_hot_keys_are_split_across_slices(skewed):
    assert (
        get_max_group_share(OrderedGroups.of(skewed, ["key"], ["place"]).rows, SLICE)
        < 0.2
    )


@pytest.mark.usefixtures("either_limits")
def test_quantiles_use_documented_ranks(spark):
    values_by_key = {
        "even": [4, 1, 2, 3],
        None: [5, 5, 9],
        "void": [None],
        "long": [*range(1, 21), None],
    }
    df = create_local_dataframe(
        spark,
        [(key, v) for key, values in values_by_key.items() for v in values],
        "key string, v int",
    )
    quantiles = {
        "median": median("v"),
        "lower": lower_median("v"),
        "p95": Quantile("v", 95),
    }
    assert_same_rows(
        exact_quantiles(df, ["key"], quantiles, F.count("*")),
        [
            ("even", 4, 2.5, 2.0, 4.0),
            (None, 3, 5.0, 5.0, 9.0),
            ("void", 1, None, None, None),
            ("long", 21, 10.5, 10.0, 19.0),
        ],
    )
    assert overall_quantiles(df, quantiles) == {
        "median": 8.0,
        "lower": 8.0,
        "p95": 19.0,
    }
    assert overall_quantiles(df.where("v > 100"), quantiles) == dict.fromkeys(quantiles)


@pytest.mark.usefixtures("low_limits")
def test_quantiles_remain_exact_when_sketch_is_compressed(spark):
    df = spark.range(0, 300_001, numPartitions=7).select(
        (col("id") % 2).alias("key"),
        when(col("id") % 3 == 0, 0.4).otherwise(rand(5)).alias("v"),
    )
    actual_df = exact_quantiles(
        df, ["key"], {"median": median("v"), "p99": Quantile("v", 99)}
    )
    p99 = expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY v)")
    assert_same_rows(actual_df, df.groupBy("key").agg(F.median("v"), p99))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("either_limits")
def test_lookup_join_matches_native_join(spark, skewed, how):
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)],
        "key string, figure int",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("low_limits")
def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 800, numPartitions=16).select(
        when(col("id") >= 0, "hot").alias("key")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(
            duplicates_df,
            create_local_dataframe(spark, [("hot", 1)], "key string, figure int"),
            ["key"],
        )
        assert (
            get_max_group_share(
                joined_df.withColumn("task", spark_partition_id()), "task"
            )
            < 0.5
        )


@pytest.mark.parametrize(("limit", "is_small"), [(400_000, False), (800_000, True)])
def test_broadcast_threshold_applies_to_uncompressed_table_size(
    spark, tmp_path, limit, is_small
):
    replace_parquet(spark.range(100_000), str(tmp_path / "ids"))
    with default_settings(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        assert (
            LookupTable.stored_at(spark, str(tmp_path / "ids"), ["id"]).is_small
            == is_small
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(1, 3)), min_size=1, max_size=12)
)
def test_range_kth_smallest_matches_sorting(value_counts):
    cases = [
        (start, stop, rank, value)
        for start in range(len(value_counts))
        for stop in range(start + 1, len(value_counts) + 1)
        for rank, value in enumerate(
            sorted(v for v, count in value_counts[start:stop] for _ in range(count)),
            start=1,
        )
    ]
    starts, stops, ranks, expected = np.array(cases).T
    assert (
        range_kth_smallest(*np.array(value_counts).T, starts, stops, ranks).tolist()
        == expected.tolist()
    )
