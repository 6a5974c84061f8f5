"""Tests for surrogate key correctness and shuffle width when dimensions exceed the broadcast and skew thresholds."""

import re

import pytest
from pyspark.sql.functions import col, floor

from deedlake.jobs import silver, star_schema
from deedlake.jobs.star_schema import ReferentialIntegrityError, StarSchema
from deedlake.operators.ordered import with_global_row_number
from deedlake.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from deedlake.session import default_settings
from deedlake.sources.parquet import replace_parquet
from tests.builders import make_raw_sales_df, make_raw_sale
from tests.comparing import assert_same_rows, collect_rows

# Tiny lookup tables are still broadcast, but the home dimension exceeds the threshold.
LARGE_DIMENSION_CONF = {
    MAX_BROADCAST_BYTES: "3000",
    MAX_GROUP_ROWS: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_surrogate_key_lookup_does_not_shuffle_dimension_columns(
    spark, lake, monkeypatch, capsys
):
    def explain_and_replace(facts_df, path):
        facts_df.explain("formatted")
        replace_parquet(facts_df, path)

    monkeypatch.setattr(star_schema, "replace_parquet", explain_and_replace)
    rows = [
        make_raw_sale(id="1", long="-0.0"),
        *[make_raw_sale(id="2", long="0.0")] * 12,
        make_raw_sale(id="3", zipcode="123"),
    ]
    silver_df = silver.store_silver(make_raw_sales_df(spark, *rows), lake, 2026)
    star = StarSchema(spark, lake)
    with default_settings(spark, LARGE_DIMENSION_CONF):
        star.load()
        facts = collect_rows(star.read())

    assert_same_rows([fact[:-3] for fact in facts], silver_df)
    assert {(fact[0], *fact[-2:]) for fact in facts} == {
        (1, 1, 1),
        (2, 1, 2),
        (3, 2, 3),
    }
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert set(re.findall(r"(\w+)#", exchange_inputs)) & set(silver_df.columns) == {
        "date",
        "price",
        "idade_imovel",
    }


def test_dimension_members_get_distinct_keys_on_hash_collision(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(
        star_schema,
        "_member_hash",
        lambda columns: floor(col(columns[0]).cast("int") / 2),
    )
    rows = [
        make_raw_sale(id=str(number), zipcode=str(number))
        for number in (1, 2, *[3] * 12)
    ]
    silver.store_silver(make_raw_sales_df(spark, *rows), lake, 2026)
    star = StarSchema(spark, lake)
    with default_settings(spark, LARGE_DIMENSION_CONF):
        star.load()
    assert_same_rows(
        star.table("sales").select("home_key", "place_key"),
        [(1, 1), (2, 2), *[(3, 3)] * 12],
    )


def test_missing_dimension_member_raises_referential_integrity_error(
    spark, lake, monkeypatch
):
    star = StarSchema(spark, lake)
    silver.store_silver(make_raw_sales_df(spark, make_raw_sale(id="1")), lake, 2026)
    star.load()
    silver.store_silver(make_raw_sales_df(spark, make_raw_sale(id="2")), lake, 2026)
    monkeypatch.setattr(StarSchema, "_add_members", lambda *_: None)
    with pytest.raises(ReferentialIntegrityError, match="home$"):
        star.load()


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(200).select((col("id") * 37 % 200).alias("value"))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(collect_rows(with_global_row_number(df, ["value"], "place"))) == [
            (value, value + 1) for value in range(200)
        ]
