"""Tests for the persisted lake layers: overwrites, restarts, quarantine and recovery."""

import gzip
import logging
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deedlake.jobs import bronze, quarantine, refresh, silver
from deedlake.jobs.star_schema import ReferentialIntegrityError, StarSchema
from deedlake.plans.common import create_scratch_table
from deedlake.sales.features import current_year
from deedlake.session import default_settings
from deedlake.sources.csv_files import UnreadableSourceError
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.storage import Storage
from tests.builders import (
    to_csv_lines,
    list_data_files,
    make_raw_sales_df,
    make_raw_sale,
    write_lines,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stop_at_call

DAY_ONE = [
    make_raw_sale(id="1", yr_built="1950", yr_renovated="1999", sqft_lot="20000"),
    make_raw_sale(id="2"),
]
DAY_TWO = [
    make_raw_sale(id="3"),
    make_raw_sale(id="3"),
    make_raw_sale(id="4", zipcode="1" * 21),
    make_raw_sale(id="5", price=""),
]
DAY_TWO_OUTPUTS = [
    ("bronze", 4, 3, 0),
    ("silver", 3, 2, 0),
    *[(f"silver_{copy.name}", 3, 2, 1) for copy in silver.COPIES],
    *[
        (f"gold_{output_format}", 2, 1, 0)
        for output_format in ("table", "parquet", "csv")
    ],
]


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def get_parquet_codecs(directory):
    footers = [
        pq.read_metadata(Path(directory, name)) for name in list_data_files(directory)
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_session_config_overrides_csv_and_parquet_compression(spark, lake, tmp_path):
    source_path = write_lines(tmp_path / "one.csv", to_csv_lines(DAY_ONE))
    compression_conf = {
        "spark.deedlake.csvCompression": "none",
        "spark.sql.parquet.compression.codec": "snappy",
    }
    with default_settings(spark, compression_conf):
        refresh.refresh(
            spark, source_path, lake, create_scratch_table(spark, lake), 2026
        )
    assert [
        path.read_text().splitlines() for path in Path(lake.bronze).glob("*.csv")
    ] == [to_csv_lines(DAY_ONE)]
    assert [
        path.read_text().count("\n") for path in Path(lake.gold_csv).glob("*.csv")
    ] == [2]
    assert (
        get_parquet_codecs(lake.silver_root)
        == get_parquet_codecs(lake.gold_root)
        == {"SNAPPY"}
    )


def test_unreadable_source_aborts_refresh_and_preserves_bronze(spark, lake, tmp_path):
    bronze.ingest_csv(
        spark, write_lines(tmp_path / "one.csv", to_csv_lines(DAY_ONE)), lake
    )
    with pytest.raises(UnreadableSourceError):
        refresh.refresh(
            spark, str(tmp_path / "missing"), lake, create_scratch_table(spark, lake)
        )
    assert ids(bronze.read_bronze(spark, lake)) == ["1", "2"]
    assert not Path(lake.silver_root).exists()


def test_malformed_lines_do_not_affect_other_records(spark, lake, tmp_path):
    # Synthetic corruption: unclosed or misplaced quotes, invalid UTF-8 bytes, and too many delimiters.
    malformed_lines = [
        b'1,"never closed',
        b'2,"a"b"c,d',
        b'"',
        b"3,\xff\xfe,\x00",
        b"4" + b"," * 30_000,
    ]
    header, *valid_lines = (line.encode() for line in to_csv_lines(DAY_ONE))
    (tmp_path / "garbled.csv").write_bytes(
        b"\n".join([header, valid_lines[0], *malformed_lines, valid_lines[1]])
    )
    bronze.ingest_csv(spark, str(tmp_path / "garbled.csv"), lake)
    bronze_df = bronze.read_bronze(spark, lake)
    assert bronze_df.count() == len(malformed_lines) + len(valid_lines)
    assert ids(silver.store_silver(bronze_df, lake)) == [1, 2]


def test_property_age_uses_current_year_by_default(spark, lake):
    assert (
        silver.store_silver(make_raw_sales_df(spark, make_raw_sale()), lake)
        .first()
        .idade_imovel
        == current_year() - 1990
    )


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(Storage, "move", 3), (PartitionedDataset, "replace", 1)],
)
def test_quarantine_recovery_is_idempotent_after_interruption(
    spark, lake, owner, step, call
):
    repairable = make_raw_sale(id="2", long="-122,25")
    unrepairable = make_raw_sale(id="4", long="122W")
    raw_df = make_raw_sales_df(
        spark,
        make_raw_sale(),
        repairable,
        repairable,
        make_raw_sale(id="3", floors="1,5 fl"),
        unrepairable,
    )
    silver.refresh_silver(raw_df, lake, 2026)
    quarantine.refresh_quarantine(raw_df, lake)

    with stop_at_call(owner, step, call):
        quarantine.recover(spark, lake, 2026)
    for _ in range(2):
        recovered_df = quarantine.recover(spark, lake, 2026)
        assert_same_rows(
            recovered_df.select("id", "former_rule"),
            [(2, "longitude")] * 2 + [(3, "numeric_text")],
        )
    silver.refresh_copies(spark, lake)
    quarantine.refresh_quarantine(raw_df, lake)
    quarantine.recover(spark, lake, 2026)

    for output_df in (
        silver.read_silver(spark, lake),
        *[copy.read(spark, lake) for copy in silver.COPIES],
    ):
        assert ids(output_df) == [1, 2, 2, 3]
    assert_same_rows(
        silver.quarantine(spark, lake).read(), [(*unrepairable.values(), "longitude")]
    )


def test_every_raw_row_is_in_silver_or_quarantine_after_each_step(spark, lake):
    repairable = make_raw_sale(id="2", long="-122,25")
    raw_df = make_raw_sales_df(
        spark, make_raw_sale(), repairable, make_raw_sale(id="4", long="122W")
    )
    extended_df = raw_df.unionByName(
        make_raw_sales_df(spark, repairable, make_raw_sale(id="3", floors="1,5 fl"))
    )
    steps = [
        (lambda: silver.refresh_silver(raw_df, lake), [1], ["2", "4"]),
        (lambda: quarantine.recover(spark, lake), [1, 2], ["4"]),
        (
            lambda: quarantine.refresh_quarantine(extended_df, lake),
            [1, 2],
            ["2", "3", "4"],
        ),
        (lambda: quarantine.recover(spark, lake), [1, 2, 2, 3], ["4"]),
        (lambda: silver.refresh_silver(extended_df, lake), [1], ["2", "2", "3", "4"]),
        (lambda: quarantine.recover(spark, lake), [1, 2, 2, 3], ["4"]),
    ]
    for step, expected_silver_ids, expected_quarantine_ids in steps:
        step()
        assert ids(silver.read_silver(spark, lake)) == expected_silver_ids
        assert ids(silver.quarantine(spark, lake).read()) == expected_quarantine_ids


def test_surrogate_keys_are_stable_and_not_reused_across_loads(spark, lake):
    star_schema = StarSchema(spark, lake)

    def load_and_get_keys(*rows):
        silver_df = silver.store_silver(make_raw_sales_df(spark, *rows), lake, 2026)
        star_schema.load()
        facts = collect_rows(star_schema.read())
        assert_same_rows([fact[:-3] for fact in facts], silver_df)
        return sorted((fact[0], *fact[-3:]) for fact in facts)

    first_load_keys = load_and_get_keys(
        make_raw_sale(id="5", long="0.0"),
        make_raw_sale(id="6", long="-0.0"),
        make_raw_sale(id="7", zipcode="123"),
    )
    assert first_load_keys == [
        (5, 20200615, 1, 1),
        (6, 20200615, 1, 2),
        (7, 20200615, 2, 3),
    ]
    second_load_keys = load_and_get_keys(
        *[make_raw_sale(id="1")] * 2,
        make_raw_sale(id="6", long="0", date="20211231T235959"),
    )
    assert second_load_keys == [(1, 20200615, 3, 4)] * 2 + [(6, 20211231, 1, 2)]
    assert_same_rows(
        star_schema.table("day").drop("day"),
        [(20200615, 2020, 2, 6), (20211231, 2021, 4, 12)],
    )

    star_schema.table("place").write.mode("append").parquet(f"{lake.gold_star}/place")
    with pytest.raises(ReferentialIntegrityError):
        star_schema.load()
