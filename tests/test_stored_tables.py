"""Tests for in-place table rewrites (merges, running totals and compaction), including crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2, when

from deedlake.jobs.market_totals import MarketTotals
from deedlake.jobs.sales_store import SalesStore
from deedlake.sources import partitioned
from deedlake.sources.compaction import compact, file_inventory
from deedlake.sources.partitioned import PartitionedDataset
from deedlake.sources.tables import create_local_dataframe
from tests.builders import (
    make_change,
    make_changes_df,
    list_data_files,
    make_sale,
    make_sales_df,
    utc,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stop_at_call

JANUARY, FEBRUARY, MARCH, APRIL = (utc(f"2020-0{month}-01") for month in range(1, 5))
SALES = [
    make_sale(date=JANUARY),
    *[make_sale(date=FEBRUARY)] * 2,
    make_sale(id=2, date=FEBRUARY),
    make_sale(date=MARCH),
    make_sale(date=None),
]
CHANGES = [
    make_change(1, "2026-01-02", date=FEBRUARY, price=1.0),
    make_change(2, "2026-01-01", date=FEBRUARY, price=2.0),
    make_change(3, "2026-01-01", "delete", date=MARCH),
    make_change(4, "2026-01-01", "insert", date=APRIL),
    *[make_change(5, "2026-01-01", id=None, date=JANUARY)] * 2,
]
MERGED = [
    SALES[0],
    make_sale(date=FEBRUARY, price=1.0),
    SALES[3],
    make_sale(date=APRIL),
    SALES[5],
]


@pytest.fixture
def store(spark, tmp_path):
    store = SalesStore(spark, str(tmp_path / "store"))
    store.seed(make_sales_df(spark, *SALES))
    return store


def simulate_partition_loss(partition_dir):
    """Delete a partition's data files to simulate a crash between removing and replacing it."""
    for path in Path(partition_dir).glob("*.parquet"):
        path.unlink()


def test_merge_rewrites_only_affected_partitions(spark, store):
    files_before = list_data_files(store.dataset.path)
    for _ in range(2):
        rewritten_partitions = store.merge(make_changes_df(spark, *CHANGES))
        assert_same_rows(
            rewritten_partitions, [("2020-02",), ("2020-03",), ("2020-04",)]
        )
        assert_same_rows(store.read(), make_sales_df(spark, *MERGED))

    unchanged_partitions = {
        path.parent.name for path in files_before & list_data_files(store.dataset.path)
    }
    assert unchanged_partitions == {"sale_month=2020-01", "sale_month=unknown"}
    assert not Path(store.dataset.path, "sale_month=2020-03").exists()
    assert_same_rows(store.read_set_aside(), make_changes_df(spark, CHANGES[-1]))


def test_stale_change_in_later_merge_does_not_overwrite_or_restore_sale(spark, store):
    store.merge(make_changes_df(spark, CHANGES[0], CHANGES[2]))
    store.merge(
        make_changes_df(
            spark, CHANGES[1], make_change(9, "2025-12-31", date=MARCH), CHANGES[3]
        )
    )
    assert_same_rows(store.read(), make_sales_df(spark, *MERGED))


def test_reseeding_preserves_merged_changes(spark, store):
    store.merge(make_changes_df(spark, *CHANGES))
    store.seed(make_sales_df(spark, *SALES))
    assert_same_rows(store.read(), make_sales_df(spark, *MERGED))


def test_merge_handles_batch_with_only_new_partitions(spark, store):
    store.merge(make_changes_df(spark, CHANGES[3]))
    assert_same_rows(store.read(), make_sales_df(spark, *SALES, make_sale(date=APRIL)))


def test_merge_drops_emptied_partition_in_dynamic_overwrite_mode(spark, store):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.merge(make_changes_df(spark, CHANGES[2]))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert_same_rows(store.read(), make_sales_df(spark, *SALES[:4], SALES[5]))


def test_merge_recovers_from_interrupted_partition_overwrite(spark, store):
    # The first call overwrites the merge decisions; the second overwrites the sales.
    with stop_at_call(partitioned, "replace_parquet_partitions", call=2):
        store.merge(make_changes_df(spark, *CHANGES))
    simulate_partition_loss(f"{store.dataset.path}/sale_month=2020-02")
    store.merge(make_changes_df(spark, *CHANGES))
    assert_same_rows(store.read(), make_sales_df(spark, *MERGED))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create a skewed dataset with one large, one small and one null partition, each split across four files."""
    partition_col = when(col("id") >= 40, "007").when(col("id") >= 20, "a/b")
    df = spark.range(4000).select(
        "id",
        sha2(col("id").cast("string"), 256).alias("text"),
        partition_col.alias("part"),
    )
    dataset = PartitionedDataset(spark, str(tmp_path / "dataset"), df.schema, ["part"])
    for remainder in range(4):
        dataset.append(df.where(col("id") % 4 == remainder))
    return PartitionedDataset.discover(spark, dataset.path)


def count_files_per_partition(dataset):
    return dict(collect_rows(file_inventory(dataset).select("part", "n_files")))


def test_compaction_merges_small_files_and_splits_large_files(fragmented):
    rows = collect_rows(fragmented.read())
    assert compact(fragmented, target_bytes=2**20) == 3
    assert count_files_per_partition(fragmented) == {"007": 1, "a/b": 1, None: 1}
    assert compact(fragmented, target_bytes=2**20) == 0

    assert compact(fragmented, target_bytes=50_000) == 1
    assert count_files_per_partition(fragmented)["007"] >= 5
    assert_same_rows(fragmented.read(), rows)


def test_interrupted_compaction_can_be_retried(fragmented):
    rows = collect_rows(fragmented.read())
    with stop_at_call(partitioned, "replace_parquet_partitions"):
        compact(fragmented)
    simulate_partition_loss(f"{fragmented.path}/part=007")
    compact(fragmented)
    assert_same_rows(fragmented.read(), rows)
    assert set(count_files_per_partition(fragmented).values()) == {1}


def test_compaction_retry_preserves_rows_appended_after_interruption(spark, fragmented):
    rows = collect_rows(fragmented.read())
    late_row = (-1, "late", "007")
    with stop_at_call(partitioned, "replace_parquet_partitions"):
        compact(fragmented)
    fragmented.append(
        create_local_dataframe(spark, [late_row], fragmented.schema.toDDL())
    )
    compact(fragmented)
    assert_same_rows(fragmented.read(), [*rows, late_row])


def test_totals_handle_interrupted_late_and_duplicate_batches_without_rounding_drift(
    spark, tmp_path
):
    totals = MarketTotals(spark, str(tmp_path / "totals"))
    totals.seed(
        make_sales_df(
            spark,
            make_sale(id=1, price=0.1),
            make_sale(id=2, price=1e300),
            *[make_sale(id=3, price=5.0)] * 2,
        )
    )
    january_change = make_change(1, "2026-01-31T23:59:59", "delete", id=2)
    february_change = make_change(2, "2026-02-01", id=3, price=7.0, zipcode="moved")
    april_change = make_change(3, "2026-04-01", id=3, price=-1.0, zipcode="moved")
    with stop_at_call(MarketTotals, "_movements"):
        totals.apply(make_changes_df(spark, january_change))
    for change in (april_change, february_change, february_change):
        totals.apply(make_changes_df(spark, change))
    assert_same_rows(
        totals.read(),
        [
            (date(2026, 1, 1), "00123", 3, 10.1),
            (date(2026, 2, 1), "00123", 1, 0.1),
            (date(2026, 2, 1), "moved", 1, 7.0),
            (date(2026, 4, 1), "00123", 1, 0.1),
        ],
    )


def test_totals_handle_out_of_order_batches_within_month(spark, tmp_path):
    totals = MarketTotals(spark, str(tmp_path / "totals"))
    totals.seed(
        make_sales_df(spark, make_sale(id=1, price=100.0), make_sale(id=2, price=10.0))
    )
    totals.apply(make_changes_df(spark, make_change(1, "2026-01-20", "delete", id=1)))
    late_changes = [
        make_change(2, "2026-01-05", id=2, price=20.0),
        make_change(3, "2026-01-10", id=1, price=7.0),
    ]
    with stop_at_call(MarketTotals, "_movements"):
        totals.apply(make_changes_df(spark, *late_changes))
    totals.apply(make_changes_df(spark))
    assert_same_rows(totals.read(), [(date(2026, 1, 1), "00123", 1, 20.0)])

    totals.apply(
        make_changes_df(
            spark, make_change(4, "2026-01-06", "delete", id=2), *late_changes
        )
    )
    assert totals.read().isEmpty()
