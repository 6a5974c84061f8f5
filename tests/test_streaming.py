"""Tests for streaming jobs with late-arriving data and mid-batch failures."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from deedlake.jobs.sales_store import SalesStore
from deedlake.sales.cleaning import validate_raw_sales, select_rejected
from deedlake.session import default_settings
from deedlake.sources.storage import Storage
from deedlake.sources.tables import read_table
from deedlake.streaming.batch_log import SNAPSHOT_INTERVAL, BatchLog
from deedlake.streaming.changes import ChangeLog, ServingSalesStream
from deedlake.streaming.cleaning import RuleMonitor, SilverStream
from deedlake.streaming.market import (
    PriceAlerts,
    QuickResales,
    SlidingWindowMarketStats,
)
from deedlake.streaming.replay import replay
from deedlake.workspace import new_scratch_path
from tests.builders import (
    make_change,
    make_changes_df,
    to_csv_lines,
    make_raw_sales_df,
    make_raw_sale,
    make_sale,
    make_sales_df,
    utc,
    write_lines,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stop_at_call


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


def write_to_landing(job, df):
    df.coalesce(1).write.mode("append").parquet(job.landing)


def test_silver_stream_quarantine_matches_batch_rejections(spark, awkward_dir, folders):
    raw_df = read_table(spark, awkward_dir, "raw_sales")
    job = SilverStream(spark, *folders)
    accepted_df = replay(raw_df, job, instalments=2)
    assert_same_rows(job.quarantined(), select_rejected(validate_raw_sales(raw_df)))
    assert accepted_df.count() + job.quarantined().count() == raw_df.count()


def test_running_stream_ingests_new_files(spark, folders):
    job = ChangeLog(spark, *folders)
    first_change = make_change(1, "2026-03-01")
    second_change = make_change(2, "2026-01-01")
    write_to_landing(job, make_changes_df(spark, first_change))
    [query] = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        write_to_landing(job, make_changes_df(spark, first_change, second_change))
        query.processAllAvailable()
        assert any(
            name.startswith("rocksdb")
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(job.result(), make_changes_df(spark, first_change, second_change))


def test_stale_change_does_not_overwrite_or_restore_sale(spark, folders):
    job = ServingSalesStream(spark, *folders)
    job.seed(
        make_sales_df(
            spark,
            make_sale(id=1),
            make_sale(id=2),
            make_sale(id=3),
            make_sale(id=4, price=0.0),
        )
    )
    newer_changes = [
        make_change(1, "2026-02-01", id=1, price=111.0),
        make_change(2, "2026-02-01", "delete", id=2),
        make_change(3, "2026-02-01", id=3, yr_built=0),
    ]
    write_to_landing(job, make_changes_df(spark, *newer_changes))
    with stop_at_call(SalesStore, "replace_sales"):
        job.catch_up()

    older_changes = [
        make_change(10 + number, "2026-01-01", id=number, price=999.0)
        for number in (1, 2, 3, 4)
    ]
    write_to_landing(
        job,
        make_changes_df(
            spark,
            *older_changes,
            newer_changes[0],
            make_change(20, "2026-01-01", date=None),
        ),
    )
    job.catch_up()
    assert_same_rows(job.result().select("id", "price"), [(1, 111.0), (4, 999.0)])
    assert_same_rows(job.store.read_set_aside().select("change_id"), [(20,)])


def test_retried_file_batch_is_counted_once(spark, tmp_path, folders):
    job = RuleMonitor(spark, *folders)
    write_lines(
        tmp_path / "landing/first [1] 100%.csv",
        to_csv_lines([make_raw_sale(), make_raw_sale(date="soon")]),
    )
    job.catch_up()
    write_lines(tmp_path / "landing/second.csv", to_csv_lines([make_raw_sale()]))
    # A batch's second read loads its own counts, right after they are written.
    with stop_at_call(BatchLog, "_read", call=2):
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        job.result(), [("202006", "accepted", 2), ("unknown", "date_shape", 1)]
    )


def test_late_sale_is_counted_in_all_four_sliding_windows(spark, folders):
    job = SlidingWindowMarketStats(spark, *folders)
    monday = utc("2016-01-04")
    write_to_landing(
        job,
        make_sales_df(
            spark,
            make_sale(date=monday, price=1.0),
            make_sale(date=utc("2025-01-01"), zipcode="later"),
        ),
    )
    job.catch_up()
    write_to_landing(job, make_sales_df(spark, make_sale(date=monday, price=3.0)))
    with stop_at_call(BatchLog, "_read"):
        job.catch_up()
    job.catch_up()
    windows = sorted(collect_rows(job.result().where("zipcode = '00123'")))
    assert [str(row[1].date()) for row in windows] == [
        "2015-12-14",
        "2015-12-21",
        "2015-12-28",
        "2016-01-04",
    ]
    assert {row[2:] for row in windows} == {(2, 2.0, 3.0)}


def test_resales_are_matched_regardless_of_arrival_order(spark, folders):
    job = QuickResales(spark, *folders)
    write_to_landing(job, make_sales_df(spark, make_sale(date=utc("2020-07-01"))))
    job.catch_up()
    sale_dates = [
        "2020-01-02",
        "2020-01-03T23:00",
        "2020-07-01T12:00",
        "2020-12-28",
        "2020-12-29",
    ]
    write_to_landing(
        job,
        make_sales_df(
            spark, *[make_sale(date=utc(sale_date)) for sale_date in sale_dates]
        ),
    )
    with stop_at_call(BatchLog, "write"):
        job.catch_up()
    job.catch_up()
    assert sorted(
        (str(first_sale_date), days_apart)
        for _, first_sale_date, _, days_apart in collect_rows(job.result())
    ) == [
        ("2020-01-02", 1),
        ("2020-01-03", 180),
        ("2020-07-01", 180),
        ("2020-12-28", 1),
    ]


@pytest.mark.parametrize("kind", [ServingSalesStream, QuickResales])
def test_batch_prunes_unrelated_history_and_cleans_up_scratch_files(
    spark, folders, kind
):
    job = kind(spark, *folders)
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    write_to_landing(
        job,
        make_changes_df(spark, make_change(1, "2026-01-01", date=utc("2016-01-01"))),
    )
    job.catch_up()
    # Corrupt the existing files so the next batch fails if it reads any of them.
    original_contents = {
        path: path.read_bytes() for path in Path(job.path).rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"damaged")
    scratch_paths_before = set(scratch_dir.iterdir())
    write_to_landing(
        job,
        make_changes_df(
            spark,
            *[
                make_change(day, "2026-01-01", date=utc(f"2024-01-0{day}"))
                for day in (2, 3)
            ],
        ),
    )
    job.catch_up()

    for path, content in original_contents.items():
        path.write_bytes(content)
    assert job.result().count() == {ServingSalesStream: 3, QuickResales: 1}[kind]
    assert original_contents and set(scratch_dir.iterdir()) == scratch_paths_before


def test_batch_log_deletes_old_snapshots(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), "id bigint", condense=lambda df: df.where("id % 2 = 0")
    )
    with default_settings(spark, {SNAPSHOT_INTERVAL: "1"}):
        for batch_id in (0, 1, 2, 3, 3, 4, 5):
            log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(log.read().select("id"), [(0,), (2,), (4,), (5,)])
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


@pytest.mark.usefixtures("low_limits")
def test_baseline_join_distributes_skewed_zipcode_across_partitions(spark, folders):
    job = PriceAlerts(spark, *folders)
    job.seed(make_sales_df(spark, make_sale()))
    rates_df = spark.range(400).selectExpr(
        "id AS change_id", "id", "'00123' AS zipcode", "1e6 AS rate"
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row[1]
            for row in job.alerts_for(rates_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 150


def test_as_of_year_persists_across_failure_and_restart(spark, folders):
    initial_job = SilverStream(spark, *folders, as_of_year=2000)
    write_to_landing(
        initial_job, make_raw_sales_df(spark, make_raw_sale(), make_raw_sale(price="0"))
    )
    with stop_at_call(Storage, "move", call=2):
        initial_job.catch_up()
    restarted_job = SilverStream(spark, *folders)
    write_to_landing(restarted_job, make_raw_sales_df(spark, make_raw_sale()))
    restarted_job.catch_up()
    assert_same_rows(restarted_job.result().select("idade_imovel"), [(10,), (10,)])
    assert restarted_job.quarantined().count() == 1
    with pytest.raises(ValueError, match="count to 2000"):
        SilverStream(spark, *folders, as_of_year=2001).catch_up()
