"""Tests for incrementally loading deliveries into the silver layer."""

from deedlake.jobs.intake import IncrementalSilver, gate_deliveries
from deedlake.jobs.rule_set import RuleSet
from deedlake.jobs.silver import read_silver
from deedlake.sources.deliveries import Deliveries
from tests.builders import (
    to_csv_lines,
    list_data_files,
    make_raw_sales_df,
    make_raw_sale,
    write_lines,
)
from tests.comparing import assert_same_rows
from tests.stopping import stop_at_call

WELL_FORMED_CSV_LINES = to_csv_lines(
    [
        make_raw_sale(id="1"),
        make_raw_sale(id="1"),
        make_raw_sale(id="2"),
        make_raw_sale(price="0"),
    ]
)
MALFORMED_CSV_LINES = [
    *to_csv_lines([make_raw_sale(id="3"), make_raw_sale(price="0")]),
    "",
    "cut,short",
]


def test_quality_gate_holds_failed_deliveries_in_full(spark, lake, tmp_path):
    for name, lines in {
        "sales_1.csv": WELL_FORMED_CSV_LINES,
        "sales_2.csv": MALFORMED_CSV_LINES,
        "sales_3.csv": [],
    }.items():
        write_lines(tmp_path / "landing" / name, lines)
    gate_results_df = gate_deliveries(
        Deliveries.find(spark, str(tmp_path / "landing")), lake
    )

    assert_same_rows(
        gate_results_df,
        [
            (1, 4, 1, 0.25, True, 3),
            (2, 3, 2, 2 / 3, False, 0),
            (3, 0, 0, None, False, 0),
        ],
    )
    assert_same_rows(read_silver(spark, lake).select("id"), [(1,), (1,), (2,)])
    held_df = spark.read.parquet(lake.held_deliveries)
    assert_same_rows(
        held_df,
        [
            (2, line_no, line)
            for line_no, line in enumerate(MALFORMED_CSV_LINES, start=1)
        ],
    )


def test_quality_gate_passes_delivery_with_higher_max_reject_rate(
    spark, lake, tmp_path
):
    write_lines(tmp_path / "landing/2.csv", MALFORMED_CSV_LINES)
    gate_results_df = gate_deliveries(
        Deliveries.find(spark, str(tmp_path / "landing")), lake, max_reject_rate=0.7
    )
    assert_same_rows(gate_results_df.select("passed", "n_published"), [(True, 1)])
    assert spark.read.parquet(lake.held_deliveries).isEmpty()


def test_incremental_load_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = IncrementalSilver(spark, str(tmp_path / "silver"))
    write_lines(landing_dir / "sales_1.csv", WELL_FORMED_CSV_LINES)
    with stop_at_call(IncrementalSilver, "_record"):
        target.load_new(str(landing_dir))
    assert target.load_new(str(landing_dir)) == 1
    initial_files = list_data_files(target.path)

    write_lines(landing_dir / "sales_2.csv", WELL_FORMED_CSV_LINES, line_end="\r\n")
    assert target.load_new(str(landing_dir)) == 1
    write_lines(landing_dir / "sales_3.csv", MALFORMED_CSV_LINES)
    assert target.load_new(str(landing_dir)) == 1
    assert target.load_new(str(landing_dir)) == 0

    assert_same_rows(
        target.report(),
        [(1, "loaded", None, 3), (2, "resend", 1, 0), (3, "loaded", None, 1)],
    )
    assert initial_files < list_data_files(target.path)


def test_each_delivery_is_validated_against_stored_rules(spark, tmp_path):
    history_df = make_raw_sales_df(
        spark, *[make_raw_sale(), make_raw_sale(waterfront="1")] * 9
    )
    rules_df = RuleSet(spark, str(tmp_path / "rules")).learn(history_df)
    rows = [make_raw_sale(waterfront=" 1")] * 19 + [
        make_raw_sale(waterfront="yes"),
        make_raw_sale(waterfront=""),
    ]
    files = [
        to_csv_lines(rows),
        to_csv_lines(rows[1:], header=["waterfront", "id"]),
        to_csv_lines(rows, header=["id"]),
        [],
    ]
    for file_id, lines in enumerate(files):
        write_lines(tmp_path / f"landing/{file_id}.csv", lines)

    report = (
        RuleSet(spark, str(tmp_path / "rules"))
        .check(Deliveries.find(spark, str(tmp_path / "landing")))
        .collect()
    )
    assert len(report) == len(files) * rules_df.count()
    assert_same_rows(
        [
            (row[0], *row[4:])
            for row in report
            if row[1:3] == ("allowed_values", "waterfront")
        ],
        [
            (0, 21, 20, 1, "held"),
            (1, 20, 19, 1, "broken"),
            (2, 21, 0, 0, "unchecked"),
            (3, 0, 0, 0, "unchecked"),
        ],
    )
