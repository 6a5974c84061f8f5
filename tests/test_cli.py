"""Tests for the CLI commands, run sequentially as a scheduler would run them."""

import uuid

import pytest

from deedlake import cli
from deedlake.plans.catalog import all_queries
from deedlake.sales.schema import SILVER_SCHEMA
from tests.builders import (
    make_change,
    make_changes_df,
    to_csv_lines,
    make_raw_sale,
    make_sale,
    make_sales_df,
    write_lines,
)
from tests.comparing import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that expands `@` to `tmp_path` and returns the report rows, if any."""

    def run_command(command_line):
        options = cli.build_parser().parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
        )
        output_path = tmp_path / f"report-{uuid.uuid4().hex}"
        options.output = str(output_path)
        cli.run(spark, options)
        return (
            collect_rows(spark.read.parquet(options.output))
            if output_path.exists()
            else None
        )

    return run_command


@pytest.fixture(autouse=True)
def delivery(tmp_path):
    rows = [make_raw_sale(id=str(sale_id)) for sale_id in range(3)] + [
        make_raw_sale(id="9", bathrooms="1,5")
    ]
    write_lines(tmp_path / "landing/sales_1.csv", to_csv_lines(rows))


def test_medallion_layers_run_as_separate_commands(run, caplog):
    gold_args = f"--sql-schema gold_{uuid.uuid4().hex} --gold-root @/elsewhere"
    run("bronze --source @/landing/*.csv --lake @/lake")
    assert ("duplicate_groups", "*", "*", 0) in run("profile --lake @/lake")
    run("silver --lake @/lake --as-of-year 2030")
    assert run("quarantine --lake @/lake") == [("numeric_text", 1)]
    assert run("recover --lake @/lake --as-of-year 2030") == [("numeric_text", 1)]
    run(f"gold --lake @/lake {gold_args}")
    assert "will not outlive this command" in caplog.text
    assert {row[1:] for row in run(f"reconcile --lake @/lake {gold_args}")} == {
        (4, 4, 0),
        (4, 4, 1),
    }


def test_review_command_writes_bronze_data_quality_reports(spark, run, tmp_path):
    rows = [
        make_raw_sale(price="-1", floors="1.5"),
        make_raw_sale(id="x2", price=" 3,5", yr_built="2021", grade="high"),
    ]
    write_lines(tmp_path / "dirty.csv", to_csv_lines(rows))
    run("bronze --source @/dirty.csv --lake @/lake")
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["review", f"--lake={tmp_path}/lake", f"--output={tmp_path}/out"]
        ),
    )
    reports = {
        report_dir.name: spark.read.parquet(str(report_dir))
        for report_dir in (tmp_path / "out").iterdir()
    }

    assert (reports["schema"].count(), reports["preview"].count()) == (21, 2)
    assert set(collect_rows(reports["report"])) >= {
        ("value", "floors", "1.5", 1, None),
        ("summary", "price", "mean", 1, -1.0),
        ("invalid_text", "id", "x2", 1, None),
        ("numeric_text", "grade", "*", 1, None),
        ("cast_failure", "price", "*", 1, None),
        ("audit", "*", "no_basement", 1, None),
        ("audit", "*", "nonpositive_price", 1, None),
        ("audit", "*", "built_after_sale", 0, None),
        ("audit", "*", "kept", 0, None),
    }
    assert collect_rows(reports["numeric_text"].select("id", "grade")) == [
        ("x2", False)
    ]
    assert collect_rows(reports["cast_failures"].select("failed_columns")) == [
        ("id,price,grade",)
    ]
    assert collect_rows(reports["fractional_floors"]) == [(1, 1.5, 0.0, True)]
    assert sorted(collect_rows(reports["rule_violations"].select("rule"))) == [
        ("built_after_sale",),
        ("nonpositive_price",),
    ]


def test_sql_command_queries_published_table_without_existing_catalog_entry(spark, run):
    run(
        f"refresh --source @/landing --lake @/lake --sql-schema gold_{uuid.uuid4().hex}"
    )
    new_schema = f"gold_{uuid.uuid4().hex}"
    assert ("zipcode", 17, "varchar(20)", 3, 1) in run(
        f"sql --lake @/lake --sql-schema {new_schema}"
    )
    assert collect_rows(
        spark.sql(f"SELECT sum(id) FROM {new_schema}.property_sales")
    ) == [(3,)]


def test_inspect_gate_and_load_commands_process_landing_files(run):
    assert run("inspect --source @/landing --lake @/lake") == [(1, "", "", False, 4)]
    assert run("gate --source @/landing --lake @/lake --max-reject-rate 0.1") == [
        (1, 4, 1, 0.25, False, 0)
    ]
    assert run("load --source @/landing --path @/loaded") == [(1, "loaded", None, 3)]


def test_changes_are_merged_aggregated_and_streamed(spark, run, tmp_path, lake):
    make_sales_df(spark, make_sale(id=1), make_sale(id=2)).write.parquet(
        str(tmp_path / "sales")
    )
    make_changes_df(spark, make_change(1, "2026-01-01", price=1.0)).write.parquet(
        str(tmp_path / "changes")
    )
    assert run("merge --path @/store --start-from @/sales --changes @/changes") == [
        ("2020-06",)
    ]
    assert run("compact --path @/store/sales")[0][:2] == ("2020-06", 1)
    assert run("totals --path @/totals --start-from @/sales --changes @/changes")[0][
        1:
    ] == ("00123", 2, 400_001.0)
    run("history --lake @/lake --changes @/changes")
    assert collect_rows(
        spark.read.parquet(lake.history).select("change_id", "version", "valid_to")
    ) == [(1, 1, None)]
    assert (
        run(
            "stream price-alerts --source @/changes --path @/alerts --start-from @/sales"
        )[0][-1]
        == "low"
    )


def test_query_command_runs_query_by_name(run, small_dir):
    report = sorted(run(f"query schema_report --data-dir {small_dir}"))
    assert {row[3] for row in report[:21]} == {"string"}
    assert [row[2:4] for row in report[21:]] == [
        (f.name, f.dataType.simpleString()) for f in SILVER_SCHEMA
    ]


def test_query_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in help_text for name, query in all_queries().items()
    )
