"""Tests for reading and writing CSV files and deliveries."""

import gzip
import math
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from deedlake.jobs import bronze
from deedlake.sales.schema import SALE_COLUMNS, TYPED_SCHEMA
from deedlake.session import default_settings
from deedlake.sources.csv_files import (
    UnreadableSourceError,
    read_as_text,
    read_with_per_file_headers,
    read_export,
    read_inferred,
    overwrite_csv,
)
from deedlake.sources.deliveries import Deliveries, parse_records, restore_deliveries
from deedlake.sources.tables import create_local_dataframe, read_table
from tests.builders import (
    to_csv_lines,
    make_raw_sale,
    make_sale,
    make_sales_df,
    write_lines,
)
from tests.comparing import assert_same_rows

SPECIAL_CHARS = '", \t\r\\#\x00é'
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "700"}


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "one.csv",
        ["\N{BYTE ORDER MARK}a,b", '1," x,""y"" "', "a,b", "2", "3,4,5"],
        "\r\n",
    )
    write_lines(tmp_path / "deeper folder/two.csv", ["", "  ", '"c",b,a,b', '6,"",7,8'])
    (tmp_path / "three.csv.gz").write_bytes(gzip.compress(b"A,b\n9,10"))
    assert_same_rows(
        read_with_per_file_headers(spark, str(tmp_path), ["a", "b"]),
        [
            ("1", ' x,"y" '),
            ("a", "b"),
            ("2", None),
            ("3", "4"),
            ("7", None),
            (None, "10"),
        ],
    )


def test_only_line_feed_terminates_a_record(spark, tmp_path):
    write_lines(tmp_path / "1.csv", ["a,b", "x\ry,z\r", *["\t"] * 5, "\r"])
    write_lines(tmp_path / "2.csv", ["", "a,b", " ", "p\rq,r\r", "\t"], "\r\n")
    deliveries = Deliveries.find(spark, str(tmp_path))
    expected = [
        ("x\ry", "z\r", 1),
        *[("\t", None, 1)] * 5,
        ("\r", None, 1),
        ("p\rq", "r\r", 2),
        ("\t", None, 2),
    ]
    assert_same_rows(deliveries.records(["a", "b"]), expected)
    assert_same_rows(parse_records(deliveries.lines(), ["a", "b"]), expected)


def generate_short_strings(alphabet):
    """Return all strings of one to four characters from `alphabet`."""
    return [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize(
    ("quote_all", "line_end"), [(False, "\n"), (True, "\n"), (False, "\r\n")]
)
def test_bronze_ingestion_preserves_special_characters(
    spark, lake, tmp_path, quote_all, line_end
):
    rows = [
        make_raw_sale(id=text, zipcode=text, sqft_lot15=text)
        for text in generate_short_strings(SPECIAL_CHARS)
    ]
    bronze.ingest_csv(
        spark,
        write_lines(
            tmp_path / "sales.csv", to_csv_lines(rows, quote_all=quote_all), line_end
        ),
        lake,
    )
    assert_same_rows(bronze.read_bronze(spark, lake), [row.values() for row in rows])


def test_export_preserves_special_characters(spark, tmp_path):
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(zipcode=text)
            for text in generate_short_strings(SPECIAL_CHARS + "\n")
        ]
    )
    overwrite_csv(sales_df, str(tmp_path / "export"), header=False)
    assert_same_rows(
        read_export(spark, str(tmp_path / "export"), TYPED_SCHEMA), sales_df
    )


def test_large_file_is_read_in_splits(spark, tmp_path):
    rows = [make_raw_sale(id=str(i)) for i in range(60)]
    lines = to_csv_lines(rows, header=SALE_COLUMNS[::-1])
    write_lines(tmp_path / "2024 [final]/sales_7.csv", lines)
    with default_settings(spark, SMALL_SPLIT_CONF):
        deliveries = Deliveries.find(spark, str(tmp_path / "2024 [final]"))
        records_df = deliveries.records(SALE_COLUMNS)
        assert records_df.select(spark_partition_id()).distinct().count() > 5
        assert_same_rows(records_df, [(*row.values(), 7) for row in rows])
        assert_same_rows(
            deliveries.lines(),
            [(7, line_no, line) for line_no, line in enumerate(lines, start=1)],
        )


@pytest.mark.parametrize("name", ["missing", "empty", "empty/*.csv"])
def test_unreadable_source_raises_error_with_path(spark, tmp_path, name):
    (tmp_path / "empty").mkdir()
    with pytest.raises(UnreadableSourceError, match=tmp_path.name):
        read_with_per_file_headers(spark, str(tmp_path / name), ["a"])


@pytest.mark.parametrize("names", [["sales.csv"], ["a_1.csv", "b_01.csv"]])
def test_deliveries_require_unique_file_ids(spark, tmp_path, names):
    for name in names:
        write_lines(tmp_path / name, ["a"])
    with pytest.raises(ValueError, match="number of its own"):
        Deliveries.find(spark, str(tmp_path))


@pytest.mark.usefixtures("low_limits")
def test_large_archived_delivery_is_restored_as_part_files(spark, tmp_path):
    lines = [(1, 1, ""), (1, 2, "a"), *[(1, 10 * i, str(i)) for i in range(1, 21)]]
    restore_deliveries(
        create_local_dataframe(
            spark, lines, "file_id bigint, line_no bigint, line string"
        ),
        str(tmp_path / "landing"),
    )
    assert len(list(Path(tmp_path).rglob("*.txt"))) == 3
    records_df = Deliveries.find(spark, str(tmp_path / "landing")).records(["a"])
    assert_same_rows(records_df, [(str(i), 1) for i in range(1, 21)])
    restored_df = Deliveries.find(spark, str(tmp_path / "landing")).lines()
    assert_same_rows(
        restored_df,
        [(1, line_no, line) for line_no, (_, _, line) in enumerate(lines, start=1)],
    )


def test_schema_inference_is_lossy_but_text_read_preserves_values(spark, tmp_path):
    path = write_lines(
        tmp_path / "one.csv",
        ["zipcode,grade,price,note", '"01234",8,1.2e+006,', "98001, 7,5,  "],
    )
    inferred_df = read_inferred(spark, path)
    assert inferred_df.dtypes == [
        ("zipcode", "int"),
        ("grade", "double"),
        ("price", "double"),
        ("note", "string"),
    ]
    assert_same_rows(inferred_df, [(1234, 8.0, 1.2e6, None), (98001, 7.0, 5.0, "  ")])
    assert_same_rows(
        read_as_text(spark, path),
        [("01234", "8", "1.2e+006", None), ("98001", " 7", "5", "  ")],
    )


def test_export_round_trips_values_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    edge_case = make_sale(
        id=-(2**63),
        price=0.1 + 0.2,
        lat=5e-324,
        long=math.nextafter(math.inf, 0),
        zipcode='\r "é", \r\n',
    )
    sales_df = read_table(spark, awkward_dir, "typed_sales").unionByName(
        make_sales_df(spark, edge_case)
    )
    path = str(tmp_path / "export")
    overwrite_csv(sales_df.repartition(5), path, header=False)
    overwrite_csv(sales_df, path, header=False)

    expected_df = sales_df.withColumn("zipcode", nullif("zipcode", lit("")))
    actual_df = read_export(spark, path, TYPED_SCHEMA)
    assert actual_df.exceptAll(expected_df).isEmpty()
    assert expected_df.exceptAll(actual_df).isEmpty()
