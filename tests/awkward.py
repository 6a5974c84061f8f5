"""Small input tables made up largely of edge cases. All values, including the corrupted text, are synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedlake.sales.schema import CHANGE_SCHEMA, RAW_SCHEMA, SALE_COLUMNS, TYPED_SCHEMA
from tests.builders import make_arrow_table, to_csv_lines, make_raw_sale, make_sale, utc

EDGE_CASE_STRINGS = [
    *(None, "", " ", "\t", "NA", "null", "-", ".", ",", '"', 'a "b", c', "\\"),
    *(
        "0",
        "-0",
        "+1",
        "-1",
        "007",
        "2.",
        ".5",
        "1.5",
        "1.5.",
        "0.75",
        "1,5",
        "-1,5",
        "1,234,5",
        "2 fl.",
    ),
    *("1e3", "1.1e+006", "NaN", "Infinity", "-Infinity", "nan", "12d", "0x10", "1_000"),
    *(
        " 1 2 ",
        "3\x0b",
        "\x0c4",
        "5\n",
        "6\r\n",
        "7\u00a0",
        "8\u2028",
        "9\u0085",
        "１２",
        "1\x01",
    ),
    *(
        "2147483647",
        "2147483648",
        "2147483647.5",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *("0" * 30 + "1", "1" * 21, "\U0001f3e0", "\uffee"),
]
EDGE_CASE_DATES = [
    *(
        "20200229T235959",
        "20210229T000000",
        "20201301T000000",
        "20200101T240000",
        "20200101T000060",
    ),
    *(
        "2020-01-01",
        "20200101t000000",
        "20200101 T 000000",
        "20200308T023000",
        "20210101T000000",
    ),
    *("19900101T000000", "19891231T235959", "99991231T235959"),
]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    -1.5,
    0.5,
    5000.0,
    10000.0,
    1e12,
]
EDGE_CASE_INTS = [None, 0, -1, 1, 1989, 2030, 2**31 - 1, -(2**31)]
EDGE_CASE_ZIPCODES = [None, "", " ", "0123", "abc", "ABC", 'a,"b"', "a\nb", "não"]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (90.0, 0.0),
    (90.0, 77.0),
    (-90.0, 0.0),
    (10.0, 180.0),
    (10.0, -179.9999),
    (91.0, 0.0),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    *map(
        utc,
        [
            "1969-12-31T23:59:59.999999",
            "1970-01-01",
            "2020-12-31T23:59:59.999999",
            "2021-01-01",
        ],
    ),
    *map(utc, ["2020-11-01T08:30", "2020-11-01T09:30", "2020-02-29"]),
]


def generate_edge_case_raw_sales(rng: random.Random) -> list[dict]:
    """Generate raw sales with each edge-case string in each column, plus rows combining several.

    Duplicates of a single row make up a third of the table.
    """
    rows = [
        make_raw_sale(**{column: text})
        for column in SALE_COLUMNS
        for text in EDGE_CASE_STRINGS
    ]
    rows += [make_raw_sale(date=text) for text in EDGE_CASE_DATES]
    for i in range(300):
        base_row = make_raw_sale(
            id=f"{rng.randrange(60):010d}",
            date=f"{rng.randint(2019, 2021)}0{rng.randint(1, 9)}01T000000",
            price=str(rng.randint(1, 40) * 25_000),
            sqft_lot=rng.choice(["5000", "5000.5", "10000", "10001"]),
            sqft_basement=rng.choice(["0", "1", "300"]),
            yr_built=rng.choice(["1950", "1990", "2020"]),
            yr_renovated=rng.choice(["0", "0", "1989", "1990", "2030"]),
            waterfront=rng.choice("001"),
            zipcode=rng.choice(["00123", "123", "99999"]),
        )
        rows.append(
            base_row
            | {
                column: rng.choice(EDGE_CASE_STRINGS)
                for column in rng.sample(SALE_COLUMNS, i % 3)
            }
        )
    rows += (
        [dict.fromkeys(SALE_COLUMNS)] * 2
        + rng.sample(rows, 40)
        + [make_raw_sale()] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def generate_edge_case_sale(rng: random.Random) -> dict:
    """Generate a typed sale from low-cardinality values so that ties are common, often injecting edge cases."""
    nearby_coords = (36.5 + rng.randrange(12) / 256, -120.25 + rng.randrange(12) / 256)
    lat, long = rng.choices(
        [nearby_coords, (36.5, -120.25), rng.choice(EDGE_CASE_COORDINATES)], [6, 3, 1]
    )[0]
    row = make_sale(
        id=rng.choices(
            [7, rng.randrange(400), rng.choice([None, -5, 2**63 - 1, 2**63 - 2])],
            [3, 6, 0.5],
        )[0],
        date=utc("2019-01-07")
        + timedelta(days=rng.choice([1, 89, 90, 180, 365]) * rng.randrange(8)),
        price=rng.randint(8, 24)
        * 25_000.0
        * rng.choices([1, 10, 0.1, 300], [40, 1, 1, 0.3])[0],
        bedrooms=rng.choice([2, 3]),
        sqft_living=rng.choice([1000.0, 1600.0, 2000.0]),
        sqft_lot=rng.choice([4000.0, 6000.0]) + rng.randrange(4),
        floors=rng.choice([1.0, 1.5, 2.0]),
        sqft_basement=rng.choice([0.0, 400.0]),
        grade=rng.choice([6.0, 7.0, 8.0]),
        yr_renovated=rng.choice([0, 0, 2005]),
        zipcode=rng.choices(
            ["00123", "98000", "98001", rng.choice(EDGE_CASE_ZIPCODES)], [4, 2, 2, 1]
        )[0],
        lat=lat,
        long=long,
    )
    edge_cases_by_type = {
        float: EDGE_CASE_DOUBLES,
        int: EDGE_CASE_INTS,
        bool: [None, True],
        str: EDGE_CASE_ZIPCODES,
    }
    for column in rng.sample(SALE_COLUMNS, rng.choice([0, 0, 1, 3])):
        row[column] = rng.choice(
            edge_cases_by_type.get(type(make_sale()[column]), EDGE_CASE_TIMESTAMPS)
        )
    return row


def generate_edge_case_changes(rng: random.Random, sales: list[dict]) -> list[dict]:
    """Generate change events with tied timestamps, unknown types and duplicates. A third target one hot key."""
    hot_key_sale = make_sale(id=7, date=utc("2019-01-07"))
    changes = []
    for change_id in rng.sample(range(-10, 1000), 300):
        target = rng.choice(
            [hot_key_sale, rng.choice(sales), generate_edge_case_sale(rng)]
        )
        values = rng.choice(
            [target, target | {"price": 123_456.5}, generate_edge_case_sale(rng)]
        )
        changes.append(
            values
            | {"id": target["id"], "date": target["date"], "change_id": change_id}
            | {
                "change_type": rng.choice(
                    ["insert", "insert", "update", "update", "delete", "DELETE"]
                )
            }
            | {
                "recorded_at": utc("2025-12-31T23:00")
                + timedelta(hours=rng.choice([0, 1, 2, 744, 745, 2900]))
            }
        )
    # Delete every sale in one month to force removal of its partition.
    sales_to_delete = [row for row in sales if row["date"] == utc("2010-05-05")]
    delete_fields = {"recorded_at": utc("2026-05-02"), "change_type": "delete"}
    changes += [
        row | delete_fields | {"change_id": 2000 + i}
        for i, row in enumerate(sales_to_delete)
    ]
    return changes + rng.choices(changes, k=40)


def generate_edge_case_deliveries(
    rng: random.Random, raw_sales: list[dict]
) -> dict[int, list[str]]:
    """Generate CSV deliveries with header variants, malformed and blank lines, and exact and near-duplicate files."""
    single_line_rows = [
        row
        for row in raw_sales
        if not any("\n" in (value or "") for value in row.values())
    ]

    def sample_csv_lines(count: int, **options: object) -> list[str]:
        return to_csv_lines(rng.sample(single_line_rows, count), **options)

    lines = sample_csv_lines(40)
    return {
        -3: [
            "",
            "   ",
            *lines[:20],
            "",
            lines[0],
            "1,2",
            lines[1] + ",",
            "\t",
            "\t",
            ",,,",
            *lines[20:],
        ],
        1: sample_csv_lines(60, header=SALE_COLUMNS[::-1], quote_all=True),
        2: sample_csv_lines(5, header=["remarks", *SALE_COLUMNS, "price", "", "Price"]),
        3: sample_csv_lines(
            5, header=[column.replace("zipcode", " zipcode") for column in SALE_COLUMNS]
        ),
        4: lines[:1],
        5: ["", " "],
        6: ["\t", *lines[:3]],
        7: ["no,known,column", "1,2,3", "no,known,column"],
        8: to_csv_lines(
            [
                make_raw_sale(),
                make_raw_sale(),
                make_raw_sale(),
                make_raw_sale(price="0"),
            ]
        ),
        9: lines[:1],
        10: lines,
        11: [lines[0], *reversed(lines[1:])],
        12: [*lines, ""],
        5_000_000_000: lines,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all edge-case input tables as Parquet files."""
    rng = random.Random(seed)
    raw_sales = generate_edge_case_raw_sales(rng)
    sales = [generate_edge_case_sale(rng) for _ in range(900)] + [
        make_sale(id=900, date=utc("2010-05-05"))
    ]
    sales += [*rng.choices(sales, k=60), dict.fromkeys(SALE_COLUMNS)]
    lines = [
        {"file_id": file_id, "line_no": position * (1 + file_id % 3), "line": line}
        for file_id, content in generate_edge_case_deliveries(rng, raw_sales).items()
        for position, line in enumerate(content, start=1)
    ]
    rng.shuffle(lines)
    long_text = "word " * 40
    texts = [
        None,
        "",
        " \n",
        "a b",
        "ab",
        "Ab",
        long_text,
        long_text + " ",
        long_text + ".",
    ]
    tables = {
        "raw_sales": make_arrow_table(raw_sales, RAW_SCHEMA),
        "typed_sales": make_arrow_table(sales, TYPED_SCHEMA),
        "sale_changes": make_arrow_table(
            generate_edge_case_changes(rng, sales), CHANGE_SCHEMA
        ),
        "source_lines": pa.Table.from_pylist(lines),
        "documents": pa.table({"text": texts}),
        "customer": pa.table({"c_acctbal": [0.0, -0.0, math.nan, math.nan, None, 1.5]}),
        "events": pa.table(
            {"ts": EDGE_CASE_TIMESTAMPS, "value": [1.0] * len(EDGE_CASE_TIMESTAMPS)}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
