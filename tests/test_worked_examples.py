"""Tests for reports on small inputs, checked against hand-calculated results rather than a reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from deedlake.plans.catalog import all_queries
from deedlake.sales.schema import CHANGE_SCHEMA, RAW_SCHEMA, TYPED_SCHEMA
from tests.builders import make_arrow_table, make_change, make_raw_sale, make_sale, utc
from tests.comparing import assert_same_rows, collect_rows

SCHEMAS = {
    "raw_sales": RAW_SCHEMA,
    "typed_sales": TYPED_SCHEMA,
    "sale_changes": CHANGE_SCHEMA,
}


def make_sales_with_prices(*prices, on="2020-06-15", **overrides):
    """Build one sale per price, with IDs starting at 1 and a living area of 1 sqft so price equals price per sqft."""
    return [
        make_sale(
            **{"id": number, "date": utc(on), "price": float(price), "sqft_living": 1.0}
            | overrides
        )
        for number, price in enumerate(prices, start=1)
    ]


def make_typed_input(*rows):
    return {"typed_sales": rows}


def make_raw_input(*rows):
    return {"raw_sales": rows}


HOMES_INPUT = make_raw_input(
    make_raw_sale(id="1", price="2000"),
    make_raw_sale(id="1", price="6000", yr_renovated="2021"),
    make_raw_sale(
        id="2", price="NaN", yr_renovated="2021", sqft_lot="100", date="20220101T000000"
    ),
    make_raw_sale(id="3", price="10000", yr_built="2000", sqft_lot="100"),
)
DIRTY_INPUT = make_raw_input(
    *[make_raw_sale()] * 2,
    make_raw_sale(id="A-1", price="1,5"),
    make_raw_sale(price="0"),
    make_raw_sale(lat=None, price="1,5"),
)

# Query name -> (input tables, selected columns with an optional `where` filter, expected rows).
EXAMPLES = {
    "zipcode_monthly_market": (
        make_typed_input(
            *make_sales_with_prices(1, 2, 4, 9),
            *make_sales_with_prices(6, on="2021-06-30"),
            *make_sales_with_prices(5, on="2021-07-01"),
        ),
        "n_sales, total_price, median_price, year_ago_ratio",
        [(4, 16.0, 3.0, None), (1, 6.0, 6.0, 2.0), (1, 5.0, 5.0, None)],
    ),
    "top_sales_per_zipcode": (
        make_typed_input(
            *make_sales_with_prices(5, 9, 9, 1, 7, 3), *make_sales_with_prices(5)
        ),
        "rank, id",
        [(1, 2), (2, 3), (3, 5), (4, 1), (5, 6)],
    ),
    "price_rank_in_zipcode": (
        make_typed_input(
            *make_sales_with_prices(1, 1, 3, 8),
            *make_sales_with_prices(2, zipcode="other"),
        ),
        "price, zipcode_position, market_position",
        [
            (1.0, 0.5, 0.4),
            (1.0, 0.5, 0.4),
            (2.0, 1.0, 0.6),
            (3.0, 0.75, 0.8),
            (8.0, 1.0, 1.0),
        ],
    ),
    "trailing_median_price": (
        make_typed_input(
            *make_sales_with_prices(1, 3, on="2021-01-01"),
            *make_sales_with_prices(10, on="2021-03-31"),
            *make_sales_with_prices(20, on="2021-04-01"),
        ),
        "sale_day, n_sales, median_price",
        [
            (date(2021, 1, 1), 2, 2.0),
            (date(2021, 3, 31), 3, 3.0),
            (date(2021, 4, 1), 2, 15.0),
        ],
    ),
    "renovation_premium": (
        make_typed_input(
            *make_sales_with_prices(2, 6),
            *make_sales_with_prices(6, 10, yr_renovated=2000),
            *make_sales_with_prices(99, yr_renovated=2000, grade=12.0),
        ),
        "sale_year, n_renovated, n_matched, median_ratio",
        [(2020, 3, 2, 2.0)],
    ),
    "attribute_correlations": (
        make_typed_input(
            *make_sales_with_prices(1, grade=1.0),
            *make_sales_with_prices(2, grade=2.0),
            *make_sales_with_prices(6, grade=3.0),
        ),
        "n, pearson, spearman where attribute IN ('grade', 'view')",
        [(3, 5 / 28**0.5, 1.0), (3, None, None)],
    ),
    "latest_property_state": (
        make_typed_input(
            *make_sales_with_prices(9, on="2018-01-01"),
            *make_sales_with_prices(2),
            *make_sales_with_prices(3),
            make_sale(id=2, date=None),
        ),
        "id, price, n_sales",
        [(1, 3.0, 2), (2, 400_000.0, 0)],
    ),
    "repeat_sale_pairs": (
        make_typed_input(
            *make_sales_with_prices(2, on="2020-06-05"),
            *make_sales_with_prices(4, on="2020-06-05T23:00"),
            *make_sales_with_prices(6, 1),
            *make_sales_with_prices(3, on="2020-06-16"),
        ),
        "id, days_held, price_ratio",
        [(1, 10, 1.5), (1, 1, 0.5)],
    ),
    "property_identity": (
        make_typed_input(
            make_sale(id=3),
            make_sale(id=2),
            make_sale(id=2, lat=1.0),
            make_sale(id=9, lat=1.0),
            *make_sales_with_prices(1, lat=0.0),
            make_sale(id=5, lat=0.0),
        ),
        "id, property_id, n_ids",
        [(1, 1, 1), (2, 2, 3), (3, 2, 3), (5, 5, 1), (9, 2, 3)],
    ),
    "price_map_grid": (
        make_typed_input(
            *make_sales_with_prices(1, 2, lat=0.1, long=-0.1),
            *make_sales_with_prices(9, lat=0.2, long=-0.2),
        ),
        "cell_y, cell_x, n_sales, median_price_per_sqft where cells_per_degree < 256",
        [(0, -1, 3, 2.0), (3, -4, 2, 1.5), (6, -7, 1, 9.0)],
    ),
    "dense_market_areas": (
        make_typed_input(
            *(
                row
                for cell in (0, 1, 3)
                for row in make_sales_with_prices(1, 1, lat=cell / 256, long=cell / 256)
            ),
            make_sale(),
        ),
        "cell_y, n_properties, area_y, area_cells",
        [(0, 2, 0, 2), (1, 2, 0, 2), (3, 2, 3, 1)],
    ),
    "nearest_15_areas": (
        make_typed_input(
            *(
                make_sale(id=number, lat=number / 10, sqft_living=float(number))
                for number in range(1, 21)
            )
        ),
        "id, n_neighbours, mean_living where id IN (1, 20)",
        [(1, 15, 9.0), (20, 15, 12.0)],
    ),
    "comparable_sales": (
        make_typed_input(
            *make_sales_with_prices(90, on="2019-06-15"),
            *make_sales_with_prices(2, 4, on="2019-06-16"),
            *make_sales_with_prices(7, id=9, sqft_living=10.0),
        ),
        "n_comparables, estimate where id = 9",
        [(2, 30.0)],
    ),
    "conflicting_sales": (
        make_typed_input(
            make_sale(),
            make_sale(),
            make_sale(price=1.0, grade=None),
            make_sale(id=2),
            make_sale(id=2),
        ),
        "id, n_rows, n_versions, differing_columns",
        [(1, 3, 2, "price,grade")],
    ),
    "price_outliers": (
        make_typed_input(*make_sales_with_prices(1, 10, 11, 12, 12, 14, 20, 21)),
        "price_per_sqft, q1, q3, side",
        [(1.0, 10.0, 14.0, "low"), (21.0, 10.0, 14.0, "high")],
    ),
    "clipped_price_bounds": (
        make_typed_input(*make_sales_with_prices(*[10, 11] * 10, 50, 1e9)),
        "n_rows, n_kept, rounds, low, high",
        [(22, 20, 2, 10.0, 11.0)],
    ),
    "yearly_distribution_drift": (
        make_typed_input(
            *make_sales_with_prices(1, 2, 3, 4),
            *make_sales_with_prices(3, 5, on="2021-01-01"),
        ),
        "sale_year, n, n_previous, max_gap where column_name IN ('price', 'grade')",
        [(2021, 2, 4, 0.5), (2021, 2, 4, 0.0)],
    ),
    "fill_missing_by_zipcode": (
        make_typed_input(
            *[make_sale(grade=grade) for grade in (5.0, 7.0, None)],
            *make_sales_with_prices(1, 1, 1, grade=9.0, zipcode="b"),
            make_sale(grade=None, zipcode="c"),
        ),
        "zipcode, grade where n_filled = 1",
        [("00123", 5.0), ("c", 9.0)],
    ),
    "plausibility_audit": (
        make_raw_input(
            make_raw_sale(sqft_above="1998"),
            make_raw_sale(id="2", price="NaN", yr_renovated="2021"),
            make_raw_sale(id="3", lat="38"),
        ),
        "id, finding",
        [
            (1, "area_sum"),
            (2, "price_not_finite"),
            (2, "renovated_after_sale"),
            (3, "far_from_zipcode"),
        ],
    ),
    "feature_cube": (
        HOMES_INPUT,
        "foi_renovado, n_sales, n_properties, mean_price, price_per_sqft"
        " where concat(classificacao_tamanho_imovel, tem_porao, waterfront) = 'allallall'",
        [
            ("all", 3, 2, 6000.0, 3.0),
            ("false", 2, 2, 6000.0, 3.0),
            ("true", 1, 1, 6000.0, 3.0),
        ],
    ),
    "age_copy_prices": (
        HOMES_INPUT,
        "*",
        [(36, 3, 2, 4000.0, 2.0), (26, 1, 0, 10000.0, 5.0)],
    ),
    "renovation_copy_prices": (HOMES_INPUT, "*", [(True, 2021, 2, 1, 31.0, 6000.0)]),
    "lot_class_copy_prices": (
        HOMES_INPUT,
        "*",
        [
            ("medio", 2020, 2, 2 / 3, 4000.0),
            ("pequeno", 2020, 1, 1 / 3, 10000.0),
            ("pequeno", 2022, 1, 1.0, None),
        ],
    ),
    "rejection_funnel": (
        DIRTY_INPUT,
        "* where rows_rejected > 0",
        [(1, "incomplete", 5, 1, 4), (3, "price", 4, 1, 3)],
    ),
    "repair_log": (
        DIRTY_INPUT,
        "*",
        [("id", "A-1", "1", 1, 1), ("price", "1,5", "1.5", 2, 1)],
    ),
    "id_repair_collisions": (DIRTY_INPUT, "*", [(1, 2, 5, "0000000001", "A-1")]),
    "zipcode_quality_scorecard": (
        DIRTY_INPUT,
        "*",
        [("00123", 5, 3, 1, 1, 0.4, "incomplete")],
    ),
    "sale_version_history": (
        {
            "sale_changes": [
                make_change(day, f"2026-01-0{day}", "delete" if day == 3 else "update")
                for day in (1, 2, 3, 4)
            ]
        },
        "change_id, version, datediff(valid_to,valid_from)",
        [(1, 1, 2), (4, 2, None)],
    ),
    "refresh_diff": (
        make_typed_input(make_sale(id=1), make_sale(id=2, price=1.0), make_sale(id=3))
        | {
            "sale_changes": [
                make_change(n, "2026-01-01", "delete" if n == 3 else "update", id=n)
                for n in (1, 2, 3, 4)
            ]
        },
        "id, status, n_old, n_new, changed_columns",
        [
            (2, "changed", 1, 1, "price"),
            (3, "removed", 1, 0, ""),
            (4, "added", 0, 1, ""),
        ],
    ),
    "late_report_lag": (
        {
            "sale_changes": [
                make_change(n, f"2020-0{n}-16", "insert", id=min(n, 8))
                for n in (6, 7, 8, 9)
            ]
        },
        "*",
        [(date(2020, 6, 1), 3, 2, 31, 62, 62)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name."""

    def run_example(name, input_dir):
        tables, selection, _ = EXAMPLES[name]
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]), input_dir / f"{table}.parquet"
            )
        columns, _, condition = selection.partition(" where ")
        result_df = all_queries()[name](spark.newSession(), str(input_dir))
        return collect_rows(
            result_df.where(condition or "true").selectExpr(*columns.split(", "))
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
