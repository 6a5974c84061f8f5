"""Tests for connected components and the nearest-neighbour join against brute-force results."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest

from deedlake.operators import neighbours
from deedlake.operators.components import connected_components
from deedlake.operators.neighbours import nearest_neighbours
from deedlake.operators.skew import MAX_GROUP_ROWS
from deedlake.session import default_settings
from deedlake.sources.tables import create_local_dataframe
from tests.builders import utc
from tests.comparing import assert_same_rows

POINT_COLUMNS = (
    "number int, id bigint, lat double, long double, kind string, date timestamp"
)


@pytest.mark.usefixtures("either_limits")
def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 1300), 300)
    edges_by_component = {
        "shuffled chain": list(pairwise(shuffled_nodes)),
        "hub": [(5000, spoke) for spoke in range(-200, 0)],
        **{
            f"interleaved chain {offset}": list(pairwise(range(offset, 400, 40)))
            for offset in range(40)
        },
    }
    edges = [
        edge for component in edges_by_component.values() for edge in component
    ] + [(9000, 9000)]
    component_nodes = [
        {node for edge in component for node in edge}
        for component in edges_by_component.values()
    ]
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        [(node, min(nodes)) for nodes in component_nodes for node in nodes],
    )


def generate_points(count):
    """Generate points in a town, near the date line, near a pole and worldwide; a third share one location."""
    rng, points = random.Random(3), []
    for number in range(count):
        town = (round(rng.gauss(36, 0.001), 4), round(rng.gauss(-120, 0.001), 4))
        date_line = (
            rng.uniform(-1, 1),
            rng.choice([-180, 180]) * rng.uniform(0.999, 1),
        )
        pole = (rng.uniform(89.9, 90), rng.uniform(-180, 180))
        worldwide = (rng.uniform(-90, 90), rng.uniform(-180, 180))
        coordinates = rng.choices(
            [town, (36.0, -120.0), date_line, pole, worldwide], [50, 33, 7, 7, 3]
        )[0]
        timestamp = utc("2020-01-01") + timedelta(days=rng.randrange(40))
        points.append(
            (
                number,
                rng.randrange(-(2**63), 2**63),
                *coordinates,
                rng.choice("aaab"),
                timestamp,
            )
        )
    return points


def brute_force_knn(points, k, is_candidate):
    def haversine_mm(point, other):
        lat, long, other_lat, other_long = map(math.radians, (*point[2:4], *other[2:4]))
        long_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((other_long - long) / 2) ** 2
        )
        return round(
            2
            * 6_371e6
            * math.asin(
                min(1, math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + long_term))
            )
        )

    def find_nearest(point):
        candidates = [
            other
            for other in points
            if other[1] != point[1] and is_candidate(point, other)
        ]
        candidates.sort(
            key=lambda other: (
                haversine_mm(point, other),
                point[5] - other[5],
                other[1],
            )
        )
        return [other[0] for other in candidates[:k]]

    return [(point[0], find_nearest(point)) for point in points]


@pytest.mark.parametrize("count", [0, 1, 3, 1200])
def test_nearest_neighbours_matches_brute_force_worldwide(spark, count):
    points = [(*point[:5], utc("2020-01-01")) for point in generate_points(count)]
    points_df = create_local_dataframe(spark, points, POINT_COLUMNS)
    actual_df = nearest_neighbours(points_df, points_df, 4, ["number"]).selectExpr(
        "number", "neighbours.number AS found"
    )
    assert_same_rows(actual_df, brute_force_knn(points, 4, lambda point, other: True))


def test_nearest_neighbours_respects_join_key_and_lookback_window(spark):
    points = generate_points(1400)
    points[1200:] = [(*point[:5], utc("2099-12-31")) for point in points[1200:]]
    hot_key_points = [
        (
            2000 + hour,
            7,
            36.0001,
            -120.0,
            "a",
            utc("2020-01-10") + timedelta(hours=hour),
        )
        for hour in range(400)
    ]
    points_df = create_local_dataframe(spark, points + hot_key_points, POINT_COLUMNS)
    week = timedelta(days=7)
    actual_df = nearest_neighbours(
        points_df, points_df, 3, ["number"], same=["kind"], lookback=("date", week)
    )
    assert_same_rows(
        actual_df.selectExpr("number", "neighbours.number AS found"),
        brute_force_knn(
            points + hot_key_points,
            3,
            lambda point, other: point[4] == other[4]
            and point[5] - week <= other[5] < point[5],
        ),
    )


def test_tile_size_stays_bounded_when_sites_exceed_max_tiles(spark, monkeypatch):
    points = [(*point[:5], utc("2020-01-01")) for point in generate_points(650)]
    points_df = create_local_dataframe(spark, points, POINT_COLUMNS)
    original_run = neighbours._TileSearch.run
    tile_sizes = []

    def run_and_record_tile_sizes(search, *args):
        tile_sizes.extend(
            row[1] for row in search.sites.groupBy("_tile").count().collect()
        )
        return original_run(search, *args)

    monkeypatch.setattr(neighbours._TileSearch, "run", run_and_record_tile_sizes)
    with default_settings(spark, {neighbours.MAX_TILES: "2", MAX_GROUP_ROWS: "128"}):
        actual_df = nearest_neighbours(points_df, points_df, 4, ["number"]).selectExpr(
            "number", "neighbours.number AS found"
        )
    assert_same_rows(actual_df, brute_force_knn(points, 4, lambda point, other: True))
    assert max(tile_sizes) <= 128
