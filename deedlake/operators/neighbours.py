"""Exact geospatial k-nearest-neighbour (kNN) join with no maximum distance.

A k-d tree built from a sample of the sites partitions them into tiles of roughly equal size, regardless of
spatial skew. Each query first searches its home tile. Queries whose search radius overlaps the bounding boxes
of other tiles also search those tiles, and the results are merged.

The tree is sent to every task, so the number of tiles is capped. Larger datasets are first partitioned into
regions in the same way, and each region is tiled separately, which keeps the data per task bounded.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    rint,
    sequence,
    sin,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlake.operators.ordered import top_per_group
from deedlake.operators.point_tree import (
    EARTH_RADIUS_NM,
    GROUP,
    ID,
    TIME,
    UNLIMITED_MM,
    Node,
    build_tree,
    nearest_sites,
)
from deedlake.operators.skew import max_group_rows
from deedlake.session import concurrently
from deedlake.workspace import materialize

MAX_TILES = "spark.deedlake.maxTiles"

_POINT_COLUMNS = ["_group_hash", "_x", "_y", "_z", "_time", "_id"]

_SAMPLE_PER_TILE = 64
_MIN_SAMPLE = 10_000
# A tile must hold many times k sites, or most of its queries would have to search other tiles.
_MIN_SITES_PER_NEIGHBOUR = 32
# A task holds k results per query in memory.
_TARGET_TILE_ROWS = 250_000


def nearest_neighbours(
    queries: DataFrame,
    sites: DataFrame,
    k: int,
    value_cols: Sequence[str],
    same: Sequence[str] = (),
    lookback: tuple[str, timedelta] | None = None,
) -> DataFrame:
    """Add a `neighbours` array: the `value_cols` of each query's `k` nearest sites as structs, nearest first.

    Both inputs need a non-null `id` and a valid `lat` and `long` in degrees. A site is a candidate if it has a
    different id and matches the query on the `same` columns. With `lookback` (a timestamp column and a duration),
    it must also be strictly earlier, by at most that duration. Sites must be unique by id and time.
    Distances are rounded to millimetres; ties are broken by latest time, then smallest id.
    """
    site_time = query_time = lit(0).cast("bigint")
    query_df, site_df, span = queries, sites, 0
    if lookback:
        site_time = unix_micros(lookback[0])
        duration = lookback[1] // timedelta(microseconds=1)
        query_time, span = site_time - 1, duration - 1
        # A site can only match queries in its own period or the next. Adding the period to the group key stops
        # queries on an isolated date, such as a placeholder, from scanning every tile without finding a match.
        period = site_time - pmod(site_time, lit(duration))
        query_df = query_df.withColumn("_period", period)
        site_df = site_df.withColumn(
            "_period", explode(array(period, period + duration))
        )
        same = [*same, "_period"]
    query_df = query_df.withColumns(_build_point_columns(same, query_time))
    site_df = site_df.withColumns(_build_point_columns(same, site_time)).select(
        "_group", *_POINT_COLUMNS, struct(*value_cols).alias("_site")
    )
    # Among sites with the same location and time, only the k + 1 smallest ids can appear in a result.
    site_df = top_per_group(
        site_df, ["_group", "_x", "_y", "_z", "_time"], [col("_id")], k + 1
    )
    result_df = _knn_join(
        query_df, materialize(site_df.drop("rank"), "sites"), k, span, only_sites=True
    )
    return result_df.select(*queries.columns, col("_answer").alias("neighbours"))


def _knn_join(
    queries: DataFrame, sites: DataFrame, k: int, span: int, only_sites: bool
) -> DataFrame:
    """Add each query's nearest sites as `_answer`, with the sort keys for merging unless `only_sites` is set."""
    spark = queries.sparkSession
    n_sites = sites.count()
    max_tiles = max(int(spark.conf.get(MAX_TILES, str(2**15))), 2)
    sites_per_core = math.ceil(
        n_sites / min(spark.sparkContext.defaultParallelism, max_tiles)
    )
    tile_rows = max(
        min(max_group_rows(spark), _TARGET_TILE_ROWS, sites_per_core),
        _MIN_SITES_PER_NEIGHBOUR * k,
    )
    n_tiles = math.ceil(n_sites / tile_rows)
    # Size regions at half capacity so that sampling error does not force another level of recursion.
    n_regions = (
        min(math.ceil(2 * n_tiles / max_tiles), max_tiles) if n_tiles > max_tiles else 0
    )
    tiling = _build_tiling_from_sample(sites, n_sites, n_regions or n_tiles)
    queries, sites = concurrently(
        spark,
        lambda: materialize(_with_tile(queries, tiling), "tiled-queries"),
        lambda: materialize(_with_tile(sites, tiling), "tiled-sites"),
    )
    search = (
        _RegionSearch(sites, k, span)
        if n_regions
        else _TileSearch(sites, k, span, 2 * tile_rows)
    )
    home_results = search.run(
        queries, tiling.with_boxes(_compute_bounding_boxes(sites)) if n_sites else None
    )
    return search.complete(home_results, only_sites)


def _build_point_columns(same: Sequence[str], time: Column) -> dict[str, Column]:
    lat, long = radians("lat"), radians("long")
    unit_vector = {
        "_x": cos(lat) * cos(long),
        "_y": cos(lat) * sin(long),
        "_z": sin(lat),
    }
    return {
        "_group": to_json(struct(*same)) if same else lit(""),
        "_group_hash": xxhash64(lit(0), *same),
        **{
            name: rint(component * EARTH_RADIUS_NM).cast("bigint")
            for name, component in unit_vector.items()
        },
        "_time": time,
        "_id": col("id").cast("bigint"),
    }


def _to_point_matrix(table: pa.Table, suffix: str = "") -> np.ndarray:
    return np.column_stack([table[name + suffix].to_numpy() for name in _POINT_COLUMNS])


def _build_tiling_from_sample(sites: DataFrame, n_sites: int, n_tiles: int) -> Node:
    if n_tiles <= 1:
        return build_tree(
            np.zeros((1, len(_POINT_COLUMNS)), dtype=np.int64), leaf_size=1
        )
    fraction = min(1.0, max(n_tiles * _SAMPLE_PER_TILE, _MIN_SAMPLE) / n_sites)
    sample = _to_point_matrix(
        sites.select(*_POINT_COLUMNS).sample(fraction, seed=0).toArrow()
    )
    return build_tree(sample, leaf_size=math.ceil(1.4 * len(sample) / n_tiles))


def _with_tile(points: DataFrame, tiling: Node) -> DataFrame:
    @arrow_udf("int")
    def assign_tile(*coordinates: pa.Array) -> pa.Array:
        return pa.array(tiling.home_numbers(np.column_stack(coordinates)))

    return points.withColumn("_tile", assign_tile(*_POINT_COLUMNS))


def _compute_bounding_boxes(
    sites: DataFrame,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the min and max corners of the bounding box of each tile's sites."""
    min_exprs = [F.min(name).alias(f"{name}_low") for name in _POINT_COLUMNS]
    max_exprs = [F.max(name).alias(f"{name}_high") for name in _POINT_COLUMNS]
    tiles = sites.groupBy("_tile").agg(*min_exprs, *max_exprs).toArrow()
    corners = zip(
        _to_point_matrix(tiles, "_low"), _to_point_matrix(tiles, "_high"), strict=True
    )
    return dict(zip(tiles["_tile"].to_pylist(), corners, strict=True))


@dataclass(frozen=True)
class _NeighbourSearch(ABC):
    sites: DataFrame
    k: int
    span: int

    @abstractmethod
    def run(self, queries: DataFrame, tiling: Node | None = None) -> DataFrame:
        """Add each query's nearest sites in its `_tile` and, if `tiling` is given, the other tiles to search."""

    def complete(self, home_results: DataFrame, only_sites: bool) -> DataFrame:
        """Search each query's other candidate tiles and merge with its home tile results into `_answer`."""

        def project_result(neighbours: Column) -> Column:
            return neighbours["site"] if only_sites else neighbours

        needs_merge = size("_other_tiles") > 0
        # Most results are already final, so only keep `_found` and its distances for those that need a merge.
        stored_cols = {
            "_answer": project_result(col("_found")),
            "_found": when(needs_merge, col("_found")),
            "_query": monotonically_increasing_id(),
        }
        home_results = materialize(
            home_results.withColumns(stored_cols), "home-answers"
        )
        tile_results = self.run(
            home_results.select(
                "_query",
                "_group",
                *_POINT_COLUMNS,
                explode("_other_tiles").alias("_tile"),
            )
        )
        other_results = tile_results.groupBy("_query").agg(
            flatten(collect_list("_found")).alias("_abroad")
        )
        top_k = F.slice(sort_array(concat("_found", "_abroad")), 1, self.k)
        merged = (
            home_results.where(needs_merge)
            .join(other_results, "_query")
            .withColumn("_answer", project_result(top_k))
        )
        return home_results.where(~needs_merge).unionByName(merged.drop("_abroad"))


@dataclass(frozen=True)
class _RegionSearch(_NeighbourSearch):
    """Treats each tile as a region and runs a separate kNN join on it."""

    def run(self, queries: DataFrame, tiling: Node | None = None) -> DataFrame:
        k, span = self.k, self.span

        def search_region(region: int) -> DataFrame:
            in_region = col("_tile") == region
            region_queries = queries.where(in_region).select(
                "_group", *_POINT_COLUMNS, struct("*").alias("_outer")
            )
            result_df = _knn_join(
                region_queries,
                self.sites.where(in_region).drop("_tile"),
                k,
                span,
                only_sites=False,
            )
            return result_df.select("_outer.*", col("_answer").alias("_found"))

        @arrow_udf("array<int>")
        def find_candidate_regions(*columns: pa.Array) -> pa.Array:
            home_tiles, distances, times, *coordinates = map(np.asarray, columns)
            return _find_candidate_tiles(
                tiling, np.column_stack(coordinates), home_tiles, span, distances, times
            )

        regions = [row[0] for row in queries.select("_tile").distinct().collect()] or [
            0
        ]
        kth_neighbour = get("_found", k - 1)
        limits = [
            coalesce(kth_neighbour["distance"], lit(UNLIMITED_MM)),
            coalesce(-kth_neighbour["age"], lit(0)),
        ]
        region_results = reduce(DataFrame.unionByName, map(search_region, regions))
        return region_results.withColumn(
            "_other_tiles", find_candidate_regions("_tile", *limits, *_POINT_COLUMNS)
        )


@dataclass(frozen=True)
class _TileSearch(_NeighbourSearch):
    """Searches each tile in memory within a Spark task."""

    queries_per_task: int

    def run(self, queries: DataFrame, tiling: Node | None = None) -> DataFrame:
        k, span = self.k, self.span
        salted_queries, salted_sites = self._in_shares(queries)
        site_type = self.sites.schema["_site"].dataType.simpleString()
        neighbours_type = f"array<struct<distance: bigint, age: bigint, id: bigint, site: {site_type}>>"
        schema = StructType.fromDDL(
            f"{salted_queries.schema.toDDL()}, _found {neighbours_type}, _other_tiles array<int>"
        )
        # Timestamps arrive labelled with the session time zone and must be returned labelled as UTC.
        arrow_schema = to_arrow_schema(schema)

        def search(tile_queries: pa.Table, tile_sites: pa.Table) -> pa.Table:
            return _search_tile(tile_queries, tile_sites, k, span, tiling).cast(
                arrow_schema
            )

        return (
            salted_queries.groupBy("_share")
            .cogroup(salted_sites.groupBy("_share"))
            .applyInArrow(search, schema)
        )

    def _in_shares(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt the queries of a skewed tile across several tasks and replicate the tile's sites to each."""
        n_salts = ceil(count("*") / self.queries_per_task).cast("int").alias("_shares")
        tile_salts = queries.groupBy("_tile").agg(n_salts).toArrow()
        counts = tile_salts["_shares"].to_numpy()
        tile_salts = tile_salts.append_column(
            "_first", pa.array(np.cumsum(counts) - counts, pa.int32())
        )
        # Safe to broadcast: one row per tile, and the number of tiles is capped.
        salt_lookup = broadcast(queries.sparkSession.createDataFrame(tile_salts))

        def assign_partitions(points: DataFrame, partition_id: Column) -> DataFrame:
            salted_df = (
                points.join(salt_lookup, "_tile")
                .withColumn("_share", partition_id)
                .drop("_first", "_shares")
            )
            return salted_df.repartitionById(max(int(counts.sum()), 1), "_share")

        offset = col("_first")
        query_partition = offset + pmod(
            F.hash(spark_partition_id(), *_POINT_COLUMNS), "_shares"
        )
        site_partitions = explode(sequence(offset, offset + col("_shares") - 1))
        return assign_partitions(queries, query_partition), assign_partitions(
            self.sites, site_partitions
        )


def _search_tile(
    queries: pa.Table, sites: pa.Table, k: int, span: int, tiling: Node | None
) -> pa.Table:
    query_points, site_points = _to_points_with_group_ids(queries, sites)
    site_indices, distances = nearest_sites(query_points, site_points, k, span)
    is_match = distances < UNLIMITED_MM
    matched_indices = site_indices[is_match]
    fields = {
        "distance": distances[is_match],
        "age": -site_points[matched_indices, TIME],
        "id": site_points[matched_indices, ID],
        "site": sites["_site"].combine_chunks().take(matched_indices),
    }
    neighbours = _build_list_array(
        is_match.sum(axis=1), pa.record_batch(fields).to_struct_array()
    )
    kth_times = (
        site_points[site_indices[:, -1], TIME] if len(sites) else site_indices[:, -1]
    )
    other_tiles = _find_candidate_tiles(
        tiling,
        _to_point_matrix(queries),
        queries["_tile"].to_numpy(),
        span,
        distances[:, -1],
        kth_times,
    )
    return queries.append_column("_found", neighbours).append_column(
        "_other_tiles", other_tiles
    )


def _find_candidate_tiles(
    tiling: Node | None,
    points: np.ndarray,
    home_tiles: np.ndarray,
    span: int,
    distances: np.ndarray,
    times: np.ndarray,
) -> pa.ListArray:
    """For each query, return the non-home tiles that may hold a site outranking the given distance and time."""
    pairs = [np.empty((2, 0), dtype=np.int64)]
    if tiling is not None:
        candidates = tiling.promising(
            points,
            np.arange(len(points)),
            span,
            lambda indices: (distances[indices], times[indices]),
        )
        pairs += [
            np.stack([indices, np.full_like(indices, tile.number)])
            for tile, indices in candidates
        ]
    pairs = np.hstack(pairs)
    query_indices, tiles = pairs[:, home_tiles[pairs[0]] != pairs[1]]
    return _build_list_array(
        np.bincount(query_indices, minlength=len(points)),
        pa.array(tiles[np.argsort(query_indices)], pa.int32()),
    )


def _to_points_with_group_ids(queries: pa.Table, sites: pa.Table) -> list[np.ndarray]:
    """Return both point matrices, replacing group hashes with dictionary-encoded ids to avoid collisions."""
    points = np.vstack([_to_point_matrix(queries), _to_point_matrix(sites)])
    groups = pa.concat_arrays(
        [table["_group"].combine_chunks() for table in (queries, sites)]
    )
    points[:, GROUP] = groups.dictionary_encode().indices.to_numpy()
    return np.split(points, [len(queries)])


def _build_list_array(lengths: np.ndarray, items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), items
    )
