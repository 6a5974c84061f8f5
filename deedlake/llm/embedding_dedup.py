"""Near-duplicate vector detection using cross-polytope LSH, with exact verification of candidate pairs.

1. Exact duplicates collapse into one weighted node, hashed to a primary bucket and a few probe buckets per table.
2. Bucket sizes are computed from ids alone. A node's vector is shuffled only to buckets where it has a collision.
3. Large buckets are split into tiles of bounded size. In one matrix product, a tile compares its query nodes
   (`is_visitor`: those probing the bucket) with its indexed nodes (`is_host`: those whose primary bucket it is).
   A pair is counted only in the first table where it collides.
4. Tiles emit a link count and a spanning edge per node instead of all pairs, so output for a dense cluster is linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from deedlake.llm.arrays import (
    as_matrix,
    list_array,
    list_lengths,
    run_starts,
    slice_by_size,
    rebatch_by_key,
)
from deedlake.llm.cross_polytope import CrossPolytopeHash
from deedlake.llm.staging import salted_join, stage
from deedlake.llm.vectors import normalize_rows, select_valid_vectors
from deedlake.operators.components import connected_components, label_components

_COMPONENTS_PER_BATCH = 2**17
# Small tiles are verified together, in one masked matrix product of about this many rows.
_ROWS_PER_BATCH = 192


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    tile_side: int = 512,
) -> DataFrame:
    """Link LSH candidate pairs whose double-precision cosine is at least `min_cosine`, with no false positives.

    Only vectors with the same dimension and the same value in the `within` column are compared. Returns, per row,
    `vec_id`, `n_links` (number of directly linked vectors), `component_id` (smallest id in the connected component)
    and `kept` (whether the row has that id). `tile_side` bounds the indexed and query nodes per tile; it does not
    affect results.

    Null, zero or non-finite vectors, and those with a null `within`, are never linked. Rows that share an id are
    deduplicated to the smallest valid vector and share its result. A row with a null id is kept, with a null
    component. Other columns are ignored, and empty input gives empty output.
    """
    if min_cosine > 1:
        raise ValueError("No cosine is above 1.")
    group_key = col(within) if within else lit(0)
    vectors = select_valid_vectors(
        embeddings.where(group_key.isNotNull()),
        xxhash64(group_key, size("embedding")).alias("scope"),
    )
    content_hash = struct(
        *(
            xxhash64(lit(half), "scope", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    members = stage(vectors.withColumn("content", content_hash), "vectors")
    nodes = members.groupBy("content", "scope").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    nodes = stage(nodes.withColumn("buckets", _bucket_codes(hashing)), "hashed-vectors")

    verifier = _PairVerifier(min_cosine, hashing.tables)
    tiles = (
        _assign_tiles(nodes, hashing.tables, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    links = stage(
        tiles.mapInArrow(verifier.links, "node bigint, root bigint, n_links bigint"),
        "links",
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = degrees.join(
        connected_components(links.select("node", "root")), "node"
    )
    by_content = nodes.join(linked_nodes, "node", "left").select(
        "content",
        col("copies").alias("n_rows"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    by_id = salted_join(
        members.select("vec_id", "content"),
        stage(by_content, "groups"),
        "content",
        col("vec_id"),
    )

    joined = embeddings.select(col("vec_id").cast("bigint")).join(
        by_id, "vec_id", "left"
    )
    component = coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _bucket_codes(hashing: CrossPolytopeHash) -> Column:
    """Return the LSH bucket codes of `embedding`, flattened in table order."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = list_lengths(vectors)
        codes = []
        for length in np.unique(lengths):
            matrix = as_matrix(vectors.filter(lengths == length))
            row_slices = slice_by_size(
                np.full(len(matrix), length), _COMPONENTS_PER_BATCH
            )
            codes += [hashing.buckets(matrix[row_slice]) for row_slice in row_slices]
        ordered_codes = np.concatenate(codes)[
            np.argsort(np.argsort(lengths, kind="stable"))
        ]
        return list_array(
            np.full(len(vectors), ordered_codes[0].size), ordered_codes.ravel()
        )

    return hash_vectors("embedding")


def _assign_tiles(nodes: DataFrame, n_tables: int, tile_side: int) -> DataFrame:
    """Return one row per node and tile in which it is an indexed node, a query node, or both."""
    n_probes = expr(f"size(buckets) DIV {n_tables}").alias("probes")
    codes = nodes.select(
        "node", "scope", n_probes, posexplode("buckets").alias("place", "code")
    )
    table = expr("place DIV probes").alias("table")
    is_primary = (col("place") % col("probes") == 0).alias("at_home")
    probes = codes.select(
        "node", table, is_primary, xxhash64("scope", table, "code").alias("bucket")
    )
    bucket_sizes = probes.groupBy("bucket").agg(
        count("*").alias("n_rows"), count_if("at_home").alias("n_hosts")
    )
    bucket_sizes = stage(
        bucket_sizes.where("n_rows > 1 AND n_hosts > 0"), "bucket-sizes"
    )
    collisions = salted_join(probes, bucket_sizes, "bucket", col("node")).join(
        nodes, "node"
    )

    # A bucket's tiles form a grid: indexed nodes are hash-partitioned across rows and query nodes across columns.
    grid_rows = ceil(col("n_hosts") / tile_side)
    grid_columns = ceil(col("n_rows") / tile_side)
    node_row = pmod(xxhash64("node"), grid_rows)
    node_column = pmod(xxhash64("node"), grid_columns)
    query_cells = sequence(node_column, grid_rows * grid_columns - 1, grid_columns)
    indexed_cells = sequence(node_row * grid_columns, (node_row + 1) * grid_columns - 1)
    cells = when(col("at_home"), array_union(query_cells, indexed_cells)).otherwise(
        query_cells
    )
    return collisions.withColumn("cell", explode(cells)).select(
        xxhash64("bucket", "scope", "table", "cell").alias("tile"),
        (col("at_home") & (floor(col("cell") / grid_columns) == node_row)).alias(
            "is_host"
        ),
        (col("cell") % grid_columns == node_column).alias("is_visitor"),
        *("table", "node", "copies", "buckets", "embedding"),
    )


@dataclass(frozen=True)
class _PairVerifier:
    min_cosine: float
    tables: int

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked node's partial link count and local component root (smallest id). Requires tile order."""
        for batch in rebatch_by_key(batches, "tile"):
            tile_offsets = np.append(
                np.flatnonzero(run_starts(batch["tile"].to_numpy())), len(batch)
            )
            for tile_slice in slice_by_size(np.diff(tile_offsets), _ROWS_PER_BATCH):
                tiles = batch[
                    tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]
                ]
                queries, indexed = self._new_links(tiles)
                node_ids = tiles["node"].to_numpy()
                copies = tiles["copies"].to_numpy()
                linked_nodes, roots = label_components(
                    node_ids[queries], node_ids[indexed]
                )
                link_counts = np.zeros(len(linked_nodes), np.int64)
                np.add.at(
                    link_counts,
                    np.searchsorted(linked_nodes, node_ids[queries]),
                    copies[indexed],
                )
                np.add.at(
                    link_counts,
                    np.searchsorted(linked_nodes, node_ids[indexed]),
                    copies[queries],
                )
                yield pa.record_batch(
                    {"node": linked_nodes, "root": roots, "n_links": link_counts}
                )

    def _new_links(self, tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and indexed row indices of similar same-tile pairs that collided in no earlier table.

        If two nodes probe each other's primary bucket, only the pair with the smaller node as the query counts.
        """
        tile, table, node_ids = (
            tiles[name].to_numpy() for name in ("tile", "table", "node")
        )
        queries, indexed = (
            np.flatnonzero(tiles[role]) for role in ("is_visitor", "is_host")
        )
        normed = normalize_rows(_pad_vectors(tiles["embedding"]))
        linked = (tile[queries, None] == tile[indexed]) & (
            normed[queries] @ normed[indexed].T >= self.min_cosine
        )
        query_table = table[queries, None]
        loses_tiebreak = node_ids[queries, None] >= node_ids[indexed]
        buckets = as_matrix(tiles["buckets"]).reshape(len(tiles), self.tables, -1)
        for table_index in range(table.max() + 1):
            if not linked.any():
                break
            forward_hits = _probe_matches(
                buckets[queries, table_index], buckets[indexed, table_index, 0]
            )
            reverse_hits = _probe_matches(
                buckets[indexed, table_index], buckets[queries, table_index, 0]
            ).T.copy()
            linked &= ~(
                (query_table > table_index) & (forward_hits | reverse_hits)
                | (query_table == table_index) & reverse_hits & loses_tiebreak
            )
        rows, columns = linked.nonzero()
        return queries[rows], indexed[columns]


def _probe_matches(probes: np.ndarray, primary_buckets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating whether each row of `probes` contains each of the `primary_buckets`."""
    distinct, inverse = np.unique(primary_buckets, return_inverse=True)
    positions = np.searchsorted(distinct, probes) % len(distinct)
    is_probed = np.zeros((len(probes), len(distinct) + 1), bool)
    np.put_along_axis(
        is_probed,
        np.where(distinct[positions] == probes, positions, len(distinct)),
        True,
        axis=1,
    )
    return is_probed.take(inverse, axis=1)


def _pad_vectors(vectors: pa.Array) -> np.ndarray:
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix
