"""Exact k-nearest-neighbour search using a block matrix join, pruned with int8 quantisation.

Queries are partitioned into blocks and candidates into stripes, with one task per block-stripe pair. Nothing is
broadcast: a task holds only its query block in memory and streams through the stripe in tiles.

A tile's distances are estimated from the product of int8 codes. Each estimate is off by at most the sum of the two
vectors' quantisation errors, which gives a lower and an upper bound. Only pairs whose lower bound could still reach
the query's top k are recomputed in double precision and pushed onto its heap. The bounds always hold, so no
neighbour is missed.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from deedlake.llm.arrays import as_matrix, concat_ranges, run_starts, rebatch_by_key
from deedlake.llm.staging import stage
from deedlake.llm.vectors import select_valid_vectors
from deedlake.session import shuffle_partitions

_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_STRIPE_CANDIDATES = 2**20
_COMPONENTS_PER_BATCH = 2**20
# Fraction of a vector's norm added to its error bound. It far exceeds any floating-point error in an estimate.
_ROUNDING_TOLERANCE = 1e-6


def nearest_vectors(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 10,
    block_queries: int = 16_384,
) -> DataFrame:
    """Find up to `count` nearest candidates for each query by Euclidean distance, excluding self-matches.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based; ties go to the smaller id),
    `vec_id` and `score`, the distance in double precision. `block_queries` bounds the queries a task holds in
    memory; it does not affect results.

    Null, zero or non-finite vectors and rows with a null id are excluded. Rows that share an id are deduplicated
    to the smallest valid vector. Only vectors of the same dimension are compared. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if count < 1:
        raise ValueError("At least one neighbour must be asked for.")
    queries, candidates = stage(select_valid_vectors(queries), "queries"), stage(
        select_valid_vectors(candidates), "candidates"
    )
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_candidates = candidates.count()
    stripes_for_parallelism = min(
        shuffle_partitions(queries.sparkSession) // n_blocks,
        n_candidates // _TILE_CANDIDATES,
    )
    n_stripes = max(
        math.ceil(n_candidates / _STRIPE_CANDIDATES), stripes_for_parallelism, 1
    )

    first_cell = pmod(xxhash64("vec_id"), lit(n_blocks)) * n_stripes
    query_cells = sequence(first_cell, first_cell + n_stripes - 1)
    candidate_cells = sequence(
        pmod(xxhash64("vec_id"), lit(n_stripes)),
        lit(n_blocks * n_stripes - 1),
        lit(n_stripes),
    )
    replicated = [
        df.withColumns(
            {
                "cell": explode(cells),
                "is_query": lit(is_query),
                "length": size("embedding"),
            }
        )
        for df, cells, is_query in (
            (queries, query_cells, True),
            (candidates, candidate_cells, False),
        )
    ]
    cells = (
        replicated[0]
        .unionByName(replicated[1])
        .repartitionById(n_blocks * n_stripes, col("cell").cast("int"))
    )
    partial_top_k = cells.sortWithinPartitions("length", desc("is_query")).mapInArrow(
        partial(_search_cell, count=count),
        "query_id bigint, scores array<double>, ids array<bigint>",
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, count=count),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors with their int8 `codes`. `errors` bounds the distance from each vector to its code times its scale."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        """Quantise each vector by scaling its largest absolute component to 127 and rounding."""
        exact = vectors.astype(np.float64)
        scales = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(np.float64).tiny)
        codes = np.rint(exact / scales[:, None])
        dequantised = codes * scales[:, None]
        errors = np.linalg.norm(
            exact - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.linalg.norm(exact, axis=1)
        return cls(
            ids,
            vectors,
            codes.astype(np.int8),
            scales,
            (dequantised**2).sum(axis=1),
            errors,
        )

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between these vectors and those in `other`."""
        # BLAS has no integer matrix product, but a wide enough float represents these integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = (
            self.squares[:, None]
            + other.squares
            - products * (2 * self.scales[:, None]) * other.scales
        )
        estimates = np.sqrt(squared_distances.clip(0))
        errors = self.errors[:, None] + other.errors
        return estimates - errors, estimates + errors


class _TopKSearch:
    """Top-k search state for a tile of queries, with a max-heap of the nearest candidates seen for each query."""

    def __init__(self, queries: Quantised, count: int):
        self.queries, self.count = queries, count
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.worst = np.full(len(queries.ids), np.inf)

    def offer(self, candidates: Quantised) -> None:
        rows, columns = self._survivors(candidates)
        chunk_size = max(_COMPONENTS_PER_BATCH // candidates.codes.shape[1], 1)
        distances = np.empty(len(rows))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            diffs = (
                self.queries.vectors[rows[chunk]].astype(np.float64)
                - candidates.vectors[columns[chunk]]
            )
            distances[chunk] = np.linalg.norm(diffs, axis=1)
        ids = candidates.ids[columns]
        top_k = np.lexsort((ids, distances, rows))[
            concat_ranges(0, np.bincount(rows)) < self.count
        ]
        for row, distance, vec_id in zip(
            *(values[top_k].tolist() for values in (rows, distances, ids)), strict=True
        ):
            heap = self.heaps[row]
            (heapq.heappush if len(heap) < self.count else heapq.heappushpop)(
                heap, (-distance, -vec_id)
            )
            if len(heap) == self.count:
                self.worst[row] = -heap[0][0]

    def _survivors(self, candidates: Quantised) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = self.queries.distance_bounds(candidates)
        is_self_match = self.queries.ids[:, None] == candidates.ids
        cutoffs = self.worst
        if len(candidates.ids) > self.count and np.isinf(cutoffs).any():
            upper[is_self_match] = np.inf
            cutoffs = np.fmin(
                cutoffs, np.partition(upper, self.count - 1, axis=1)[:, self.count - 1]
            )
        return np.nonzero(~((lower > cutoffs[:, None]) | is_self_match))

    def lists(self) -> pa.RecordBatch:
        nearest_first = [sorted(heap, reverse=True) for heap in self.heaps]
        scores = pa.array(
            [[-score for score, _ in neighbours] for neighbours in nearest_first],
            pa.list_(pa.float64()),
        )
        ids = pa.array(
            [[-vec_id for _, vec_id in neighbours] for neighbours in nearest_first],
            pa.list_(pa.int64()),
        )
        return pa.record_batch(
            {"query_id": self.queries.ids, "scores": scores, "ids": ids}
        )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Quantised]]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(lengths, is_query)), len(batch)]
        ):
            tile_size = _TILE_QUERIES if is_query[start] else _TILE_CANDIDATES
            for tile in (
                batch[offset : min(offset + tile_size, end)]
                for offset in range(start, end, tile_size)
            ):
                vectors = Quantised.of(
                    tile["vec_id"].to_numpy(), as_matrix(tile["embedding"])
                )
                yield lengths[start], is_query[start], vectors


def _search_cell(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's sorted top k within one stripe. Input must be sorted by dimension, with queries first."""
    for _, tiles in groupby(_iter_tiles(batches), itemgetter(0)):
        searches = []
        for _, is_query, vectors in tiles:
            if is_query:
                searches.append(_TopKSearch(vectors, count))
            else:
                for search in searches:
                    search.offer(vectors)
        yield from (search.lists() for search in searches)


def _merge_top_k(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Heap-merge each query's per-stripe results into its global top k."""
    result_type = pa.struct(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    for batch in rebatch_by_key(batches, "query_id"):
        top_k = []
        for query_id, stripe_results in groupby(
            batch.to_pylist(), itemgetter("query_id")
        ):
            merged = heapq.merge(
                *(zip(row["scores"], row["ids"], strict=True) for row in stripe_results)
            )
            top_k += [
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(islice(merged, count), 1)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(top_k, result_type))
