"""Tests for near-duplicate vector detection and nearest-neighbour search against an all-pairs reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from deedlake.llm.cross_polytope import CrossPolytopeHash, hadamard
from deedlake.llm.embedding_dedup import near_duplicate_vectors
from deedlake.llm.nearest import Quantised, nearest_vectors
from deedlake.llm.vectors import normalize_rows
from tests.llm.corpora import embeddings, reference_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 48,
    [1.0] * 47 + [None],
    [1.0] * 47 + [math.nan],
    [1.0] * 47 + [-math.inf],
]


@pytest.mark.usefixtures("fragmented")
def test_edge_counts_and_components_match_brute_force_when_dense_group_is_tiled(spark):
    rng = np.random.default_rng(7)
    centres = np.repeat(rng.standard_normal((41, 48)), [70] + [4] * 40, axis=0)
    vectors = (centres + 0.25 * rng.standard_normal(centres.shape)).astype(np.float32)
    vectors = np.vstack(
        [vectors, np.repeat(vectors[:1], 50, axis=0), 1e30 * vectors[-3:]]
    )
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    singletons = (
        [(vector, 0) for vector in INVALID_VECTORS * 2]
        + [(rows[1][1], None)] * 2
        + [(rows[1][1][:40], 0)]
    )
    edge_case_rows = [(1000 + i, *row) for i, row in enumerate(singletons)]

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    expected = Counter(
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in [*component_ids, 3]
    )
    expected.update((row[0], 0, row[0], True) for row in [*edge_case_rows, [None]])

    corpus_df = embeddings(
        spark, [*rows, *edge_case_rows, rows[3], (None, *rows[1][1:])]
    )
    assert (
        Counter(
            map(
                tuple,
                near_duplicate_vectors(
                    corpus_df, within="label", tile_side=16
                ).collect(),
            )
        )
        == expected
    )


def test_lsh_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    orthogonal_vectors = normalize_rows(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )

    def compute_collision_rate(other_vectors):
        base_buckets = CrossPolytopeHash().buckets(base_vectors)
        other_buckets = CrossPolytopeHash().buckets(other_vectors)
        return (
            (
                (base_buckets == other_buckets[:, :, :1])
                | (other_buckets == base_buckets[:, :, :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(
            0.93 * base_vectors + math.sqrt(1 - 0.93**2) * orthogonal_vectors
        )
        >= 0.999
    )
    assert compute_collision_rate(orthogonal_vectors) <= 0.001


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert (4 * hadamard(np.eye(16))).tolist() == signs


def test_nearest_neighbours_match_brute_force_across_blocks_stripes_and_ties(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((6500, 48)) * rng.choice([0.01, 1, 50], (6500, 1))
    vectors[1000:2000] = vectors[0]
    vectors[2000:3000] = vectors[1] + 1e-5 * rng.standard_normal((1000, 48))
    vectors = vectors.astype(np.float32)
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    invalid_rows = [
        (10_000 + 100 * i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)
    ]
    corpus_df = embeddings(
        spark,
        [
            *rows,
            *invalid_rows,
            rows[0],
            rows[1001],
            (None, *rows[0][1:]),
            (20_000, [1.0, 2.0], 0),
        ],
    )

    expected = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11].tolist()
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    results = sorted(
        nearest_vectors(
            corpus_df.where(col("vec_id") % 100 == 0), corpus_df, block_queries=40
        ).collect()
    )
    assert [tuple(row[:3]) for row in results] == [row[:3] for row in expected]
    assert [row.score for row in results] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    corpus_df = embeddings(
        spark, [(1, [3.0, 0.0], 0), (2, [0.0, 4.0], 0), (3, [1.0], 0)]
    )
    assert sorted(map(tuple, nearest_vectors(corpus_df, corpus_df).collect())) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


@pytest.mark.parametrize("length", [1, 64, 1500])
def test_int8_distance_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(length).standard_normal((60, length))
    quantised = Quantised.of(np.arange(60), vectors)
    lower, upper = quantised.distance_bounds(quantised)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower).mean() < 0.03 * distances.mean()


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert near_duplicate_vectors(empty_df).collect() == []
    assert nearest_vectors(empty_df, empty_df).collect() == []
