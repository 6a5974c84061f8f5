"""Cross-polytope hashing with multiprobe, based on Andoni et al., "Practical and optimal LSH for angular distance".

A vector is randomly rotated and hashed to the nearest signed axis. The rotation is three rounds of random sign flips
and a fast Hadamard transform, which takes `d log d` steps instead of `d * d` for a dense matrix.
"""

from dataclasses import dataclass

import numpy as np

from deedlake.llm.vectors import normalize_rows

_ROTATION_ROUNDS = 3
_MIN_AXES = 64
_PROBED_AXES = 4


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    size = len(columns)
    source = np.ascontiguousarray(columns * size**-0.5)
    target = np.empty(columns.shape, columns.dtype)
    for level in range(size.bit_length() - 1):
        halves = source.reshape(1 << level, 2, -1)
        result = target.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe LSH with `tables` hash tables, `polytopes` signed axes per bucket code and `probes` probes per table.

    More polytopes give smaller buckets, which suits a larger corpus; more tables and probes improve recall.
    """

    tables: int = 12
    polytopes: int = 3
    probes: int = 8
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket codes to probe for each vector and table, starting with the primary bucket."""
        n_axes = max(_MIN_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((n_axes, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = normalize_rows(vectors).T
        shape = (self.tables, self.polytopes, _ROTATION_ROUNDS, n_axes, 1)
        signs = np.random.default_rng(self.seed).choice(
            np.array([-1, 1], np.float32), shape
        )
        return np.stack([self._table(padded, rotations) for rotations in signs], axis=1)

    def _table(self, columns: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Find one table's probe codes by beam search over polytopes. An axis costs its squared gap to the nearest."""
        n_axes, n_vectors = columns.shape
        codes = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rounds in rotations:
            rotated = columns
            for signs in rounds:
                rotated = hadamard(rotated * signs)
            vertices, projections = _nearest_vertices(np.ascontiguousarray(rotated.T))
            codes = (codes[:, :, None] * (2 * n_axes) + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (
                costs[:, :, None] + (projections[:, :1] - projections)[:, None, :] ** 2
            ).reshape(n_vectors, -1)
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, top_indices, 1)
            costs = np.take_along_axis(costs, top_indices, 1)
        return codes


def _nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes, nearest first, and its projections onto them."""
    magnitudes = np.abs(rotated)
    rows = np.arange(len(rotated))
    vertices, projections = [], []
    for _ in range(_PROBED_AXES):
        axis = magnitudes.argmax(axis=1)
        vertices.append(2 * axis + (rotated[rows, axis] < 0))
        projections.append(magnitudes[rows, axis])
        magnitudes[rows, axis] = -1
    return np.column_stack(vertices), np.column_stack(projections)
