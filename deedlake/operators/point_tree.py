"""The k-d tree used by the kNN join for spatial partitioning and for searching within a tile.

A point is a row of six integers: a group, three earth-centred coordinates in nanometres, a time and an id.
A query can match sites in its group that have a different id and a time in `[time - span, time]`.
Matches are ranked by shortest distance, then latest time, then smallest id.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

GROUP, SPACE, TIME, ID = 0, slice(1, 4), 4, 5

EARTH_RADIUS_NM = 6_371_000 * 10**9
UNLIMITED_MM = 2**35 - 1

_NM_PER_MM = 10**6
# A candidate's sort key is one packed integer: its distance, followed by this many tie-breaker bits.
_TIE_BITS = 28

Limits = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps query indices to their pruning bounds: the distance and time of the current k-th nearest site."""


@dataclass(frozen=True)
class Node:
    """A k-d tree node with its bounding box: either a numbered leaf, or split along `axis` on `<= cut`."""

    low: np.ndarray
    high: np.ndarray
    number: int = -1
    members: np.ndarray | None = None
    axis: int = -1
    cut: int = 0
    halves: tuple["Node", ...] = ()

    def with_boxes(self, boxes: Mapping[int, tuple[np.ndarray, np.ndarray]]) -> "Node":
        """Return a tree with the same splits and bounding boxes rebuilt from the given min and max leaf corners."""
        if not self.halves:
            return Node(*boxes[self.number], number=self.number)
        left, right = children = tuple(child.with_boxes(boxes) for child in self.halves)
        low = np.minimum(left.low, right.low)
        high = np.maximum(left.high, right.high)
        return replace(self, low=low, high=high, halves=children)

    def homes(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Route the points at `indices` down the tree, yielding each leaf reached with its point indices."""
        if not len(indices):
            return
        if not self.halves:
            yield self, indices
            return
        is_left = points[indices, self.axis] <= self.cut
        yield from self.halves[0].homes(points, indices[is_left])
        yield from self.halves[1].homes(points, indices[~is_left])

    def home_numbers(self, points: np.ndarray) -> np.ndarray:
        """Return the id of each point's leaf."""
        leaf_ids = np.empty(len(points), dtype=np.int32)
        for leaf, indices in self.homes(points, np.arange(len(points))):
            leaf_ids[indices] = leaf.number
        return leaf_ids

    def promising(
        self, queries: np.ndarray, indices: np.ndarray, span: int, get_limits: Limits
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Yield each leaf with the indices of the queries for which it could hold a site within their limits."""
        points = queries[indices]
        distance = great_circle_distance_mm(
            points[:, SPACE].T,
            np.clip(points[:, SPACE], self.low[SPACE], self.high[SPACE]).T,
        )
        latest = np.minimum(points[:, TIME], self.high[TIME])
        limit_distance, limit_time = get_limits(indices)
        indices = indices[
            (self.low[GROUP] <= points[:, GROUP])
            & (points[:, GROUP] <= self.high[GROUP])
            & (latest >= np.maximum(points[:, TIME] - span, self.low[TIME]))
            & ((points[:, ID] != self.low[ID]) | (self.low[ID] != self.high[ID]))
            & (
                (distance < limit_distance)
                | ((distance == limit_distance) & (latest >= limit_time))
            )
        ]
        if not len(indices):
            return
        if not self.halves:
            yield self, indices
        for child in self.halves:
            yield from child.promising(queries, indices, span, get_limits)


def great_circle_distance_mm(coords_a: np.ndarray, coords_b: np.ndarray) -> np.ndarray:
    """Return the great-circle distance rounded to millimetres. Inputs hold x, y and z along the first axis."""
    squared_chord = sum(
        np.subtract(a, b, dtype=np.float64) ** 2
        for a, b in zip(coords_a, coords_b, strict=True)
    )
    half_angle = np.arcsin(
        np.minimum(np.sqrt(squared_chord) / (2 * EARTH_RADIUS_NM), 1.0)
    )
    return (half_angle * (2 * EARTH_RADIUS_NM / _NM_PER_MM) + 0.5).astype(np.int64)


def build_tree(points: np.ndarray, leaf_size: int) -> Node:
    """Build a k-d tree, splitting by group, then space, then time, until leaves fit `leaf_size` or cannot split."""
    leaf_ids = count()

    def build_node(indices: np.ndarray) -> Node:
        node_points = points[indices]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        widest_axis = SPACE.start + int(np.argmax(high[SPACE] - low[SPACE]))
        axis = next(
            (axis for axis in (GROUP, widest_axis, TIME) if low[axis] < high[axis]),
            None,
        )
        if len(indices) <= leaf_size or axis is None:
            return Node(low, high, number=next(leaf_ids), members=indices)
        median_index = (len(indices) - 1) // 2
        split_value = min(
            np.partition(node_points[:, axis], median_index)[median_index],
            high[axis] - 1,
        )
        is_left = node_points[:, axis] <= split_value
        return Node(
            low,
            high,
            axis=axis,
            cut=split_value,
            halves=(build_node(indices[is_left]), build_node(indices[~is_left])),
        )

    return build_node(np.arange(len(points)))


def nearest_sites(
    queries: np.ndarray, sites: np.ndarray, k: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's `k` nearest sites, in order. `UNLIMITED_MM` marks empty slots."""
    top_k = np.full((len(queries), k), UNLIMITED_MM << _TIE_BITS)
    if not len(sites) or not len(queries):
        return np.zeros_like(top_k), top_k >> _TIE_BITS
    if len(sites) > 1 << _TIE_BITS:
        raise ValueError(f"{len(sites)} sites are too many for one tile.")
    tie_order = np.lexsort((sites[:, ID], -sites[:, TIME]))
    sites = sites[tie_order]
    tree = build_tree(sites, leaf_size=128)
    all_indices = np.arange(len(queries))

    def update_top_k(leaf: Node, indices: np.ndarray) -> None:
        for batch in np.array_split(indices, len(indices) // 1024 + 1):
            batch_queries = queries[batch].T[:, :, None]
            leaf_sites = sites[leaf.members].T.copy()[:, None, :]
            age = batch_queries[TIME] - leaf_sites[TIME]
            is_eligible = (
                (batch_queries[GROUP] == leaf_sites[GROUP])
                & (batch_queries[ID] != leaf_sites[ID])
                & (age >= 0)
                & (age <= span)
            )
            distance = np.where(
                is_eligible,
                great_circle_distance_mm(batch_queries[SPACE], leaf_sites[SPACE]),
                UNLIMITED_MM,
            )
            sort_keys = np.hstack([top_k[batch], distance << _TIE_BITS | leaf.members])
            top_k[batch] = np.partition(sort_keys, k - 1, axis=1)[:, :k]

    def get_limits(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance, site_index = np.divmod(top_k[indices, k - 1], 1 << _TIE_BITS)
        return distance, sites[site_index, TIME]

    # Search the home leaf first, because it gives most queries a bound that prunes nearly all other leaves.
    home_leaf_ids = np.empty(len(queries), dtype=np.int64)
    for leaf, indices in tree.homes(queries, all_indices):
        home_leaf_ids[indices] = leaf.number
        update_top_k(leaf, indices)
    for leaf, indices in tree.promising(queries, all_indices, span, get_limits):
        update_top_k(leaf, indices[home_leaf_ids[indices] != leaf.number])
    distances, site_indices = np.divmod(np.sort(top_k, axis=1), 1 << _TIE_BITS)
    return tie_order[site_indices], distances
