"""Connected components of a graph represented as an edge list.

Each pass range-partitions the edges by node and finds the components within each partition. The next pass runs
on the much smaller graph of links between those local components. Paths of any length shrink geometrically,
and the edges of a high-degree node can be split across partitions, which avoids skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from deedlake.operators.skew import lookup_join, max_group_rows
from deedlake.workspace import materialize

# With fewer edges than this, a task merges too few nodes for the graph to shrink quickly.
_MIN_EDGES_PER_TASK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to the smallest node ID in its `component`. `edges` has two bigint columns."""
    src, dst = map(col, edges.columns)
    both_directions = array(
        struct(src.alias("a"), dst.alias("b")), struct(dst.alias("a"), src.alias("b"))
    )
    directed_edges = materialize(
        edges.where(src != dst).select(inline(both_directions)).distinct(), "edges"
    )
    n_partitions = math.ceil(
        directed_edges.count()
        / max(max_group_rows(edges.sparkSession), _MIN_EDGES_PER_TASK)
    )
    if n_partitions <= 1:
        return _merge_local_components(directed_edges.coalesce(1))

    local_components = materialize(
        _merge_local_components(
            directed_edges.repartitionByRange(n_partitions, "a", "b")
        ),
        "local-components",
    )
    roots = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("leader")),
        "leaders",
    )
    contracted_edges = lookup_join(local_components, roots, ["node"]).select(
        "component", "leader"
    )
    merged = connected_components(contracted_edges).withColumnRenamed("node", "leader")
    return lookup_join(roots, merged, ["leader"]).select(
        "node", coalesce("component", "leader").alias("component")
    )


def _merge_local_components(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            nodes, components = label_components(
                table["a"].to_numpy(), table["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "component": components})

    return edges.mapInArrow(label_partition, "node bigint, component bigint")


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges `src[i]`-`dst[i]`, and the smallest node ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]
