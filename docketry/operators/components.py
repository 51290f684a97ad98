"""Connected components of a large graph, by iterative contraction.

Edges are split into partitions of bounded size, and each task finds the components of its partition. A node that
appears in several partitions links their local roots, which gives a smaller graph to solve in the same way. Roots are
chosen by a different hash at each level, so the node count falls by a constant factor per level even along a long chain
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docketry.operators.relational import salted_join, materialize_with_stats
from docketry.storage import materialize

# Use one partition per core, as long as partition sizes stay within these bounds.
MIN_PARTITION_EDGES = 1000
MAX_PARTITION_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between distinct bigint nodes ``a`` and ``b``."""
    active_edges, n_edges, _ = materialize_with_stats(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    levels = []
    roots = active_edges.selectExpr("a AS node", "b AS root")
    while n_edges:
        # Writing a level also gives an upper bound on the remaining edges and the hot parent keys for the joins below.
        observation = Observation()
        nodes = _contract_graph(active_edges, n_edges, len(levels)).observe(
            observation, F.sum(F.size("roots") - 1).alias("links")
        )
        levels.append(materialize_with_stats(nodes, "parent"))
        active_edges = (
            levels[-1]
            .rows.selectExpr("parent AS a", "explode(roots) AS b")
            .where("a != b")
            .distinct()
        )
        n_edges = observation.get["links"]

    if levels:
        roots = levels.pop().rows.selectExpr("node", "parent AS root")
    for level in reversed(levels):
        parent_roots = roots.toDF("parent", "root")
        joined = salted_join(
            level.rows.drop("roots"),
            parent_roots,
            "parent",
            spread_by="node",
            hot=level.hot,
        )
        roots = joined.selectExpr("node", "coalesce(root, parent) AS root")
    return materialize(roots)


def _contract_graph(edges: DataFrame, n_edges: int, level: int) -> DataFrame:
    """Return each ``node`` with its local ``roots`` (at most one per partition) and their minimum as ``parent``."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, math.ceil(n_edges / MIN_PARTITION_EDGES)),
        math.ceil(n_edges / MAX_PARTITION_EDGES),
    )

    # Range partitioning co-locates a node's edges to lower-ranked neighbours, but can still split a high-degree node.
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {level}) AS rank_a", f"xxhash64(b, {level}) AS rank_b"
    )
    range_keys = F.greatest("rank_a", "rank_b"), F.least("rank_a", "rank_b")
    partitioned = (
        ranked.repartitionByRange(n_partitions, *range_keys)
        if n_partitions > 1
        else ranked.coalesce(1)
    )
    local_roots = partitioned.mapInArrow(_find_local_roots, "node bigint, root bigint")
    return local_roots.groupBy("node").agg(
        F.min("root").alias("parent"), F.collect_set("root").alias("roots")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node of its partition-local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batch_list).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.concatenate([rank_a, rank_b])[first_indices])
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    # Union-find: attach each root to its lowest-ranked adjacent root, compress paths, and keep only cross-tree edges.
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
