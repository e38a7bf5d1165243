"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020).

Each iteration contracts the edges within every partition into star graphs, then merges each node into its
lowest-priority neighbour. This shrinks the graph by a constant factor, so even a long chain needs only
O(log n) iterations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.execution import stage
from readloom.functions.hashing import mix64
from readloom.operators.skew import salted_join

EDGES_PER_TASK = 500_000


def label_components(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Label nodes ``0 .. node_count - 1`` with the smallest node ID in their component, given 2 x n ``edges``."""
    roots = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_local_components(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-priority node of its partition-local component."""
    endpoints = [
        np.stack((batch["a"].to_numpy(), batch["b"].to_numpy())) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = label_components(local_ids.reshape(2, -1), len(first_indices))
    yield pa.record_batch(
        {"node": nodes, "centre": nodes[roots], "priority": priorities[roots]}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for the bigint nodes in the edge list ``(a, b)``.

    The component ID is the ID of one of its nodes. Self-loops are ignored.
    """
    edges = stage(edges.filter("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    root_mappings = []
    while edge_count := edges.count():
        partitioned_edges = edges.repartition(-(-edge_count // edges_per_task))
        stars = stage(
            partitioned_edges.mapInArrow(
                partial(_contract_local_components, len(root_mappings)),
                "node long, centre long, priority long",
            )
        )
        root_mappings.append(
            stage(stars.groupBy("node").agg(expr("min_by(centre, priority) AS root")))
        )
        # A node has at most one star row per partition, and distinct() leaves one row per centre and adjacent root.
        root_edges = (
            stars.join(root_mappings[-1], "node")
            .selectExpr("root AS a", "centre AS node")
            .distinct()
        )
        contracted_edges = root_edges.join(root_mappings[-1], "node").filter(
            "a != root"
        )
        edges = stage(
            contracted_edges.selectExpr(
                "least(a, root) AS a", "greatest(a, root) AS b"
            ).distinct()
        )

    labels = (root_mappings.pop() if root_mappings else edges).toDF("node", "component")
    for root_mapping in reversed(root_mappings):
        joined = salted_join(
            root_mapping, labels.toDF("root", "component"), ["root"], "left"
        )
        # An unmatched root had no edges left after contraction, so it becomes the component ID.
        labels = stage(
            joined.selectExpr("node", "coalesce(component, root) AS component")
        )
    return labels
