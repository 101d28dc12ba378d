"""Connected components of a graph of any size and diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.skew import lookup_join
from wickline.session import materialize

_EDGES_PER_TASK = 2_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into the union-find array ``roots``, which maps each node to its component's lowest index."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _label_in_memory(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    roots = np.arange(len(endpoints.dictionary))
    union_edges(roots, *np.split(endpoints.indices.to_numpy(), 2))
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` linked by an edge (``a``, ``b``) with a representative node of its ``component``.

    The graph is contracted until it fits in one task: a hash selects half of the nodes as hubs, and
    each non-hub node adjacent to a hub merges into one. Both chains and stars shrink by a constant
    fraction in each iteration.
    """
    hub_mappings = []
    while True:
        canonical_edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        if edges.count() <= edges_per_task:
            break
        hub_mappings.append(
            materialize(_map_nodes_to_hubs(edges, seed=len(hub_mappings)))
        )
        for endpoint_col, other_col in (("a", "b"), ("b", "a")):
            edges_with_hubs = lookup_join(
                edges,
                hub_mappings[-1].toDF(endpoint_col, "hub"),
                endpoint_col,
                spread_by=other_col,
                how="left",
            )
            edges = edges_with_hubs.selectExpr(
                f"coalesce(hub, {endpoint_col}) AS {endpoint_col}", other_col
            )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy().applyInArrow(
        _label_in_memory, f"node {node_type}, component {node_type}"
    )
    for hub_mapping in reversed(hub_mappings):
        labels = materialize(labels)
        members = hub_mapping.union(hub_mapping.select("hub", "hub").distinct())
        propagated_labels = lookup_join(
            members,
            labels.toDF("hub", "component"),
            "hub",
            spread_by="node",
            how="left",
        )
        labels = labels.union(
            propagated_labels.selectExpr("node", "coalesce(component, hub)")
        ).distinct()
    return labels


def _map_nodes_to_hubs(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, hub)")
        .where(f"xxhash64(node, {seed}) < 0 AND xxhash64(hub, {seed}) >= 0")
        .groupBy("node")
        .agg(F.min("hub").alias("hub"))
    )
