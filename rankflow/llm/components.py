"""Connected components over groups of exact duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.components import find_connected_components
from rankflow.operators.joins import join_aggregate


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's edges to (node, smallest reachable node) pairs, at most one per node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def with_component_ids(duplicate_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum node and least_id in each group's component.

    Groups have columns (node, least_id). Edges are (node, parent) with parent < node.
    """
    roots = find_connected_components(edges)
    members = roots.union(roots.select("root", "root").distinct())
    component_ids = (
        members.join(duplicate_groups.select("node", "least_id"), "node")
        .groupBy("root")
        .agg(F.min("least_id").alias("component_id"))
    )
    labeled_nodes = join_aggregate(members, component_ids, "root", "inner")
    return duplicate_groups.join(labeled_nodes, "node", "left").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "component_id": F.coalesce("component_id", "least_id"),
        }
    )
