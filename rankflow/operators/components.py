"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in roughly log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.joins import join_aggregate
from rankflow.runtime import materialize_with_metric


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the minimum node of its connected component.

    Expects (node, parent) edges with parent < node. Root nodes have no row of their own.
    """
    edges, changed = materialize_with_metric(
        edges.select("node", "parent").distinct(), F.count("*")
    )
    while changed:
        edges, changed = materialize_with_metric(
            _small_star(_large_star(edges)), F.bool_or("moved")
        )
    return edges.select("node", F.col("parent").alias("root"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_aggregate(edges, grandparents, "parent").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    is_non_min_parent = F.col("parent") != F.col("least")
    return (
        join_aggregate(edges, _get_min_parents(edges), "node")
        .groupBy(
            F.when(is_non_min_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("parent"),
        )
        .agg(F.bool_or(F.col("moved") | is_non_min_parent).alias("moved"))
    )
