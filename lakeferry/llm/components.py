"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join that neither adds edges nor collects adjacency lists, so
components can be of any size. A chain of n nodes converges in roughly O(log n) steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import fits_in_broadcast, lookup_join
from lakeferry.workspace import checkpoint_eagerly


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable node id.

    ``undirected_edges`` has the columns ``node`` and ``root``; either may hold the larger id.
    """
    directed_edges = undirected_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = checkpoint_eagerly(directed_edges.filter("node != root").distinct())
    can_broadcast = fits_in_broadcast(edges)
    while not _is_star_forest(edges):
        edges = checkpoint_eagerly(
            _small_star(_large_star(edges, can_broadcast), can_broadcast).distinct()
        )
    root_self_loops = edges.select("root", "root").distinct()
    return edges.union(root_self_loops).withColumnRenamed("root", "component")


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Redirect each edge to the minimum root of its current root, if there is one."""
    next_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, next_roots, ["root"], small=can_broadcast)
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = lookup_join(
        edges, _min_roots(edges), ["node"], "inner", small=can_broadcast
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    not_converged = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .count()
    )
