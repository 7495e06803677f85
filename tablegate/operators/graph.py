"""Graph reachability over edge DataFrames. Each iteration is materialized to shared storage to avoid recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, greatest, least, lit

from tablegate.frames import materialize, union_all
from tablegate.joins import hot_keys, salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected, two-column edge list with the smallest node in its connected component.

    Returns ``node`` and ``root`` for every connected node that is not itself a root.

    A node's parent is its smallest lower-valued neighbour. Each iteration reconnects every node to its
    grandparent (pointer jumping) and moves all other edges to the parents of their endpoints. This preserves
    the components while roughly halving their depth, until each is a star. A star with no moved edge
    incident to its centre has converged and is excluded from later iterations.
    """
    initial_edges = edges_df.toDF("one", "other").selectExpr(
        "*", "true AS moved", "false AS finished"
    )
    edges = materialize(_canonicalize_edges(initial_edges), "links")
    converged_dfs = []
    while not edges.where("moved").isEmpty():
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, below)", "moved"
        )
        skewed_keys = hot_keys(endpoints, col("node"))
        high_parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        low_parents = (
            endpoints.groupBy("node")
            .agg(F.min("below"), bool_or("moved"))
            .toDF("low", "low_parent", "low_reached")
        )
        with_parents = salted_join(
            salted_join(edges, high_parents, "high", "inner", skewed_keys),
            low_parents,
            "low",
            "inner",
            skewed_keys,
        )
        rewired_edges = with_parents.selectExpr(
            "IF(low = high_parent, high, high_parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low <> high_parent OR low_parent IS NOT NULL AS moved",
            "NOT low_reached AS finished",
        )
        next_edges = materialize(_canonicalize_edges(rewired_edges), "links")
        converged_dfs.append(next_edges.where("finished"))
        edges = next_edges.where("NOT finished")
    return union_all([*converged_dfs, edges]).selectExpr("high AS node", "low AS root")


def shortest_distances(edges_df: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` in hops from each ``source`` to every other ``target`` reachable by directed edges.

    Uses breadth-first search. Each iteration extends only newly discovered pairs, so it terminates on cyclic graphs.
    """
    edges = materialize(
        edges_df.toDF("source", "target").where("source <> target").distinct(), "links"
    )
    frontiers = [edges.withColumn("distance", lit(1))]
    while not frontiers[-1].isEmpty():
        next_frontier = (
            frontiers[-1]
            .join(edges.toDF("target", "next"), "target")
            .selectExpr("source", "next AS target", "distance + 1 AS distance")
            .where("source <> target")
            .distinct()
            .join(union_all(frontiers), ["source", "target"], "left_anti")
        )
        frontiers.append(materialize(next_frontier, "links"))
    return union_all(frontiers)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its higher to its lower endpoint, and deduplicate."""
    return (
        edges.where("one <> other")
        .groupBy(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        .agg(bool_or("moved").alias("moved"), bool_and("finished").alias("finished"))
    )
