"""Connected components: in-memory union-find and a distributed algorithm over DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.joins import salted_join
from paysift.runtime import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each index pair; ``roots`` maps an index to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left = left[disjoint]
        right = right[disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a root is its component's smallest node.

    ``input_edges`` has the integer columns ``node`` and ``other``. Edges are directed toward the
    smaller node. Each iteration links a node's parents to its minimum parent and then applies
    pointer jumping, so the number of iterations is logarithmic in the longest path. Every iteration
    is materialized in the shared directory.
    """
    directed = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    edges = materialize(directed.filter("node != parent").distinct())
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("least"), F.count("*").alias("parents")
            )
        )
        if _is_star_forest(min_parents):
            return min_parents.selectExpr("node", "least AS root")
        relinked = salted_join(edges, min_parents, ["node"], "inner").selectExpr(
            "IF(parent = least, node, parent) AS node", "least AS parent"
        )
        grandparents = min_parents.selectExpr("node AS parent", "least AS grandparent")
        joined = salted_join(relinked, grandparents, ["parent"], like=edges)
        edges = materialize(
            joined.selectExpr(
                "node", "coalesce(grandparent, parent) AS parent"
            ).distinct()
        )


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum per component. ``nodes`` has one row per ``node``."""
    roots = component_roots(edges)
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    min_values = with_roots.groupBy("root").agg(F.min(column).alias(column))
    return salted_join(with_roots.drop(column), min_values, ["root"], "inner").drop(
        "root"
    )


def _is_star_forest(min_parents: DataFrame) -> bool:
    """Check that every node has a single parent and that every parent is a root."""
    parents = min_parents.selectExpr("least AS node", "true AS has_children").distinct()
    return (
        min_parents.join(parents, "node", "left")
        .filter("parents > 1 OR has_children")
        .count()
        == 0
    )
