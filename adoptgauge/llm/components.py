"""Connected components, computed on a distributed edge table or in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from adoptgauge.llm.corpus import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `node` to a smaller `root`, map each node to the minimum node of its component.

    The minimum node itself has no row. Each iteration links a node to its grandparent and moves its other edges to
    its parent, its smallest neighbour (Liu and Tarjan, 2019), so the iteration count is logarithmic in component size.
    Adjacency lists are never collected: a high-degree node only needs a min aggregate and a join that Spark can split.
    """
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")),
            "component_parents",
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        endpoints = (
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("beyond", "root"),
        )
        updated = joined.groupBy(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        updated = updated.agg(
            F.max(~is_parent_edge | col("beyond").isNotNull()).alias("moved")
        ).filter("node != root")
        edges = materialize(updated, "component_edges")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def find_local_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node in the connected component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
