"""Connected components: in-memory union-find for a bounded edge set, and a distributed version for the full graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.operators.lookup import lookup_join
from stayput.session import materialized


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the new ``roots`` (the minimum of each element's set)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's minimum, given edges to a smaller ``parent``.

    Each iteration hooks every node to its minimum parent, shortcuts it to its grandparent, and rewires the remaining
    edges to their endpoints' parents (Liu and Tarjan, 2019). Long paths halve per iteration, the edge count never
    grows, and high-degree nodes are aggregated or salted. Each iteration is materialized to the shared directory.
    """
    edges = materialized(edges.select("node", "parent").distinct())
    while True:
        min_parents = materialized(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        with_min_parent = lookup_join(
            edges.select("node", "parent"), min_parents, ["node"], "inner"
        )
        with_grandparent = lookup_join(
            with_min_parent, min_parents.toDF("parent", "above"), ["parent"]
        )
        src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        dst = F.coalesce("above", "parent")
        is_changed = (F.col("parent") != F.col("least")) | F.col("above").isNotNull()
        edges = materialized(
            with_grandparent.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .agg(F.bool_or(is_changed).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
