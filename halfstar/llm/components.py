"""Distributed connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize, materialize_and_measure, release


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges to a task-local union-find, updating ``roots`` in place to each component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node, ``root``. Edges must satisfy ``node > parent``.

    The iteration count is roughly logarithmic in the longest path. Each iteration uses a pre-aggregated minimum
    and a salted join to avoid skew from high-degree nodes, and is materialized before the next one starts.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        min_parents = aggregate(
            edges, ["node"], root="min(parent)", n_parents="count(*)"
        )
        materialized, multi_parent_metrics = materialize_and_measure(
            min_parents, n="count_if(n_parents > 1)"
        )
        min_parents = materialized.drop("n_parents")
        star_edges = min_parents.toDF("node", "parent")
        if multi_parent_metrics["n"]:
            other_parents = lookup_join(edges, min_parents, "node", "inner").filter(
                "parent != root"
            )
            star_edges = star_edges.union(other_parents.select("parent", "root"))
        with_roots = lookup_join(
            star_edges, min_parents.toDF("parent", "root"), "parent"
        )
        reparented = with_roots.selectExpr(
            "node", "coalesce(root, parent) AS parent", "root IS NOT NULL AS moved"
        )
        deduplicated = aggregate(reparented, ["node", "parent"], moved="any(moved)")
        next_edges, moved_metrics = materialize_and_measure(
            deduplicated, n="count_if(moved)"
        )
        if not multi_parent_metrics["n"] and not moved_metrics["n"]:
            release(edges, next_edges)
            return min_parents
        release(edges, materialized)
        edges = next_edges
