"""Connected components: distributed joins for graphs of any size, and in-memory union-find within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.runtime.scratch import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column numeric edge list to ``root``, the smallest id in its component.

    Roots are omitted from the output. In each iteration a node hooks onto its smallest neighbour,
    pointer-jumps to that neighbour's smallest, and moves its other edges to these parents, until every
    component is a star. Path lengths halve per iteration. Edges of high-degree nodes are aggregated
    map-side, and skew join handling splits their join partitions.
    """
    edges = _materialize_edges(edge_list, *map(F.col, edge_list.columns), F.lit(True))
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        edges = _materialize_edges(
            joined,
            F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")),
            F.coalesce("grandparent", "parent"),
            ~is_min_parent | F.col("grandparent").isNotNull(),
        )
    return edges.select("node", F.col("parent").alias("root"))


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return store(
        df.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.bool_or(changed).alias("moved")),
        "edges",
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. ``roots`` maps each node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
