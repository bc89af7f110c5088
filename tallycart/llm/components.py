"""Distributed connected components, computed without collecting the edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.runtime import materialize


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to an equivalent star forest, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges from ``high`` to a smaller ``low``.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star. Neither step increases the edge count, and long chains shrink geometrically. A node's
    neighbours are only aggregated or joined, never collected, regardless of its degree.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Find minimum neighbours. Materialized, as Spark cannot split a skewed join that shares an aggregate's shuffle."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return materialize(min_neighbours.withColumnRenamed("high", join_key))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downwards)")
    degrees = endpoints.groupBy("node").agg(
        F.max("downwards").alias("downwards"), F.count("*").alias("degree")
    )
    return degrees.filter("downwards = 1 AND degree > 1").count() == 0
