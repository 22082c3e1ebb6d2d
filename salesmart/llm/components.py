"""Connected components of an edge list, using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Adjacency lists are never collected: each step is a partial min aggregation and a join that Spark
can split across tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.runtime import Workspace
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's lowest index."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def min_label_per_set(labels: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the minimum label in each element's set."""
    min_labels = labels.copy()
    np.minimum.at(min_labels, roots, labels)
    return min_labels[roots]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_dimension(edges, _min_neighbours(edges), "high")
    return joined.select(*alias_columns(high=new_high, low=F.col("least"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(is_high=F.max("is_high"), edges=F.count("*"))
    )
    return degrees.filter("is_high = 1 AND edges > 1").count() == 0


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``component_id``, its minimum reachable id.

    The minimum node of each component is omitted. Edges with a null endpoint are ignored.
    """
    ordered_endpoints = alias_columns(high=F.greatest("a", "b"), low=F.least("a", "b"))
    edges = work.store(links.filter("a != b").select(*ordered_endpoints).distinct())
    while not _is_star_forest(edges):
        edges = work.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")


def with_component_id(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` by joining on ``key``, defaulting to the key itself when unmatched."""
    joined = join_dimension(df, components.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))
