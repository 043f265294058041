"""Connected components of a graph, computed by iterative contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from adrank.llm.frames import join_aggregate, store
from adrank.llm.tasks import Batches, map_batches

# Once the graph has contracted to this many edges (4 MB), a single task finishes it.
EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest id in its component.

    In each round, every node merges into the neighbour with the lowest random priority, and the
    resulting clusters become the next round's nodes (Łącki, Mirrokni and Włodarczyk, 2018). The
    graph shrinks by a constant factor per round, even if it is a chain, and no adjacency list is
    ever collected.
    """
    levels = []
    edges = _normalize_edges(edges)
    while edges.count() > edges_per_task:
        clusters = store(_assign_clusters(edges, seed=len(levels)), "clusters")
        levels.append(clusters)
        for endpoint in ("a", "b"):
            edges = edges.join(clusters.toDF(endpoint, "moved"), endpoint).withColumn(
                endpoint, col("moved")
            )
            edges = edges.drop("moved")
        edges = _normalize_edges(edges)
    labels = store(
        map_batches(edges.coalesce(1), _label_components, "node long, component long"),
        "components",
    )
    for clusters in reversed(levels):
        merged = clusters.join(labels.toDF("cluster", "component"), "cluster", "left")
        component = coalesce("component", "cluster").alias("component")
        labels = store(merged.select("node", component), "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return store(ordered.filter(col("a") != col("b")).distinct(), "links")


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` to a ``cluster``, identified by the cluster's smallest node id."""
    pairs = [
        struct(col(node).alias("node"), col(neighbour).alias("hub"))
        for node in ("a", "b")
        for neighbour in ("a", "b")
    ]
    assignments = (
        edges.select(inline(array(*pairs))).groupBy("node")
        # Hashing a single long is one-to-one, so the hash also identifies the neighbour.
        .agg(F.min(xxhash64(lit(seed), "hub")).alias("hub"))
    )
    cluster_ids = assignments.groupBy("hub").agg(F.min("node").alias("cluster"))
    return join_aggregate(assignments, cluster_ids, "hub").select("node", "cluster")


def _label_components(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.unite(*endpoints.reshape(2, -1))
        yield nodes, nodes[union_find.roots()]


class UnionFind:
    """Vectorised union-find over 0 to ``size`` - 1. Each set's root is its smallest element."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(np.stack([left, right]))
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        parents = self._parent[nodes]
        while not np.array_equal(grandparents := self._parent[parents], parents):
            self._parent[nodes] = parents = grandparents
        return grandparents
