"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.corpus import checkpoint
from shelfspark.operators.lookup import join_lookup

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node id of its ``component``, given edges as two long columns.

    Each task contracts its own partition of the edges. Local components that share a node across
    partitions are linked, and these links form the smaller graph for the next level. Each task emits
    a node only once, so even a high-degree node with a third of the edges never becomes a hot key.
    """
    edges = checkpoint(edges.toDF("a", "b"))
    parents_by_level = []
    for level in count():
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        labels = checkpoint(
            _partition_edges(edges, n_tasks, level).mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
        if n_tasks == 1:
            break
        parents = checkpoint(
            labels.groupBy("node").agg(F.min("component").alias("parent"))
        )
        parents_by_level.append(parents)
        links = labels.join(parents, "node").filter("component != parent")
        edges = checkpoint(links.selectExpr("component AS a", "parent AS b").distinct())

    for parents in reversed(parents_by_level):
        resolved = join_lookup(
            parents,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            spread_by=["node"],
        )
        labels = checkpoint(
            resolved.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node id of each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _partition_edges(edges: DataFrame, n_partitions: int, level: int) -> DataFrame:
    """Co-locate edges that share an endpoint, so that paths shrink by a constant factor at each level.

    The endpoint is chosen by a hash salted with the level. Range partitioning splits the edges of a
    high-degree node across as many partitions as needed.
    """
    if n_partitions == 1:
        return edges.coalesce(1)
    endpoint_hashes = [F.xxhash64(F.lit(level), column) for column in ("a", "b")]
    return edges.repartitionByRange(
        n_partitions, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, components = local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
