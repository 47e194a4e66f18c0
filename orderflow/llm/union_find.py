"""Distributed union-find: build a spanning forest per bounded partition of edges, then merge forests iteratively."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import hash_uint64
from orderflow.llm.frames import store
from orderflow.operators.skew import salted_join

EDGES_PER_TASK = 500_000


def union_edges(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on edges between 64-bit nodes, and return the distinct nodes and their roots.

    A set's root is its node with the smallest hashed priority, so the choice is independent of node order.
    """
    endpoints = np.concatenate([src, dst])
    _, first_indices, inverse = np.unique(
        _compute_node_priorities(endpoints, seed),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    src, dst = np.split(inverse, 2)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return nodes, nodes[parents]


def _compute_node_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    return hash_uint64(nodes.view(np.uint64) + np.uint64(seed << 48)).view(np.int64)


def _build_spanning_forest(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        nodes, roots = union_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(partition).columns),
            seed,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": roots,
                "draw": _compute_node_priorities(roots, seed),
            }
        )


def find_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of ``edges`` (two non-null long columns) with its ``component``, a representative node.

    Edges are hash-partitioned to about ``links_per_task`` per task, so high-degree nodes cause no skew.
    A node seen by several tasks is assigned the root with the smallest priority (``draw``), and its other roots
    are linked to that one. These edges form a graph that is smaller by a constant factor, even for long chains,
    and iteration stops when the remainder fits in one task. Duplicate edges and self-loops are allowed.
    """
    edges = store(edges.toDF("a", "b"), "links")
    parent_dfs = []
    while True:
        num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
        # Use each seed for two passes: a star finds its minimum node in one, and all nodes attach to it in the next.
        build_forest = partial(_build_spanning_forest, len(parent_dfs) // 2)
        partitioned = (
            edges.repartition(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        forests = store(
            partitioned.mapInArrow(build_forest, "node long, root long, draw long"),
            "forests",
        )
        if num_tasks == 1:
            break
        parent_dfs.append(
            store(
                forests.groupBy("node").agg(
                    F.min_by("root", "draw").alias("component")
                ),
                "parents",
            )
        )
        cross_edges = forests.join(parent_dfs[-1], "node").filter("root != component")
        edges = store(
            cross_edges.selectExpr("root AS a", "component AS b").distinct(), "links"
        )

    labels = forests.selectExpr("node", "root AS component")
    for parents in reversed(parent_dfs):
        joined = salted_join(
            parents, labels.toDF("component", "root"), ["component"], "left"
        )
        labels = store(
            joined.selectExpr("node", "coalesce(root, component) AS component"),
            "components",
        )
    return labels
