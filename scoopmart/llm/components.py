"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from scoopmart.llm.frames import skew_join, map_groups
from scoopmart.workspace import checkpoint

EDGE_SCHEMA = "node long, parent long"


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. ``roots`` maps each index to the smallest in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that links each node to the smallest node in its component."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    merge_roots(roots, node_idx[: len(left)], node_idx[len(left) :])
    parents = nodes[roots]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component_id``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Each iteration contracts the edges
    within a task and then redirects every edge to its grandparent (pointer jumping), so the number
    of iterations is logarithmic in the longest path. A node gets at most one edge per batch, and
    high-degree parents are broadcast, so no component has to be collected in a single task.
    """
    while True:
        edges = checkpoint(
            map_groups(edges.distinct(), ["node"], _contract_edges, EDGE_SCHEMA)
        )
        node_stats = checkpoint(_compute_node_stats(edges))
        if node_stats.filter("unsettled").isEmpty():
            return node_stats.select(
                "node", coalesce("lowest", "node").alias("component_id")
            )
        parents = node_stats.select(
            col("node").alias("parent"), "lowest", "uses"
        ).filter("uses > 0")
        edges = skew_join(edges, parents, "parent").select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def _contract_edges(batch: pa.RecordBatch, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield build_spanning_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's smallest parent and child count. Roots and their leaves are converged."""
    as_child = struct("node", "parent")
    as_parent = struct(
        col("parent").alias("node"), lit(None).cast("long").alias("parent")
    )
    num_children = count_if(col("parent").isNull())
    has_single_parent = F.min("parent") == F.max("parent")
    return (
        edges.select(inline(array(as_child, as_parent)))
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            num_children.alias("uses"),
            ((count("parent") > 0) & ((num_children > 0) | ~has_single_parent)).alias(
                "unsettled"
            ),
        )
    )
