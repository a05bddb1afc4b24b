"""Distributed connected components using union-find, for any number of edges."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from foldwise.functions.hashing import mix64
from foldwise.functions.numeric import hash_bucket
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.limits import TASK_ROWS
from foldwise.runtime.scratch import MaterializedTable, materialize


def connected_components(edges: MaterializedTable, level: int = 0) -> MaterializedTable:
    """Return ``id`` and ``component`` (smallest reachable id) for each node of edges ``(a, b)``.

    Tasks run union-find on bounded partitions of the edges, so a huge component does not become a
    hot key. Each node is then contracted into one of its local roots, and the contracted graph is
    solved recursively. Roots are chosen at random, which shrinks even a long chain by a constant
    fraction per level.
    """
    num_partitions = math.ceil(edges.rows / TASK_ROWS.of(edges.frame.sparkSession))
    if num_partitions <= 1:
        return materialize(
            _find_local_roots(edges.frame, 1, seed=None).selectExpr(
                "id", "root AS component"
            )
        )

    local_roots = materialize(
        _find_local_roots(edges.frame, num_partitions, seed=level)
    )
    supernodes = materialize(
        local_roots.frame.groupBy("id").agg(min_by("root", "priority").alias("hub"))
    )
    labels = materialize(
        supernodes.frame.groupBy("hub").agg(F.min("id").alias("component"))
    )
    node_labels = materialize(
        lookup_join(supernodes.frame, labels, ["hub"], "id").drop("hub")
    )

    endpoints = relabel_with_components(
        relabel_with_components(local_roots.frame, "id", node_labels),
        "root",
        node_labels,
    )
    contracted_edges = endpoints.select(
        least("id", "root").alias("a"), greatest("id", "root").alias("b")
    )
    contracted_components = connected_components(
        materialize(contracted_edges.filter("a < b").distinct()), level + 1
    )
    components = materialize(
        relabel_with_components(node_labels.frame, "component", contracted_components)
    )
    for table in (local_roots, supernodes, labels, node_labels, contracted_components):
        table.release()
    return components


def relabel_with_components(
    df: DataFrame, column: str, components: MaterializedTable
) -> DataFrame:
    """Replace the ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    labels = components.frame.select(
        col("id").alias(column), col("component").alias("_label")
    )
    joined = lookup_join(df, components.view(labels), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def union_find(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node in the component of each node in ``range(num_nodes)``."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def _find_local_roots(
    edges: DataFrame, num_partitions: int, seed: int | None
) -> DataFrame:
    """Find each node's root per partition: the smallest id, or a random node if ``seed`` is set."""

    def find_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        keys = (
            endpoints
            if seed is None
            else mix64(endpoints.view(np.uint64) + seed).view(np.int64)
        )
        priorities, first_indices, nodes = np.unique(
            keys, return_index=True, return_inverse=True
        )
        roots = union_find(len(first_indices), zip(*nodes.reshape(2, -1).tolist()))
        ids = endpoints[first_indices]
        return pa.table({"id": ids, "root": ids[roots], "priority": priorities[roots]})

    grouped = distribute_groups(
        edges.withColumn("share", hash_bucket(num_partitions, "a", "b")),
        ["share"],
        num_partitions,
    )
    return grouped.applyInArrow(find_roots, "id long, root long, priority long")
