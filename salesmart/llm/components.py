"""Group near duplicates into connected components without materializing every link.

The similarity joins first merge identical rows into one ``node``. A task that compares two blocks
of nodes then emits one row per linked node rather than one per link. Each row holds the number of
rows the node links to and a ``root`` node in the same component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.session import stored

LINK_SUMMARY_DDL = "node long, root long, links long"


class NodeBlock(Protocol):
    """A block of nodes and the number of identical rows each node represents."""

    nodes: np.ndarray
    copies: np.ndarray


def _find_local_roots(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Map each node index below ``node_count`` to the smallest index in its connected component."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


Tile = tuple[slice, slice, np.ndarray]
"""A slice of the left block, a slice of the right block, and their boolean adjacency matrix."""


def _summary(left: NodeBlock, right: NodeBlock, tiles: Iterable[Tile]) -> np.ndarray:
    nodes = np.concatenate([left.nodes, right.nodes])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes))
    left_ids, right_ids = np.split(roots, [len(left.nodes)])
    for rows, columns, adjacency in (tile for tile in tiles if tile[2].any()):
        row_ids = left_ids[rows]
        col_ids = right_ids[columns]
        link_counts[row_ids] += adjacency @ (right.copies[columns] * 1.0)
        link_counts[col_ids] += (left.copies[rows] * 1.0) @ adjacency
        # Following one cross-component link per node at least halves the components left to merge,
        # so few links are traversed.
        while (
            cross_links := adjacency & (roots[row_ids, None] != roots[col_ids])
        ).any():
            row_mask = cross_links.any(axis=1)
            col_mask = cross_links.any(axis=0)
            src = np.concatenate(
                [row_ids[row_mask], row_ids[cross_links.argmax(axis=0)[col_mask]]]
            )
            dst = np.concatenate(
                [col_ids[cross_links.argmax(axis=1)[row_mask]], col_ids[col_mask]]
            )
            roots = _find_local_roots(roots[src], roots[dst], len(nodes))[roots]
    return np.stack([nodes, nodes[roots], link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def summarize_links(
    comparisons: Iterable[tuple[NodeBlock, NodeBlock, Iterable[Tile]]],
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINK_SUMMARY_DDL`` record batches from block pairs and their adjacency tiles."""
    for summaries in batched(starmap(_summary, comparisons), 64):
        columns = list(np.ascontiguousarray(np.hstack(summaries)))
        yield pa.record_batch(columns, ["node", "root", "links"])


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each node's parent to the smallest node reachable within its batch of edges.

    Edges must be sorted by node. The last node's edges may continue in the next batch, so its
    contracted edge is carried over to that batch.
    """
    carryover = np.zeros((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [carryover, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = nodes[_find_local_roots(*node_indices.reshape(2, -1), len(nodes))]
        is_last = nodes == edges[0, -1]
        carryover = np.stack([nodes[is_last], roots[is_last]])
        should_emit = (nodes != roots) & ~is_last
        yield pa.record_batch(
            {"node": nodes[should_emit], "parent": roots[should_emit]}
        )
    yield pa.record_batch(list(carryover), ["node", "parent"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    as_child = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    as_parent = edges.select("parent", F.lit(0), F.lit(1))
    roles = (
        as_child.union(as_parent)
        .groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("n"))
    )
    return roles.where(F.col("n") > 1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Each ``node`` is labelled with the smallest node in its component, as ``component``. That
    smallest node itself has no output row. Each iteration redirects edges from a parent to the
    parent's smallest parent, and then merges the parents of each node. These are the large-star and
    small-star steps of Kiveris et al. (2014), so long chains converge in few iterations. Edges are
    partitioned by their larger endpoint to avoid skew: the members of a large component are never
    all shuffled to their root's task.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = edges.where(F.col("node") != F.col("parent")).distinct()
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = stored(
            by_node.mapInArrow(_contract_to_stars, "node long, parent long"),
            "component-edges",
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        parent = F.coalesce("grandparent", "parent").alias("parent")
        edges = lookup_join(edges, grandparents, "parent").select("node", parent)


def row_sort_key(identifier: Column, *tie_breakers: Column | str) -> Column:
    """Build a struct that sorts by ``id``, nulls last, so its minimum is a group's first row."""
    return F.struct(
        identifier.isNull().alias("unnamed"), identifier.alias("id"), *tie_breakers
    )


def group_nodes(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each node (``key``) with its ``n_links`` and the ``first`` row of its component.

    Args:
        nodes: A materialized table of each ``node``, its row count (``copies``) and the sort key
            of its ``first`` row.
        summaries: The output of ``summarize_links`` for all comparisons, each link counted once.
    """
    summaries = stored(summaries, "link-summaries")
    linked = stored(
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(summaries.select("node", "root")), "node", "left")
        .join(nodes.select("node", "first"), "node")
        .withColumn("component", F.coalesce("component", "node")),
        "linked-nodes",
    )
    first_rows = linked.groupBy("component").agg(F.min("first").alias("first_of_group"))
    return nodes.join(
        lookup_join(linked.drop("first"), first_rows, "component"), "node", "left"
    ).select(
        F.col("node").alias("key"),
        F.coalesce("first_of_group", "first").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
