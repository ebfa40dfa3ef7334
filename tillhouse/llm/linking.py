"""Find connected members of each group under a pairwise predicate, without materialising all pairs.

Each member is first compared with its group's leader. Two members that both match are connected through the leader
and need no comparison, so a group of duplicates costs one comparison per member, regardless of size. Unmatched members
are compared with the whole group in bounded-size tiles, and each tile emits only edges that merge separate components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_sorted_groups
from tillhouse.llm.frames import store, task_count
from tillhouse.operators.components import connected_components
from tillhouse.operators.layout import allow_skew_split

# Takes an array of payloads and returns a function from (index, candidate indices) to a boolean mask of matches.
PairPredicate = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node long, other long"


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all matching pairs within groups.

    ``members`` has integer ``group``, ``node`` and group ``leader`` columns, plus ``weight``, the fraction of a tile's
    side that the node may occupy. ``payloads`` has one row per ``node``, with the ``payload`` to compare.
    """

    @F.arrow_udf("boolean")
    def matches_leader(nodes: pa.Array, leaders: pa.Array) -> pa.Array:
        is_match = predicate(pa.concat_arrays([nodes, leaders]))
        return pa.array(
            [is_match(i, np.array([i + len(nodes)]))[0] for i in range(len(nodes))],
            pa.bool_(),
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = set()
        for tile in iter_sorted_groups(batches, "group", "row", "column"):
            edges.update(_find_tile_edges(tile, predicate))
            if len(edges) >= EDGES_PER_TASK // 10:
                yield _edges_to_batch(np.array(list(edges)))
                edges.clear()
        yield _edges_to_batch(np.array(list(edges)))

    leader_pairs = store(
        allow_skew_split(
            members.filter("node <> leader").select("node", "leader").distinct()
        )
        .join(payloads, "node")
        .join(
            payloads.selectExpr("node AS leader", "payload AS leader_payload"), "leader"
        )
        .select(
            "node",
            "leader",
            matches_leader("payload", "leader_payload").alias("passed"),
        )
    )
    unmatched = leader_pairs.filter("NOT passed").selectExpr(
        "node", "leader", "true AS stray"
    )
    tiles = _assign_tiles(
        store(
            members.join(unmatched, ["node", "leader"], "left").fillna({"stray": False})
        )
    )
    partitioned = tiles.join(payloads, "node").repartition("group", "row", "column")
    tile_edges = partitioned.sortWithinPartitions("group", "row", "column").mapInArrow(
        find_partition_edges, _EDGE_SCHEMA
    )
    return store(
        leader_pairs.filter("passed")
        .selectExpr("node", "leader AS other")
        .union(tile_edges)
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of materialised edges to its ``component``, identified by its root (smallest node).

    Each task first contracts ``links_per_task`` edges into stars, which avoids most of the cluster-wide iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            yield _edges_to_batch(_contract_to_stars(np.concatenate(edge_arrays)))

    partitioned = edges.repartition(task_count(edges.count(), links_per_task))
    return connected_components(
        partitioned.mapInArrow(contract_partition, _EDGE_SCHEMA), "node", "other"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split groups with unmatched nodes into tiles, each pairing an unmatched ``row`` block with a ``column`` block.

    Unmatched nodes fill a group's first blocks, matched nodes the rest. Groups of two are already compared and skipped.
    """
    block_counts = (
        members.groupBy("group")
        .agg(
            F.expr("cast(ceil(sum(if(stray, weight, 0))) AS int) AS stray_blocks"),
            F.expr("cast(ceil(sum(if(stray, 0, weight))) AS int) AS follower_blocks"),
            F.expr("count(*) AS size"),
        )
        .filter("stray_blocks > 0 AND size > 2")
    )
    block_expr = "if(stray, pmod(hash(node), stray_blocks), stray_blocks + pmod(hash(node), follower_blocks))"
    paired_blocks_expr = "sequence(0, stray_blocks - 1 + if(stray, follower_blocks, 0))"
    return (
        members.join(allow_skew_split(block_counts), "group")
        .selectExpr(
            "group",
            "node",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "group",
            "node",
            "block",
            "least(block, partner) AS row",
            "greatest(block, partner) AS column",
        )
    )


def _find_tile_edges(
    tile: pa.RecordBatch, predicate: PairPredicate
) -> Iterator[tuple[int, int]]:
    nodes, block, row, column = (
        tile[name].to_numpy() for name in ("node", "block", "row", "column")
    )
    is_match = predicate(tile["payload"])
    components = np.arange(len(nodes))
    is_candidate = block == column
    for i in np.flatnonzero(block == row):
        is_candidate[i] = False
        candidates = np.flatnonzero(is_candidate & (components != components[i]))
        matches = candidates[is_match(i, candidates)] if len(candidates) else candidates
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[i]
            yield from (
                (int(nodes[i]), other)
                for other in nodes[matches[first_indices]].tolist()
            )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    src, dst = node_indices.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return np.column_stack([nodes, nodes[root]])


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    src, dst = edges.astype(np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": src, "other": dst})
