"""Compute connectivity within groups of any size without materialising all pairs.

Each task processes tiles: one or two blocks of a group, each of bounded weight. It traverses the
graph from one member at a time, compares only against unvisited members, and emits one edge for
each member it reaches.

Groups with multiple blocks take two passes. The first replicates a few anchor members to every
block, which connects a cluster of near-duplicates at linear cost. The second compares only the
members outside the group's largest component against the other blocks. Every pair is therefore
either compared or already connected.

A member of many groups or tiles gets an edge in each, usually to a different root. These edges are
compacted before being returned, so each component produces about one edge per member.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.operators.joins import lookup_join
from lakeferry.session import parallelism
from lakeferry.workspace import checkpoint_eagerly

# Takes a tile's payloads and returns a function: (member index, candidate indices) -> neighbour mask.
Neighbours = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

# Smaller blocks reduce task skew, but replicate each member to more tiles.
_BLOCK_WEIGHT_RANGE = 32
_MEMBERS_PER_ANCHOR = 32
_EDGES_PER_BATCH = 10_000


def link_within_groups(
    members: DataFrame, neighbours: Neighbours, weight: Column, max_block_weight: int
) -> DataFrame:
    """Return ``node`` to ``root`` edges with the same connectivity as the links within groups.

    ``members`` has columns ``group``, ``node`` and ``payload``, and is scanned several times. The
    target block weight is roughly the total weight per task, capped at ``max_block_weight``.
    """
    task_weight = (members.agg(F.sum(weight)).first()[0] or 0) / parallelism(
        members.sparkSession
    )
    block_weight = min(
        max(task_weight, max_block_weight / _BLOCK_WEIGHT_RANGE), max_block_weight
    )
    blocks_needed = F.least(F.ceil(F.sum(weight) / block_weight), F.count("*"))
    large_groups = checkpoint_eagerly(
        members.groupBy("group").agg(blocks_needed.alias("blocks")).filter("blocks > 1")
    )
    if not large_groups.count():
        return _compact_edges(
            _link_tiles(members.withColumn("tile", F.lit(0)), neighbours)
        )

    num_blocks = fill_null("blocks", 1)
    is_anchor = (
        F.pmod(F.xxhash64("node", "group"), num_blocks * _MEMBERS_PER_ANCHOR) == 0
    )
    tiles = F.when(is_anchor, _below(num_blocks)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    members_with_blocks = lookup_join(members, large_groups, ["group"])
    tiled_members = members_with_blocks.withColumn("tile", F.explode(tiles))
    first_pass_edges = checkpoint_eagerly(
        _link_tiles(tiled_members, neighbours, is_anchor)
    )

    largest_components = checkpoint_eagerly(
        _largest_components(
            lookup_join(first_pass_edges, large_groups, ["group"], "semi")
        )
    )
    flagged_members = lookup_join(
        members_with_blocks.filter("blocks > 1"), largest_components, ["group", "node"]
    )
    is_unresolved = F.col("settled").isNull()
    unresolved_groups = checkpoint_eagerly(
        flagged_members.filter(is_unresolved)
        .groupBy("group")
        .agg(blocks_needed.alias("loose_blocks"))
    )
    candidates = lookup_join(flagged_members, unresolved_groups, ["group"], "inner")
    second_pass_edges = _link_tiles(
        candidates.withColumn("tile", F.explode(_crossing_tiles(is_unresolved))),
        neighbours,
    )
    return _compact_edges(first_pass_edges.union(second_pass_edges))


def _below(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _largest_components(edges: DataFrame) -> DataFrame:
    """Return the members that share each group's most frequent root, flagged as ``settled``."""
    sizes = edges.groupBy("group", "root").count()
    roots = sizes.groupBy("group").agg(
        F.max_by("root", F.struct("count", "root")).alias("root")
    )
    component_edges = lookup_join(
        edges, checkpoint_eagerly(roots), ["group", "root"], "semi"
    )
    nodes = component_edges.select(
        "group", F.explode(F.array("node", "root")).alias("node")
    )
    return nodes.distinct().withColumn("settled", F.lit(True))


def _crossing_tiles(is_unresolved: Column) -> Column:
    """Return a member's tile ids in the grid of unresolved-member blocks by all-member blocks."""
    num_rows = F.col("loose_blocks")
    num_cols = F.col("blocks")
    column_tiles = F.transform(
        _below(num_rows), lambda row: row * num_cols + _assign_block(num_cols)
    )
    row_tiles = F.transform(
        _below(num_cols), lambda col: _assign_block(num_rows) * num_cols + col
    )
    return F.when(is_unresolved, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )


def _link_tiles(
    members: DataFrame, neighbours: Neighbours, *priority_flags: Column
) -> DataFrame:
    """Return ``group``, ``node``, ``root`` edges per tile, preferring flagged members as roots."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(values.to_numpy(zero_copy_only=False) for values in batch.columns)
            )
        )
        edges = []
        for (group, _), tile_rows in groupby(rows, key=lambda row: row[:2]):
            _, _, nodes, payloads = zip(*tile_rows)
            if len(nodes) > 1:
                forest = _spanning_forest(len(nodes), neighbours(payloads))
                edges.extend(
                    (group, nodes[member], nodes[root]) for member, root in forest
                )
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_record_batch(edges)
                edges = []
        if edges:
            yield _to_record_batch(edges)

    # Comparisons are expensive relative to data size, so Spark must not coalesce the partitions.
    return (
        members.repartition(parallelism(members.sparkSession), "group", "tile")
        .sortWithinPartitions(
            "group", "tile", *(flag.desc() for flag in priority_flags), "node"
        )
        .select("group", "tile", "node", "payload")
        .mapInArrow(link_partition, "group long, node long, root long")
    )


def _to_record_batch(edges: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).T), names=["group", "node", "root"]
    )


def _spanning_forest(
    num_members: int, get_neighbour_mask: Callable
) -> Iterator[tuple[int, int]]:
    """Yield each non-root member with its root, the first member of its connected component."""
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = get_neighbour_mask(frontier.pop(), unvisited)
            discovered, unvisited = (
                unvisited[is_neighbour].tolist(),
                unvisited[~is_neighbour],
            )
            frontier.extend(discovered)
            yield from ((member, root) for member in discovered)


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Reduce each batch of ``edges`` to star graphs while preserving connectivity.

    Partitioning by node lets a node's roots be merged, while a root's edges stay distributed.
    """

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.stack([values.to_numpy() for values in batch.columns])
            yield pa.record_batch(_reduce_to_stars(endpoints), names=["node", "root"])

    return (
        edges.select("node", "root")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compact_partition, "node long, root long")
        .distinct()
    )


def _reduce_to_stars(endpoints: np.ndarray) -> list[np.ndarray]:
    """Return the non-root nodes of a 2 x N edge array and the minimum node of each one's component."""
    nodes, indices = np.unique(endpoints.ravel(), return_inverse=True)
    indices = indices.reshape(endpoints.shape)
    parents = np.arange(len(nodes))
    while (indices[0] != indices[1]).any():
        np.minimum.at(parents, indices.max(axis=0), indices.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        indices = parents[indices]
    roots = nodes[parents]
    return [nodes[nodes != roots], roots[nodes != roots]]
