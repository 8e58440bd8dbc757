"""Connected components within groups, computed without materializing all pairs.

Members are compared in *tiles* of bounded size, and each tile emits only a spanning forest: one
edge per member. A group that fits in one tile takes a single pass. Larger groups take two:

1. The group is hash-partitioned into blocks, and a few *anchor* members are replicated to every
   block. Members connected to the best-connected anchor form the *core*, and do not need to be
   compared with each other.
2. The remaining *unconnected* members (flagged in the ``stray`` column) are compared with every
   block of the group, so no connection is missed.

A group of duplicates is entirely core, so it takes linear time, distributed across all tasks. With
many unconnected members the second pass would be quadratic, so such groups are regrouped first.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, lit, max_by, struct

from matchlake.operators.graph import connected_components
from matchlake.operators.joins import join_summary
from matchlake.session import staged

Comparison = Callable[[pa.Array], np.ndarray]
Step = Callable[[DataFrame], DataFrame]

# Expected number of anchors in a multi-block group.
_NUM_ANCHORS = 12

# A group is regrouped if its unconnected members fill more than this many blocks.
_MAX_UNCONNECTED_BLOCKS = 6


def components_within_groups(
    members: DataFrame, with_content: Step, compare: Comparison, regroup: Step
) -> DataFrame:
    """Return the ``component`` (minimum id) of each ``node`` with an edge in any of its groups.

    ``members`` has ``group``, ``doc_id`` and ``weight``, the fraction of a block the member fills.
    ``with_content`` adds the ``content`` for each ``doc_id`` to staged rows. ``compare`` takes a
    tile's contents and returns their symmetric adjacency matrix. ``regroup`` assigns staged ids a
    new ``group``, and must keep ids together if the edge between them matters.
    """

    def stage(df: DataFrame) -> DataFrame:
        return stack.enter_context(staged(df))

    def find_edges(members: DataFrame, allow_regroup: bool) -> DataFrame:
        assignments = stage(_assign_blocks(members))
        tile = expr("explode(if(anchor, sequence(0, blocks - 1), array(block)))")
        edges = stage(
            _build_spanning_forests(
                with_content(assignments).withColumn("tile", tile), compare
            )
        )
        unconnected = stage(_find_unconnected_members(assignments, edges))
        if unconnected.isEmpty():
            return edges
        unresolved = stage(_find_unresolved_groups(assignments, unconnected))
        is_oversized = col("stray_blocks") > _MAX_UNCONNECTED_BLOCKS
        if allow_regroup and not unresolved.filter(is_oversized).isEmpty():
            to_regroup = stage(
                unresolved.filter(is_oversized).select("doc_id", "weight").distinct()
            )
            edges = edges.union(
                find_edges(regroup(to_regroup).join(to_regroup, "doc_id"), False)
            )
            unresolved = unresolved.filter(~is_oversized)
        return edges.union(
            _build_spanning_forests(
                _build_unconnected_tiles(with_content(unresolved)), compare
            )
        )

    with ExitStack() as stack:
        edges = find_edges(members, allow_regroup=True).filter("doc_id != root")
        return connected_components(
            edges.selectExpr("doc_id AS source", "root AS target")
        )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``. A member whose id equals its group id is always an anchor."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight")).alias("blocks")
    )
    is_sampled = f"pmod(xxhash64(group, doc_id), size) < {_NUM_ANCHORS}"
    return join_summary(members, group_stats.filter("size > 1"), "group").selectExpr(
        "group",
        "doc_id",
        "weight",
        "blocks",
        "pmod(xxhash64(doc_id), blocks) AS block",
        f"blocks > 1 AND (doc_id = group OR {is_sampled}) AS anchor",
    )


def _find_unconnected_members(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return members of multi-block groups that the first pass did not connect to the core."""
    multi_block = assignments.filter("blocks > 1")
    edges = join_summary(
        edges, multi_block.select("group").distinct(), "group", "left_semi"
    )
    cores = edges.groupBy("group", "root").count()
    cores = cores.groupBy("group").agg(
        max_by("root", struct("count", "root")).alias("core")
    )
    core_members = join_summary(edges, cores, "group").filter("root = core")
    return multi_block.join(core_members, ["group", "doc_id"], "left_anti").select(
        "group", "doc_id"
    )


def _find_unresolved_groups(
    assignments: DataFrame, unconnected: DataFrame
) -> DataFrame:
    """Return all rows of groups with unconnected members, and how many blocks those members fill."""
    flagged = assignments.filter("blocks > 1").join(
        unconnected.withColumn("stray", lit(True)), ["group", "doc_id"], "left"
    )
    block_counts = flagged.groupBy("group").agg(
        expr("ceil(max(blocks) * (count(stray) / count(*))) AS stray_blocks")
    )
    return join_summary(flagged, block_counts.filter("stray_blocks > 0"), "group")


def _build_unconnected_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unconnected members with every block of their group."""
    member_tiles = (
        "transform(sequence(0, stray_blocks - 1), other -> other * blocks + block)"
    )
    first_tile = "pmod(xxhash64(doc_id, group), stray_blocks) * blocks"
    unconnected_tiles = (
        f"if(stray, sequence({first_tile}, {first_tile} + blocks - 1), array())"
    )
    return unresolved.withColumn(
        "tile", expr(f"explode(array_union({member_tiles}, {unconnected_tiles}))")
    )


def _build_spanning_forests(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Return the tree ``root`` of each member with an edge in its tile, preferring anchors as roots."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _rebatch_by_tile(batches):
            contents = batch["content"]
            roots = np.concatenate(
                [
                    start + _find_component_roots(compare(contents[start:end]))
                    for start, end in zip(starts, [*starts[1:], len(batch)])
                ]
            )
            forest = batch.select(["group", "doc_id"])
            forest = forest.append_column("root", batch["doc_id"].take(roots))
            yield forest.filter(np.bincount(roots)[roots] > 1)

    return (
        tiles.repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("anchor"), "doc_id")
        .select("group", "tile", "doc_id", "content")
        .mapInArrow(build_forests, "group bigint, doc_id bigint, root bigint")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile start offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group = rows["group"].to_numpy()
        tile = rows["tile"].to_numpy()
        boundaries = (
            np.flatnonzero((group[1:] != group[:-1]) | (tile[1:] != tile[:-1])) + 1
        )
        *starts, last_start = [0, *boundaries.tolist()]
        if starts:
            yield rows[:last_start], starts
        pending = [rows[last_start:]]
    for rows in pending:
        yield rows, [0]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable index for each node of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        new_roots = np.minimum(new_roots, roots)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
