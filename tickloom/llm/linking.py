"""Spanning forests of an expensive pairwise relation within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks of bounded size, and a few of its members, the pivots, are replicated to
every block. Each block is processed in one task, which labels every member with the pivot or smallest member it is
connected to. This fully resolves single-block groups, and resolves groups whose members all match in linear time. In
any other group, the members outside the largest component (the *core*) are compared with all members, one pair of
blocks at a time, so no edge is missed. That step is quadratic, so the caller can supply its own linker for *large
groups*: those whose non-core members span several blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.llm.batches import group_offsets, rebatch_by_group
from tickloom.llm.steps import Materializer, num_blocks, broadcast_or_salted_join

#: Takes the items of a block and returns a predicate that tests one row against an array of other rows.
Relation = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
#: Returns edges between the members of large groups, given their ``id``, ``item`` and ``core`` (one id per group).
LargeGroupLinker = Callable[[DataFrame], DataFrame]

_NUM_PIVOTS = 8
#: A group is large if it has more than this many blocks outside its largest component.
_LARGE_GROUP_BLOCKS = 2


def find_spanning_edges(
    members: DataFrame,
    relation: Relation,
    block_rows: int,
    block_bytes: int,
    materialize: Materializer,
    large_group_linker: LargeGroupLinker | None = None,
) -> DataFrame:
    """Return edges between ids that span exactly the connected components of ``relation`` within each group.

    ``members`` must be materialized, with integer columns ``group`` and ``id`` and a binary or string ``item``. Rows
    with the same id count as one member. If ``large_group_linker`` is given, it produces the edges for large groups.
    """
    row_load = least(
        greatest(lit(1 / block_rows), octet_length("item") / block_bytes), lit(1.0)
    )
    members = members.withColumn("load", row_load)
    n_blocks = num_blocks(F.sum("load"), 1).alias("n_blocks")
    group_stats = materialize(
        members.groupBy("group").agg(
            count("*").alias("size"), F.min("id").alias("least"), n_blocks
        )
    )
    is_pivot = (col("id") == col("least")) | (
        pmod(xxhash64("id", "group"), col("size")) < _NUM_PIVOTS
    )
    block_ids = when(is_pivot, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array(_block("n_blocks"))
    )
    tiled_members = broadcast_or_salted_join(
        members, group_stats, ["group"], "size"
    ).select(
        "group",
        explode(block_ids).alias("tile"),
        is_pivot.alias("is_pivot"),
        col("id").alias("node"),
        "item",
    )
    components = materialize(_find_tile_components(tiled_members, relation))
    edges = components.select("node", "root")
    multi_block_groups = group_stats.filter(col("n_blocks") > 1).select("group", "size")
    if not multi_block_groups.isEmpty():
        edges = edges.union(
            materialize(
                _find_cross_block_edges(
                    members,
                    components,
                    multi_block_groups,
                    relation,
                    materialize,
                    large_group_linker,
                )
            )
        )
    return edges.filter(col("node") != col("root"))


def _find_cross_block_edges(
    members: DataFrame,
    components: DataFrame,
    multi_block_groups: DataFrame,
    relation: Relation,
    materialize: Materializer,
    large_group_linker: LargeGroupLinker | None,
) -> DataFrame:
    """Return edges between the per-block components of groups that span multiple blocks."""
    multi_block_components = broadcast_or_salted_join(
        components, multi_block_groups, ["group"], "size"
    )
    labels = materialize(
        multi_block_components.groupBy("group", col("node").alias("id")).agg(
            F.min("root").alias("node")
        )
    )
    members = materialize(members.join(labels, ["group", "id"]))
    component_stats = members.groupBy("group", "node").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    block_plans = component_stats.groupBy("group").agg(
        max_by("node", "load").alias("core"),
        num_blocks(F.max("load"), 1).alias("n_core"),
        num_blocks(F.sum("load") - F.max("load"), 1).alias("n_rest"),
        F.sum("size").alias("size"),
        count("*").alias("n_classes"),
    )
    block_plans = materialize(block_plans.filter(col("n_classes") > 1))
    is_large_group = col("n_rest") > _LARGE_GROUP_BLOCKS
    members_with_plan = broadcast_or_salted_join(
        members, block_plans, ["group"], "size"
    )
    if large_group_linker is None or block_plans.filter(is_large_group).isEmpty():
        return _compare_block_pairs(members_with_plan, relation)
    large_group_members = materialize(
        members_with_plan.filter(is_large_group).select("id", "item", "core")
    )
    return _compare_block_pairs(
        members_with_plan.filter(~is_large_group), relation
    ).union(large_group_linker(large_group_members))


def _compare_block_pairs(members_with_plan: DataFrame, relation: Relation) -> DataFrame:
    """Compare every pair of blocks within a group, except pairs in which both belong to the largest component."""
    in_core = col("node") == col("core")
    n_rest = col("n_rest")
    n_blocks = col("n_rest") + col("n_core")
    block_id = (
        when(in_core, n_rest + _block("n_core"))
        .otherwise(_block("n_rest"))
        .cast("long")
    )
    replicated = members_with_plan.withColumn(
        "other",
        explode(sequence(lit(0), when(in_core, n_rest).otherwise(n_blocks) - 1)),
    )
    tile_id = least(block_id, "other") * n_blocks + greatest(block_id, "other")
    components = _find_tile_components(
        replicated.select(
            "group", tile_id.alias("tile"), in_core.alias("is_pivot"), "node", "item"
        ),
        relation,
    )
    return (
        components.filter(col("node") != col("root")).select("node", "root").distinct()
    )


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("id", "item"), col(n_blocks_col)).cast("int")


def _find_tile_components(tiled_members: DataFrame, relation: Relation) -> DataFrame:
    tiles = tiled_members.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("is_pivot"), "node"
    )
    return tiles.mapInArrow(
        partial(_resolve_tiles, relation), "group long, node long, root long"
    )


def _resolve_tiles(
    relation: Relation, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["group", "tile"]):
        nodes, items = batch["node"].to_numpy(), batch["item"]
        tile_bounds = pairwise(group_offsets(batch, ["group", "tile"]).tolist())
        roots = [
            _find_component_roots(nodes[start:end], relation(items[start:end]))
            for start, end in tile_bounds
        ]
        yield pa.record_batch(
            {"group": batch["group"], "node": nodes, "root": np.concatenate(roots)}
        )


def _find_component_roots(
    nodes: np.ndarray, is_related: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the node of the first row in its connected component. Visited rows are not retested."""
    roots = nodes.copy()
    unvisited = np.arange(len(nodes))
    while unvisited.size > 1:
        root_row, unvisited = unvisited[0], unvisited[1:]
        frontier = [root_row]
        while frontier and unvisited.size:
            row = frontier.pop()
            is_neighbor = is_related(row, unvisited) | (nodes[unvisited] == nodes[row])
            roots[unvisited[is_neighbor]] = nodes[root_row]
            frontier += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
    return roots
