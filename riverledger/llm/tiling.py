"""Find connected members within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks of bounded weight. A task processes a *tile* of one or two blocks and
returns a spanning forest of its edges, so the output size scales with the number of members rather than pairs.

The first pass processes each block separately, along with a few anchors replicated to all blocks of the group.
Members connected to the group's most frequent root are marked *settled*: an edge between two of them cannot
change a component. The second pass compares the unsettled members with each other and with the settled ones.
This preserves connectivity and processes a very large group of near-duplicates in linear time.

If a group's members are similar but not connected, most stay unsettled and the number of tiles grows
quadratically. The caller can provide a function to split such groups into smaller ones instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.kernels.forests import TILE_KEYS
from riverledger.operators.salting import lookup_join

# Approximate number of members of an oversized group that are replicated to all of its blocks.
NUM_ANCHORS = 8

# Above this many open (unsettled) blocks, splitting a group shuffles less data than pairing its blocks.
MAX_OPEN_BLOCKS = 8


def _link_tiles(
    tiles: DataFrame, payload_cols: list[str], kernel: Callable, *sort_cols: Column
) -> DataFrame:
    return (
        tiles.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, F.desc("on_left"), *sort_cols, "node")
        .select(*TILE_KEYS, "on_left", "node", *payload_cols)
        .mapInArrow(kernel, "group long, node long, root long")
    )


def _assign_single_blocks(
    members: DataFrame, oversized_groups: LookupTable
) -> DataFrame:
    return (
        lookup_join(members, oversized_groups, "group", "left", "node")
        .fillna(1, ["blocks", "size"])
        .withColumn("anchor", F.expr(f"pmod(xxhash64(node), size) < {NUM_ANCHORS}"))
        .withColumn("own", F.expr("pmod(xxhash64(node, group), blocks)"))
        .withColumn(
            "left", F.expr("explode(if(anchor, sequence(0, blocks - 1), array(own)))")
        )
        .withColumns({"right": F.col("left"), "on_left": F.lit(True)})
    )


def _get_oversized_group_members(
    members: DataFrame, edges: DataFrame, oversized_groups: LookupTable
) -> DataFrame:
    """Return the members of oversized groups with a `settled` flag.

    The flag marks the members connected to the most frequent root, or the passive members if there are more of those.
    """
    root_counts = oversized_groups.rows.join(
        edges.groupBy("group", "root").count(), "group", "left"
    )
    top_roots = root_counts.groupBy("group").agg(
        F.expr("max(struct(count, root)).root AS root"),
        F.expr("max(n_passive) > coalesce(max(count), 0) AS mostly_passive"),
    )
    distinct_edges = edges.distinct().withColumn("tied", F.lit(True))
    return (
        lookup_join(members, LookupTable(top_roots), "group", spread="node")
        .join(distinct_edges, ["group", "node", "root"], "left")
        .withColumn(
            "settled",
            F.expr("if(mostly_passive, passive, tied IS TRUE OR node <=> root)"),
        )
    )


def _get_open_groups(flagged_members: DataFrame, capacity: int) -> LookupTable:
    """Return the groups that have unsettled members, with their open (unsettled) and settled block counts."""
    block_counts = flagged_members.groupBy("group").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {capacity}) AS open_blocks"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {capacity}) AS settled_blocks"),
    )
    return LookupTable(block_counts.filter("open_blocks > 0"))


def _build_block_pairs(
    flagged_members: DataFrame, open_groups: LookupTable
) -> DataFrame:
    """Build tiles that pair each open block with every block in its group. Open blocks are numbered first."""
    block_id_sql = "if(settled, open_blocks, 0) + pmod(xxhash64(node, group), if(settled, settled_blocks, open_blocks))"
    return (
        lookup_join(flagged_members, open_groups, "group", spread="node")
        .withColumn("own", F.expr(block_id_sql))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1))"
            ),
        )
        .selectExpr(
            "*",
            "least(own, other) AS left",
            "greatest(own, other) AS right",
            "own <= other AS on_left",
        )
    )


def build_spanning_edges(
    members: DataFrame,
    payload_cols: list[str],
    kernel: Callable,
    capacity: int,
    split_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return `node`-to-`root` edges with the same connected components as the full set of within-group edges.

    `members` has one row per `group` and `node`, with a positive `weight` and the `payload_cols` that the tile
    `kernel` reads. An optional `passive` column flags members that need not be compared with each other.
    `capacity` is the approximate total weight of a block.

    `split_groups` requires disjoint groups. It receives the members of groups that exceed `MAX_OPEN_BLOCKS` and
    returns the `group`, `node` and `passive` columns of smaller groups that cover all of their edges.
    """
    members = materialize(
        members
        if "passive" in members.columns
        else members.withColumn("passive", F.lit(False))
    )
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.count_if("passive").alias("n_passive"),
        F.ceil(F.sum("weight") / capacity).alias("blocks"),
    )
    oversized_groups = LookupTable(group_sizes.filter("blocks > 1"))
    edges = _link_tiles(
        _assign_single_blocks(members, oversized_groups),
        payload_cols,
        kernel,
        F.desc("anchor"),
    )
    if not oversized_groups.size:
        return edges

    edges = materialize(edges)
    flagged_members = _get_oversized_group_members(members, edges, oversized_groups)
    open_groups = _get_open_groups(flagged_members, capacity)
    needs_split = F.col("open_blocks") > MAX_OPEN_BLOCKS
    if (
        split_groups
        and (
            groups_to_split := LookupTable(
                open_groups.rows.filter(needs_split).select("group")
            )
        ).size
    ):
        members_to_split = lookup_join(
            members, groups_to_split, "group", spread="node"
        ).select("node", "weight", *payload_cols)
        edges = edges.unionByName(
            build_spanning_edges(
                split_groups(members_to_split).join(members_to_split, "node"),
                payload_cols,
                kernel,
                capacity,
            )
        )
        open_groups = LookupTable(open_groups.rows.filter(~needs_split))
    return (
        edges.unionByName(
            _link_tiles(
                _build_block_pairs(flagged_members, open_groups), payload_cols, kernel
            )
        )
        if open_groups.size
        else edges
    )
