"""Graph operations on the river network, modeled as a forest of drainage trees of any size and depth.

A river drains into its `downstream_id` if that is a river in the same region; otherwise it is an
outlet. Rivers on or upstream of a cycle never reach an outlet. `check_links` flags them and the other
functions exclude them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize
from riverledger.operators import paths
from riverledger.operators.running import with_running_aggregate
from riverledger.operators.salting import salted_join

# Number of hash buckets (window partitions) used to order the tributaries of one river.
SIBLING_BUCKETS = 256

# Number of positions per window partition when computing running totals over a region.
POSITION_BUCKET = 2**16


def with_links(network: DataFrame) -> DataFrame:
    """Replace `downstream_id` with `link_type` and `next_id`, which is null for outlets."""
    targets = network.selectExpr("river_id AS target_id", "vpu AS target_vpu")
    # Rivers marked as outlets join on their own ID to avoid skew from a shared join key.
    return (
        network.join(
            targets,
            F.expr("coalesce(nullif(downstream_id, -1), river_id) = target_id"),
            "left",
        )
        .withColumn(
            "link_type",
            F.expr(
                """CASE WHEN downstream_id IS NULL OR downstream_id = -1 THEN 'outlet'
                        WHEN target_id IS NULL THEN 'unknown'
                        WHEN target_vpu != vpu THEN 'other_region' ELSE 'inside' END"""
            ),
        )
        .withColumn("next_id", F.expr("if(link_type = 'inside', downstream_id, null)"))
        .drop("downstream_id", "target_id", "target_vpu")
    )


def find_outlets(network: DataFrame) -> DataFrame:
    """Return the rivers that have no downstream river in their region."""
    return with_links(network).filter("next_id IS NULL").select("river_id", "vpu")


def _materialize_nodes(links: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        links.selectExpr("river_id AS node", "next_id AS next", "vpu", *columns)
    )


def check_links(network: DataFrame) -> DataFrame:
    """Classify each river by `link_type` and by `path_type` (`drains`, `on_cycle` or `above_cycle`)."""
    nodes = _materialize_nodes(with_links(network), "link_type")
    traced_paths = paths.follow_paths(nodes)
    return (
        nodes.join(traced_paths.selectExpr("node", "next IS NULL AS drains"), "node")
        .join(
            paths.find_cycle_nodes(traced_paths).withColumn("on_cycle", F.lit(True)),
            "node",
            "left",
        )
        .selectExpr(
            "node AS river_id",
            "vpu",
            "link_type",
            "CASE WHEN drains THEN 'drains' WHEN on_cycle THEN 'on_cycle' ELSE 'above_cycle' END AS path_type",
        )
    )


def trace_outlets(network: DataFrame) -> DataFrame:
    """Find each river's outlet, the hop count and travel time to it, and the size of its drainage tree."""
    nodes = _materialize_nodes(with_links(network), "k_s")
    traced_paths = (
        paths.follow_paths(nodes, ["k_s"])
        .filter("next IS NULL")
        .withColumnRenamed("node", "river_id")
    )
    tree_sizes = traced_paths.groupBy("last").agg(F.count("*").alias("tree_size"))
    trees = tree_sizes.join(nodes.selectExpr("node AS last", "vpu"), "last")
    return salted_join(traced_paths, trees, "last").selectExpr(
        "river_id",
        "vpu",
        "last AS outlet_id",
        "int(length - 1) AS hop_count",
        "k_s AS travel_s",
        "tree_size",
    )


def accumulate_downstream(
    network: DataFrame, amounts: DataFrame, amount_column: str
) -> DataFrame:
    """Return each river's `own` amount (0 if missing), and the `total` and `river_count` of its upstream subtree."""
    links = with_links(network).join(amounts, ["vpu", "river_id"], "left")
    nodes = _materialize_nodes(links, f"coalesce({amount_column}, 0D) AS own")
    totals = paths.accumulate_along_paths(
        nodes.selectExpr("*", "1L AS river_count", "own AS total"),
        ["river_count", "total"],
    )
    return nodes.join(totals, "node").selectExpr(
        "node AS river_id", "vpu", "own", "river_count", "total"
    )


def number_rivers(links: DataFrame) -> DataFrame:
    """Number each region's rivers from 0 in depth-first preorder, so each upstream subtree is a contiguous range.

    A river is at position `first`, and its upstream rivers occupy the following positions through
    `last`. Testing whether a river is upstream is then a range check. `hops` counts the links to the outlet.

    Positions come from an Euler tour that goes up each river, visits its tributaries in order and comes
    back down. Each step's predecessor depends only on adjacent rivers, so `paths.follow_paths` can
    count the upward steps back to the start of the tour.
    """
    bucket = F.pmod(F.xxhash64("river_id"), F.lit(SIBLING_BUCKETS))
    with_sort_key = links.select(
        "river_id",
        "vpu",
        "next_id",
        F.struct(bucket.alias("bucket"), "river_id").alias("seat"),
    )
    with_previous_sibling = with_running_aggregate(
        with_sort_key,
        "previous",
        F.max,
        F.col("seat"),
        keys=["vpu", "next_id"],
        bucket=bucket,
        order=["river_id"],
    )
    last_tributaries = with_sort_key.groupBy(F.col("next_id").alias("river_id")).agg(
        F.max("seat").alias("tributary")
    )
    rivers = materialize(
        with_previous_sibling.join(last_tributaries, "river_id", "left").selectExpr(
            "river_id",
            "vpu",
            "next_id",
            "previous.river_id AS sibling_id",
            "tributary.river_id AS tributary_id",
        )
    )

    def build_step_sql(id_column: str, upward_sql: str) -> str:
        return f"if({id_column} IS NULL, null, named_struct('river_id', {id_column}, 'upward', {upward_sql}))"

    upward_predecessor_sql = f"coalesce({build_step_sql('sibling_id', 'false')}, {build_step_sql('next_id', 'true')})"
    downward_predecessor_sql = f"coalesce({build_step_sql('tributary_id', 'false')}, {build_step_sql('river_id', 'true')})"
    tour_steps = rivers.selectExpr(
        "*", "explode(array(true, false)) AS upward"
    ).selectExpr(
        f"{build_step_sql('river_id', 'upward')} AS node",
        f"if(upward, {upward_predecessor_sql}, {downward_predecessor_sql}) AS next",
        "bigint(upward) AS entered",
    )
    return (
        paths.follow_paths(tour_steps, ["entered"])
        .filter("next IS NULL")
        .groupBy("node.river_id")
        .agg(
            F.expr("min(entered) - 1 AS first"),
            F.expr("max(entered) - 1 AS last"),
            F.expr("min(2 * entered - length) AS hops"),
        )
        .join(rivers.select("river_id", "vpu"), "river_id")
    )


def build_range_boundaries(
    numbered_rivers: DataFrame, keys: list[str], name: str, opening: int, closing: int
) -> DataFrame:
    """Explode each numbered river into a range start row and a range end row, distinguished by `closes`.

    Column `name` sums the group's preceding boundaries, adding `opening` per start and `closing` per end.
    """
    boundaries = numbered_rivers.selectExpr(
        "*", "explode(array(false, true)) AS closes"
    ).selectExpr("*", "if(closes, last, first) AS position")
    return with_running_aggregate(
        boundaries,
        name,
        F.sum,
        F.expr(f"if(closes, {closing}, {opening})"),
        keys=keys,
        bucket=F.expr(f"position div {POSITION_BUCKET}"),
        order=["position", "closes"],
    ).fillna(0, name)


def _compute_nesting_depth(
    basin_rivers: DataFrame, numbered_rivers: DataFrame
) -> DataFrame:
    """Return each basin's distinct rivers with `nesting`, the number of the basin's rivers downstream of each."""
    river_ranges = materialize(
        basin_rivers.select("basin_id", "river_id")
        .distinct()
        .join(numbered_rivers, "river_id")
    )
    return build_range_boundaries(
        river_ranges, ["basin_id", "vpu"], "nesting", opening=1, closing=-1
    ).filter("NOT closes")


def find_nested_rivers(
    basin_rivers: DataFrame, numbered_rivers: DataFrame
) -> DataFrame:
    """Find basin rivers that drain through another river of the same basin, along with the nearest such river.

    That ancestor is the last preceding river in the numbering whose nesting depth is one less. Each river
    is therefore emitted twice: as a lookup row at its own level and as a candidate ancestor at the next level.
    """
    rivers_by_level = materialize(
        _compute_nesting_depth(basin_rivers, numbered_rivers)
    ).selectExpr("*", "explode(array(nesting, nesting + 1)) AS level")
    with_nearest_ancestor = with_running_aggregate(
        rivers_by_level.filter("level > 0"),
        "nearest",
        F.max,
        F.expr("if(level > nesting, struct(first, river_id, hops), null)"),
        keys=["basin_id", "vpu", "level"],
        bucket=F.expr(f"first div {POSITION_BUCKET}"),
        order=["first"],
    )
    return with_nearest_ancestor.filter("level = nesting").selectExpr(
        "basin_id",
        "river_id",
        "nearest.river_id AS next_listed_id",
        "int(hops - nearest.hops) AS hop_count",
    )


def compute_contributing_areas(
    basin_rivers: DataFrame, numbered_rivers: DataFrame, upstream_areas: DataFrame
) -> DataFrame:
    """Compute each basin's contributing river count and area from `accumulate_downstream` of the local areas.

    Only non-nested rivers are summed, since their subtrees are disjoint and cover all contributing rivers.
    """
    return (
        _compute_nesting_depth(basin_rivers, numbered_rivers)
        .join(upstream_areas.drop("vpu"), "river_id")
        .groupBy("basin_id")
        .agg(
            F.count("*").alias("listed_rivers"),
            F.expr("sum(river_count) FILTER (WHERE nesting = 0) AS source_rivers"),
            F.expr("sum(total) FILTER (WHERE nesting = 0) AS area_m2"),
        )
    )
