"""Detect drought events: severely dry basin-months connected by shared pixels or consecutive months.

Neighbouring basins are never enumerated pairwise. Pixels covered by the same set of basins form a *patch*, and in
each month the dry basins of a patch are linked to the one with the minimum id. Pixels and patch-months are very
small on disk, so they are partitioned by row count rather than by size and are never broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize, repartition_by_row_count
from riverledger.functions.grading import SEVERELY_DRY
from riverledger.functions.grid import MAP_COLS
from riverledger.functions.times import MONTHLY
from riverledger.operators.components import connected_components
from riverledger.operators.running import rank_distinct
from riverledger.operators.salting import salted_join
from riverledger.operators.status import previous_month_value

EVENT_KEY = ["first_month", "first_basin_id"]

_BASINS_PER_MONTH = 2**40


def select_severe_months(classified_flows: DataFrame) -> DataFrame:
    """Select the severely dry basin-months and assign each a `node` id that sorts by month and then by basin."""
    severe_months = materialize(
        classified_flows.filter(F.col("status_class") == SEVERELY_DRY).select(
            "basin_id", "month_start"
        )
    )
    node_id = MONTHLY.number("month_start") * _BASINS_PER_MONTH + F.col("position")
    ranked = severe_months.join(
        rank_distinct(severe_months, "basin_id", "position"), "basin_id"
    )
    return materialize(ranked.select("basin_id", "month_start", node_id.alias("node")))


def build_patches(basin_pixels: DataFrame) -> DataFrame:
    """Return one row per `patch` and covering basin, with the patch size in `pixels`. A patch's id is its minimum pixel index."""
    pixels = repartition_by_row_count(
        basin_pixels.selectExpr(
            "basin_id", f"pixel_row * {MAP_COLS} + pixel_col AS patch"
        ),
        "patch",
    )
    patch_sizes = (
        pixels.groupBy("patch")
        .agg(
            F.count("*").alias("basins"),
            F.min("basin_id").alias("least"),
            F.expr("bit_xor(xxhash64(basin_id)) AS set"),
        )
        .groupBy("basins", "least", "set")
        .agg(F.min("patch").alias("patch"), F.count("*").alias("pixels"))
    )
    return materialize(
        pixels.join(patch_sizes.select("patch", "pixels").hint("merge"), "patch")
    )


def assign_events(
    severe_months: DataFrame, patches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the event of each severe basin-month, and the `pixels` each contributes to its event's extent that month."""
    patch_keys = ["patch", "month_start"]
    basin_keys = ["basin_id", "month_start"]
    dry_patches = repartition_by_row_count(
        materialize(salted_join(patches, severe_months, "basin_id", spread="patch")),
        *patch_keys,
    )
    patch_roots = materialize(
        dry_patches.groupBy(*patch_keys, "pixels").agg(
            F.min("node").alias("root"),
            F.min("basin_id").alias("basin_id"),
            F.count("*").alias("count"),
        )
    )
    spatial_edges = salted_join(
        dry_patches,
        patch_roots.select(*patch_keys, "root").hint("merge"),
        patch_keys,
        spread="node",
        counts=patch_roots,
    )
    temporal_edges = severe_months.select(
        "node", previous_month_value("node", "basin_id").alias("root")
    )
    components = connected_components(
        spatial_edges.select("node", "root")
        .union(temporal_edges)
        .filter("node != root")
        .distinct()
    )
    with_roots = severe_months.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    event_keys = severe_months.selectExpr(
        "node AS root", "month_start AS first_month", "basin_id AS first_basin_id"
    )
    extents = (
        repartition_by_row_count(patch_roots, *basin_keys)
        .groupBy(basin_keys)
        .agg(F.sum("pixels").alias("pixels"))
    )
    return (
        salted_join(with_roots, event_keys, "root", spread="node").select(
            "basin_id", "month_start", *EVENT_KEY
        ),
        extents,
    )


def summarise_events(event_members: DataFrame, extents: DataFrame) -> DataFrame:
    """Compute each event's last month, basin and basin-month counts, peak extent and earliest month at that peak."""
    peaks = (
        event_members.join(extents, ["basin_id", "month_start"], "left")
        .groupBy(*EVENT_KEY, "month_start")
        .agg(F.expr("coalesce(sum(pixels), 0) AS pixels"))
        .groupBy(EVENT_KEY)
        .agg(
            F.expr("min(struct(-pixels, month_start)).month_start AS peak_month"),
            F.max("pixels").alias("peak_pixels"),
        )
    )
    event_stats = event_members.groupBy(EVENT_KEY).agg(
        F.max("month_start").alias("last_month"),
        F.count_distinct("basin_id").alias("basin_count"),
        F.count("*").alias("basin_months"),
    )
    return event_stats.join(peaks, EVENT_KEY)
