"""Convert gridded runoff depth to river inflow using the weight table.

`cell_strips` is runoff deduplicated by cell and hour (see `runoff.build_deduplicated_strips`). The join
with the weights fans out rows, so it runs on these strips rather than on hourly rows. It is salted to
handle skew where many rivers share a cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.functions.times import SECONDS_PER_HOUR, HOURLY
from riverledger.operators import strips
from riverledger.operators.salting import salted_join

RIVER_KEY = ["vpu", "river_id"]


def sum_cell_areas(weights: DataFrame, keys: Sequence[str] = RIVER_KEY) -> DataFrame:
    """Sum the area per key and cell, counting all rows (`weight_rows`) and those with a non-null area (`pieces`)."""
    return weights.groupBy(*keys, "cell_id").agg(
        F.count("*").alias("weight_rows"),
        F.count("area_m2").alias("pieces"),
        F.sum("area_m2").alias("area_m2"),
    )


def sum_local_catchment_areas(weights: DataFrame) -> DataFrame:
    """Sum each river's local catchment area, which is null if all of its weight rows have a null area."""
    return weights.groupBy(RIVER_KEY).agg(F.sum("area_m2").alias("area_m2"))


def aggregate_inflow_slots() -> Column:
    """Aggregate runoff depth strips, weighted by `area_m2`, into a strip of inflows in m3/s."""
    return strips.build_slot_array(
        f"sum(slots[{{i}}] * area_m2) / {SECONDS_PER_HOUR}", HOURLY
    ).alias("slots")


def compute_hourly_inflow(cell_strips: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each river's hourly inflow and count the weight rows skipped for missing area or runoff."""
    inflow_strips = (
        salted_join(sum_cell_areas(weights), cell_strips, "cell_id")
        .groupBy(*RIVER_KEY, "period")
        .agg(
            F.bit_or("present").alias("present"),
            aggregate_inflow_slots(),
            strips.build_slot_array(
                "sum(pieces) FILTER (WHERE getbit(valid, {i}) = 1)", HOURLY
            ).alias("used"),
        )
        .join(
            weights.groupBy(RIVER_KEY).agg(F.count("*").alias("weight_rows")), RIVER_KEY
        )
    )
    return strips.unpack(inflow_strips, HOURLY, "valid_time", "inflow").selectExpr(
        *RIVER_KEY,
        "valid_time",
        "coalesce(inflow, 0D) AS inflow_m3s",
        "weight_rows - coalesce(used[slot], 0) AS skipped_weights",
    )


def compute_daily_volumes(
    cell_strips: DataFrame, cell_areas: DataFrame, keys: Sequence[str] = RIVER_KEY
) -> DataFrame:
    """Compute daily runoff volume per key from the output of `sum_cell_areas`, and count the hours with any data."""
    daily_depths = cell_strips.filter("valid != 0").select(
        "cell_id", "period", "valid", strips.total(HOURLY).alias("depth")
    )
    return (
        salted_join(cell_areas.filter("pieces > 0"), daily_depths, "cell_id")
        .groupBy(*keys, F.col("period").alias("flow_date"))
        .agg(
            F.expr("sum(depth * area_m2) AS volume_m3"),
            F.expr("bit_count(bit_or(valid)) AS hour_count"),
        )
    )


def compute_mean_inflow(cell_strips: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each river's `inflow_m3s` from the mean hourly runoff depth of each cell."""
    mean_depths = cell_strips.groupBy("cell_id").agg(
        F.try_divide(F.sum(strips.total(HOURLY)), F.sum(F.bit_count("valid"))).alias(
            "depth"
        )
    )
    river_cells = salted_join(sum_cell_areas(weights), mean_depths, "cell_id")
    return river_cells.groupBy(RIVER_KEY).agg(
        F.expr(f"sum(depth * area_m2) / {SECONDS_PER_HOUR} AS inflow_m3s")
    )


def compute_basin_runoff(
    cell_strips: DataFrame, weights: DataFrame, basin_rivers: DataFrame
) -> DataFrame:
    """Compute daily runoff volume and mean depth over the catchments of each basin's rivers.

    Volumes are pre-aggregated per river to avoid duplicating a river's cells for every basin that lists it.
    """
    basin_weights = weights.join(basin_rivers, "river_id", "left_semi")
    basin_volumes = (
        compute_daily_volumes(
            cell_strips, sum_cell_areas(basin_weights, ["river_id"]), ["river_id"]
        )
        .join(basin_rivers, "river_id")
        .groupBy("basin_id", "flow_date")
        .agg(F.expr("sum(volume_m3 * listings) AS volume_m3"))
    )
    basin_areas = (
        sum_local_catchment_areas(weights)
        .join(basin_rivers, "river_id")
        .groupBy("basin_id")
        .agg(F.expr("sum(area_m2 * listings) AS area_m2"))
    )
    return basin_volumes.join(basin_areas, "basin_id").withColumn(
        "depth_mm", F.expr("try_divide(1000 * volume_m3, area_m2)")
    )


def check_weights(
    weights: DataFrame, network: DataFrame, runoff: DataFrame
) -> DataFrame:
    """Validate each river's weights, reporting catchment area, area with no runoff cell and the first failed check."""
    runoff_cells = (
        runoff.select("cell_id").distinct().withColumn("has_runoff", F.lit(True))
    )
    river_coverage = (
        salted_join(sum_cell_areas(weights), runoff_cells, "cell_id", "left")
        .groupBy(RIVER_KEY)
        .agg(
            F.sum("weight_rows").alias("weight_rows"),
            F.expr("bool_or(pieces < weight_rows) AS lacks_area"),
            F.expr("bool_or(has_runoff IS NULL) AS lacks_cell"),
            F.sum("area_m2").alias("area_m2"),
            F.expr("sum(area_m2) FILTER (WHERE has_runoff IS NULL) AS uncovered_m2"),
        )
    )
    return (
        river_coverage.join(
            network.selectExpr(*RIVER_KEY, "true AS in_network"), RIVER_KEY, "full"
        )
        .fillna(0, ["weight_rows", "area_m2", "uncovered_m2"])
        .selectExpr(
            *RIVER_KEY,
            "weight_rows",
            "area_m2",
            "uncovered_m2",
            """CASE WHEN in_network IS NULL THEN 'unknown_river'
                    WHEN weight_rows = 0 THEN 'no_weights'
                    WHEN lacks_area THEN 'missing_area'
                    WHEN lacks_cell THEN 'unknown_cell'
                    ELSE 'ok' END AS verdict""",
        )
    )
