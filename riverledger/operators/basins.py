"""Aggregate river flows by basin. `basin_rivers` maps basins to rivers, and duplicate pairs count once per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.functions.times import (
    BASELINE_END,
    BASELINE_START,
    MONTHLY,
    is_within_days,
)
from riverledger.operators import series, strips


def count_listings(basin_rivers: DataFrame) -> DataFrame:
    """Deduplicate basin-river pairs to avoid join fan-out, keeping each pair's row count as `listings`."""
    return basin_rivers.groupBy("basin_id", "river_id").agg(
        F.count("*").alias("listings")
    )


def sum_river_flows(river_months: DataFrame, basin_rivers: DataFrame) -> DataFrame:
    """Sum flows per basin and month, given one `q` per river and `month_start`. Missing values count as 0."""
    return (
        river_months.join(count_listings(basin_rivers), "river_id")
        .groupBy("basin_id", "month_start")
        .agg(F.expr("coalesce(sum(q * listings), 0D) AS q"))
    )


def _aggregate_yearly_strips(monthly: DataFrame, basin_rivers: DataFrame) -> DataFrame:
    """Aggregate flows into one strip per basin and year, with monthly counts of pairs that have a row and a value."""
    return (
        series.select_river_strips(monthly, MONTHLY, basin_rivers)
        .join(count_listings(basin_rivers), "river_id")
        .groupBy("basin_id", "period")
        .agg(
            F.bit_or("present").alias("present"),
            strips.build_slot_array(
                "coalesce(sum(slots[{i}] * listings), 0D)", MONTHLY
            ).alias("slots"),
            strips.build_slot_array(
                "sum(getbit(present, {i}) * listings)", MONTHLY
            ).alias("with_row"),
            strips.build_slot_array(
                "sum(getbit(valid, {i}) * listings)", MONTHLY
            ).alias("with_value"),
        )
    )


def _unpack_months(yearly_strips: DataFrame) -> DataFrame:
    return strips.unpack(yearly_strips, MONTHLY).withColumn(
        "month_start", F.add_months("period", F.col("slot"))
    )


def compute_monthly_flows(monthly: DataFrame, basin_rivers: DataFrame) -> DataFrame:
    """Compute each basin's flow for every stored month in which at least one of its rivers has a row.

    The result has one row per basin and month and is partitioned by basin, so per-basin aggregations and windows
    need no further shuffle.
    """
    return _unpack_months(
        _aggregate_yearly_strips(monthly, basin_rivers).repartition("basin_id")
    ).select("basin_id", "month_start", "q")


def compute_monthly_flows_with_counts(
    monthly: DataFrame, basin_rivers: DataFrame
) -> DataFrame:
    """Compute each basin's flow per stored month, counting the pairs with a row and those whose row has no value."""
    return _unpack_months(_aggregate_yearly_strips(monthly, basin_rivers)).selectExpr(
        "basin_id",
        "month_start",
        "q",
        "with_row[slot] AS pair_count",
        "with_row[slot] - with_value[slot] AS missing_count",
    )


def pivot_flows_by_year(monthly: DataFrame, basin_rivers: DataFrame) -> DataFrame:
    """Pivot flows to one row per basin and year, with January to December in columns `q_01` to `q_12`."""
    month_exprs = (
        f"if(getbit(present, {i}) = 1, slots[{i}], null) AS q_{i + 1:02}"
        for i in range(MONTHLY.width)
    )
    return _aggregate_yearly_strips(monthly, basin_rivers).selectExpr(
        "basin_id", "year(period) AS flow_year", *month_exprs
    )


def check_links(
    basin_rivers: DataFrame, shapes: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Report per-basin completeness of the river mappings, baseline history and geometry needed to appear on a map."""
    baseline_coverage = (
        strips.with_slots(monthly, MONTHLY)
        .withColumn(
            "in_baseline", is_within_days("step_time", BASELINE_START, BASELINE_END)
        )
        .groupBy("river_id")
        .agg(strips.aggregate_slot_mask("in_baseline").alias("months"))
    )
    shared_flags = basin_rivers.groupBy("river_id").agg(
        F.expr("min(basin_id) != max(basin_id) AS is_shared")
    )
    basin_stats = (
        count_listings(basin_rivers)
        .join(shared_flags.join(baseline_coverage, "river_id", "left"), "river_id")
        .groupBy("basin_id")
        .agg(
            F.sum("listings").alias("pair_rows"),
            F.count("*").alias("river_count"),
            F.expr("count_if(months IS NULL) AS unknown_rivers"),
            F.count_if("is_shared").alias("shared_rivers"),
            F.bit_count(F.bit_or("months")).alias("baseline_months"),
        )
    )
    shape_flags = shapes.selectExpr("basin_id", "shape_wkb IS NOT NULL AS has_shape")
    return basin_stats.join(shape_flags, "basin_id", "full").fillna(0).fillna(False)
