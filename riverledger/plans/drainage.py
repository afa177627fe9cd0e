"""River network analysis: topology, drainage areas and water balance checks."""

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.execution import run_concurrently, materialize
from riverledger.jobs.route import RoutingRun
from riverledger.operators import (
    blocks,
    flow_statistics,
    inflow,
    network,
    routing,
    runoff,
)
from riverledger.sources.inputs import InputTables
from riverledger.sources.workspace import Workspace


def _compute_drainage_areas(inputs: InputTables) -> DataFrame:
    return network.accumulate_downstream(
        inputs["river_network"],
        inflow.sum_local_catchment_areas(inputs["grid_weights"]),
        "area_m2",
    )


def _number_network_rivers(inputs: InputTables) -> DataFrame:
    return network.number_rivers(network.with_links(inputs["river_network"]))


def network_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each river's downstream link and path. Only acyclic regions can be routed.

    The link status is `inside` (same region), `outlet`, `unknown` or `other_region`. The path status is
    `drains`, `on_cycle` or `above_cycle`.
    """
    return network.check_links(InputTables(spark, data_dir)["river_network"])


def river_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each river to the outlet of its drainage tree, returning the link count and travel time.

    Travel time includes both endpoints and is null if any river on the path has no travel time.
    """
    return network.trace_outlets(InputTables(spark, data_dir)["river_network"])


def river_stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river's routing level, Strahler order and headwater count.

    The level is the length of the longest upstream path, so tributaries always have a lower level.
    """
    return blocks.stream_orders(
        blocks.plan_blocks(InputTables(spark, data_dir)["river_network"])
    )


def routing_block_plan(
    spark: SparkSession, data_dir: str, block_rivers: int = blocks.BLOCK_RIVERS
) -> DataFrame:
    """Show how routing partitions the network into tasks and waves, to help size a cluster."""
    return blocks.block_sizes(
        blocks.plan_blocks(InputTables(spark, data_dir)["river_network"], block_rivers)
    )


def unroutable_region_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the regions that routing would skip and the reason for each, without running it."""
    archive = Archive(spark, data_dir, work_dir)
    rivers = archive["river_network"]
    state = archive.starting_state(archive.high_water())
    return routing.unroutable_regions(
        rivers, archive["grid_weights"], state, blocks.plan_blocks(rivers)
    )


def confluence_balance_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find rivers whose long-term mean flow is less than the combined flow of their tributaries.

    Routing conserves mass, so a deficit indicates flows stored under the wrong river or changed links.
    """
    archive = Archive(spark, data_dir, work_dir)
    baseline_means = materialize(
        flow_statistics.compute_baseline_means(archive["monthly_discharge"])
    )
    return flow_statistics.find_losing_rivers(
        baseline_means, network.with_links(archive["river_network"])
    )


def upstream_drainage_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river's local catchment area and total upstream drainage area."""
    areas = _compute_drainage_areas(InputTables(spark, data_dir))
    return areas.withColumnsRenamed({"own": "own_area_m2", "total": "drained_area_m2"})


def steady_state_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute steady-state flows from each cell's mean runoff, as a cold start for regions without a state.

    A river's flow is its lateral inflow plus all upstream inflow. The state is written partitioned by region.
    """
    inputs = InputTables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    lateral_inflow = inflow.compute_mean_inflow(
        runoff.build_deduplicated_strips(inputs["runoff_grid"]), inputs["grid_weights"]
    )
    flows = network.accumulate_downstream(
        inputs["river_network"], lateral_inflow, "inflow_m3s"
    )
    workspace.cold_states.overwrite(
        flows.withColumnsRenamed({"own": "inflow_m3s", "total": "q"})
    )
    return workspace.cold_states.read()


def region_water_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the routed water balance per region and day: inflow, outflow and channel storage.

    Initial storage plus inflow must equal final storage plus outflow; any imbalance indicates a routing
    error.
    """
    archive = Archive(spark, data_dir, work_dir)
    rivers = archive["river_network"]
    high_water_mark = archive.high_water()
    state = archive.starting_state(high_water_mark)
    return RoutingRun(
        archive["runoff_grid"], rivers, archive["grid_weights"], state, high_water_mark
    ).water_balance()


def nested_basin_rivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect double counting in basin flows: listed rivers that are upstream of another river in the same basin.

    Each row includes the nearest such downstream river and its distance in links.
    """
    inputs = InputTables(spark, data_dir)
    return network.find_nested_rivers(
        inputs["basin_rivers"], _number_network_rivers(inputs)
    )


def basin_contributing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's contributing area from its listed rivers and all upstream rivers, counting each once."""
    inputs = InputTables(spark, data_dir)
    numbered_rivers, drainage_areas = run_concurrently(
        spark,
        lambda: _number_network_rivers(inputs),
        lambda: _compute_drainage_areas(inputs),
    )
    return network.compute_contributing_areas(
        inputs["basin_rivers"], numbered_rivers, drainage_areas
    )
