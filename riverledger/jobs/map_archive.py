"""Backfill status maps for the full stored history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import checkpoint, run_concurrently, materialize
from riverledger.functions.times import MONTHLY
from riverledger.jobs import products
from riverledger.operators import basins, series, status

# Number of maps rendered and written per batch. An interrupted run loses at most one batch.
MAPS_PER_PASS = 192


def backfill_maps(archive: Archive) -> DataFrame:
    """Render a map for each stored month that lacks one, using the archive's supplied thresholds, and return all tiles.

    Basins without thresholds for a month are reported and not rendered. Each map is committed atomically, so an
    existing map is complete and is never rendered again.
    """
    workspace = archive.work
    monthly_df = archive.with_archived(MONTHLY, archive["monthly_discharge"])
    stored_months, thresholds_df, coverage_df = run_concurrently(
        archive.spark,
        lambda: series.collect_distinct_values(
            series.get_stored_months(monthly_df), "month_start"
        ),
        lambda: products.install_thresholds(archive),
        lambda: products.refresh_pixel_coverage(archive),
    )
    rendered = set(workspace.map_tiles.folder_values())
    unavailable = archive.unavailable_months(MONTHLY)
    pending = [
        month
        for month in stored_months
        if f"{month:%Y-%m}" not in rendered and month not in unavailable
    ]
    if pending and not coverage_df.isEmpty():
        flows_df = materialize(
            basins.compute_monthly_flows(
                series.select_months(monthly_df, pending), archive["basin_rivers"]
            )
        )
        basin_months_df = flows_df.select(
            "basin_id", F.month("month_start").alias("month_of_year")
        ).distinct()
        workspace.report(
            "basins_without_thresholds",
            basin_months_df.join(thresholds_df, basin_months_df.columns, "left_anti"),
        )
        for offset in range(0, len(pending), MAPS_PER_PASS):
            months = pending[offset : offset + MAPS_PER_PASS]
            status_df = status.classify_flows(
                flows_df.filter(F.col("month_start").between(months[0], months[-1])),
                thresholds_df,
            )
            products.write_maps(checkpoint(status_df), workspace)
    return workspace.map_tiles.read()
