"""Data quality checks for the inputs, staged files and stores. None of them modifies a store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.functions.times import HOURLY
from riverledger.jobs import append, ingest
from riverledger.operators import (
    basins,
    inflow,
    replica,
    runoff,
    series,
    sketches,
    staged,
    states,
    store_checks,
)
from riverledger.sources.inputs import InputTables
from riverledger.sources.ledger import summarise_published

# Default reference time for measuring lag. It is fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2020, 6, 26, 12)


def region_input_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that each region has the required routing inputs: rivers, parameters, weights and initial flows."""
    archive = Archive(spark, data_dir, work_dir)
    watermark = archive.high_water()
    return states.check_regions(
        archive["river_network"],
        archive["grid_weights"],
        archive["channel_states"],
        watermark,
    )


def state_coverage_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each region's local and published snapshots at the last stored hour with its rivers and each other.

    `stray_values` counts values whose position matches no river in the region, for example after a retirement.
    """
    archive = Archive(spark, data_dir, work_dir)
    network = archive["river_network"]
    watermark = archive.high_water()
    return states.check_snapshot_coverage(
        states.select_snapshots_at(archive["channel_states"], network, watermark),
        network,
    )


def weight_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the weight table for entries that would lose runoff or reference unknown rivers.

    For each river, report its catchment area, the part of that area in cells without runoff, and its first
    validation error as `verdict`.
    """
    inputs = InputTables(spark, data_dir)
    return inflow.check_weights(
        inputs["grid_weights"], inputs["river_network"], inputs["runoff_grid"]
    )


def basin_link_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Diagnose gaps in the status map by checking each basin's rivers, months of baseline history and geometry.

    `unknown_rivers` have no monthly flow data, and `shared_rivers` are also linked to another basin.
    """
    archive = Archive(spark, data_dir, work_dir)
    return basins.check_links(
        archive["basin_rivers"], archive["basin_shapes"], archive["monthly_discharge"]
    )


def runoff_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each runoff file: its hours, its duplicate rows and whether it arrived out of order.

    A final day that ends before 23:00 is removed. Each file is then reported as `whole`, `trimmed` or
    `dropped`, unless it was already `empty`.
    """
    inputs = InputTables(spark, data_dir)
    return runoff.build_file_report(inputs["runoff_grid"], inputs["runoff_files"])


def runoff_continuity_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Combine the stored hours and the landed runoff into one timeline, and flag every gap and overlap.

    A time step is `ok` if it appears in exactly one source and is one hour after the previous step.
    """
    archive = Archive(spark, data_dir, work_dir)
    return runoff.build_combined_timeline(
        archive["runoff_grid"], archive["hourly_discharge"]
    )


def runoff_handoff_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that the runoff files extending past the last stored hour start exactly one hour after it."""
    archive = Archive(spark, data_dir, work_dir)
    return runoff.check_watermark_continuity(
        archive["runoff_grid"], archive.high_water()
    )


def runoff_admission_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dry-run ingestion and report which runoff files would be accepted, skipped or rejected, and why."""
    archive = Archive(spark, data_dir, work_dir)
    return ingest.preview_runoff(
        archive.landing() or archive["runoff_grid"], archive.high_water(), archive.work
    )


def runoff_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per runoff file and hour, the cells that are absent, null, NaN or negative.

    A cell counts as absent if the same file contains it at another hour. Negative depths are counted but are not errors.
    """
    return runoff.count_invalid_cells(InputTables(spark, data_dir).raw("runoff_grid"))


def approx_runoff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate depth quantiles per runoff file and day, to help detect unit errors and outliers.

    The count and maximum are exact; the percentiles have a rank error of at most 0.05%.
    """
    packed = runoff.pack_file_strips(InputTables(spark, data_dir)["runoff_grid"])
    quantiles = sketches.approx_daily_quantiles(
        packed, "file_name", (50, 90, 99), rank_error=0.0005
    )
    return quantiles.withColumnRenamed("maximum", "max_ro")


def staged_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the delivery for each routed file and region is `complete`, `uneven` or `absent`.

    A region is expected to have a value for each of its rivers at each of the file's time steps. `delay_s` is the
    time between the file's first write in any region and its last write in this region.
    """
    inputs = InputTables(spark, data_dir)
    return staged.check_region_coverage(
        inputs["staged_discharge"], inputs["river_network"]
    )


def staged_overlap_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each routed file's time steps that overlap the hourly store or another file and would be duplicated."""
    archive = Archive(spark, data_dir, work_dir)
    return staged.count_file_overlaps(
        archive["staged_discharge"], archive["hourly_discharge"]
    )


def staged_river_set_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the stored rivers missing from each routed file, and the file's rivers that are not in the store.

    The comparison is by id, so a swapped river is detected even when the counts match.
    """
    archive = Archive(spark, data_dir, work_dir)
    return staged.find_river_mismatches(
        archive["staged_discharge"], archive["hourly_discharge"]
    )


def staged_admission_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dry-run the append and report which routed files would be appended, skipped or rejected, and why."""
    archive = Archive(spark, data_dir, work_dir)
    rejections = append.get_discharge_rejections(
        staged_discharge := archive["staged_discharge"], archive.work
    )
    validation_results, _ = append.validate_discharge_files(
        staged_discharge, archive.store[HOURLY], archive.high_water(), rejections
    )
    return validation_results


def staged_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the routed files of all regions in processing order: by natural name order, then by region.

    Each row includes the file's path, its source runoff file, and its first and last hour.
    """
    return staged.assign_processing_order(
        InputTables(spark, data_dir)["staged_discharge"]
    )


def approx_region_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of routed flow per region and day, as a sanity check before appending.

    Where files overlap, the one whose name sorts first is used. The percentiles have a rank error of at most 0.2%.
    """
    packed = staged.effective_strips(InputTables(spark, data_dir)["staged_discharge"])
    return sketches.approx_daily_quantiles(
        packed, "vpu", (10, 25, 75, 90), rank_error=0.002
    ).drop("maximum")


def store_extents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = runoff.LAG_DAYS,
) -> DataFrame:
    """Report each store's first and last time step, and its step, river and value counts.

    `is_dense` means that every river has every step, and `within_lag` means that no update is due yet.
    """
    return store_checks.extents(
        Archive(spark, data_dir, work_dir).stores(), as_of, lag_days
    )


def approx_store_river_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct river counts per store and year: all rivers, those with missing values and those that ran dry.

    This runs in a single pass and shuffles only sketches. The estimates are exact up to 16,384 rivers.
    """
    return sketches.approx_yearly_river_counts(
        Archive(spark, data_dir, work_dir).stores()
    )


def discharge_value_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the rivers in each store that have missing values or duplicate rows, or lack steps that other rivers have."""
    return store_checks.faulty_rivers(Archive(spark, data_dir, work_dir).stores())


def store_cadence_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split each store's time axis into runs of consecutive steps; more than one run indicates a gap."""
    return store_checks.unbroken_runs(Archive(spark, data_dir, work_dir).stores())


def river_gap_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the gaps in each river's time series, with the values on either side, for recomputation or gap filling.

    Missing rows and rows with a missing value both count as gaps.
    """
    return store_checks.for_each_store(
        Archive(spark, data_dir, work_dir).stores(), store_checks.gap_ranges
    )


def store_consistency_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute daily and monthly means from the finer-grained store, and list the stored means that do not match.

    Only complete days and months are compared. A mismatch is a difference of more than 1% or a value on only one side.
    """
    return store_checks.inconsistent_means(Archive(spark, data_dir, work_dir).stores())


def month_readiness(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report whether each month in the daily store is already `stored` as a mean, still `open`, or `due`."""
    archive = Archive(spark, data_dir, work_dir)
    return series.build_month_readiness_report(
        archive["daily_discharge"], archive["monthly_discharge"]
    )


def hourly_step_slice(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: int = 24,
    stop: int = -1,
) -> DataFrame:
    """Slice the hourly store's time axis with Python slice semantics. The defaults drop the first 24 steps and the last."""
    return series.slice_steps(
        Archive(spark, data_dir, work_dir)["hourly_discharge"], HOURLY, start, stop
    )


def replica_axis_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Compare each working store's sets of time steps and rivers with those of its published copy."""
    archive = Archive(spark, data_dir, work_dir, published_dir)
    local_axes = store_checks.for_each_store(
        archive.stores(), lambda df, _: replica.build_axes(df, df)
    )
    return replica.compare_axes(
        local_axes, summarise_published(archive["published_series"])
    )
