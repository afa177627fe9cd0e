"""Wet/dry status classification of basins and rivers against their own 1990-2019 baseline."""

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.execution import checkpoint, run_concurrently
from riverledger.functions.times import MONTHLY
from riverledger.jobs import append, products
from riverledger.operators import basins, droughts, series, status


def _compute_new_month_means(archive: Archive) -> DataFrame:
    return archive.month_means(
        append.get_ready_months(archive, archive.due_months(), for_grading=True)
    )


def baseline_river_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the input for thresholds: the 1990-2019 monthly flows of every river listed in a basin.

    Listed rivers that are missing from the store are reported.
    """
    archive = Archive(spark, data_dir, work_dir)
    monthly = archive["monthly_discharge"]
    basin_rivers = archive["basin_rivers"]
    archive.work.report(
        "listed_rivers_not_stored", series.unknown_rivers(monthly, basin_rivers)
    )
    baseline = series.select_rivers(series.slice_days(monthly), MONTHLY, basin_rivers)
    return baseline.selectExpr("river_id", "to_date(step_time) AS month_start", "q")


def basin_monthly_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sum river flows per basin for every stored month.

    A river listed multiple times is counted once per listing. Missing values are treated as 0 and counted in
    `missing_count`.
    """
    archive = Archive(spark, data_dir, work_dir)
    return basins.compute_monthly_flows_with_counts(
        archive["monthly_discharge"], archive["basin_rivers"]
    )


def basin_flow_wide(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pivot monthly basin flows to one row per basin and year, with columns `q_01` to `q_12`."""
    archive = Archive(spark, data_dir, work_dir)
    return basins.pivot_flows_by_year(
        archive["monthly_discharge"], archive["basin_rivers"]
    )


def build_basin_thresholds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the status class thresholds per basin and calendar month, overwriting the thresholds table.

    Thresholds are the exact 10th, 25th, 75th and 90th flow percentiles over the baseline years. A threshold
    that does not exceed the previous one is raised to the previous value plus 0.001.
    """
    archive = Archive(spark, data_dir, work_dir)
    thresholds = products.build_thresholds(
        archive.gradable_history(), archive["basin_rivers"], archive.work
    )
    return thresholds.drop("baseline_years")


def threshold_repair_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the raised thresholds with their original and repaired values. Classes based on them are unreliable."""
    archive = Archive(spark, data_dir, work_dir)
    baseline = series.slice_days(archive.gradable_history())
    return status.find_repaired_thresholds(
        basins.compute_monthly_flows(baseline, archive["basin_rivers"])
    )


def grade_new_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each basin from 1 (driest) to 5 (wettest) for each due month.

    The class is one plus the number of thresholds that the flow meets or exceeds, so ties go to the higher class.
    Basins without thresholds for the calendar month are excluded.
    """
    archive = Archive(spark, data_dir, work_dir)

    def prepare_thresholds() -> DataFrame:
        if archive.places.thresholds_file:
            return products.install_thresholds(archive)
        return build_basin_thresholds(spark, data_dir, archive.work.root)

    monthly_means, _ = run_concurrently(
        spark, lambda: _compute_new_month_means(archive), prepare_thresholds
    )
    return products.classify_basins(
        monthly_means, archive["basin_rivers"], archive.work
    )


def new_month_status_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pivot the new months' classes to one row per basin and one column per month, for use as outline attributes."""
    basin_status = checkpoint(grade_new_months(spark, data_dir, work_dir))
    return status.pivot_classes_by_month(
        basin_status, series.collect_distinct_values(basin_status, "month_start")
    )


def river_status_new_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each river for each due month using the same rules as for basins. A missing value gets class 1."""
    archive = Archive(spark, data_dir, work_dir)
    return status.classify_flows(
        _compute_new_month_means(archive),
        status.compute_river_thresholds(archive.gradable_history()),
        "river_id",
    )


def basin_status_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each basin from 1 (driest) to 5 (wettest) for every month in the monthly store."""
    archive = Archive(spark, data_dir, work_dir)
    return status.classify_history(
        basins.compute_monthly_flows(
            archive.gradable_history(), archive["basin_rivers"]
        )
    )


def basin_dry_spells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find dry spells in the status history: runs of consecutive months in class 1 or 2.

    An unclassified month ends a run. `severe_months` counts the months in class 1.
    """
    return status.find_dry_spells(basin_status_history(spark, data_dir, work_dir))


def status_transitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count month-over-month basin class transitions for each month, including unchanged classes."""
    return status.count_transitions(basin_status_history(spark, data_dir, work_dir))


def track_drought_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Identify drought events as connected components of class 1 basin-months in space and time.

    Basins that share a map pixel are connected within a month, and each basin is connected to itself across
    consecutive months. An event is identified by its first month and the lowest basin id in that month.
    `peak_pixels` is its largest monthly pixel count. The basin-month to event mapping is written to the workspace.
    """
    archive = Archive(spark, data_dir, work_dir)
    severe_months, patches = run_concurrently(
        spark,
        lambda: droughts.select_severe_months(
            basin_status_history(spark, data_dir, archive.work.root)
        ),
        lambda: droughts.build_patches(products.refresh_pixel_coverage(archive)),
    )
    members, extents = droughts.assign_events(severe_months, patches)
    archive.work.drought_members.overwrite(members)
    return droughts.summarise_events(archive.work.drought_members.read(), extents)
