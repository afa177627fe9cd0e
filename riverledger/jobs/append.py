"""Incremental appends to the hourly, daily and monthly stores.

Hourly rows and their daily means are committed atomically in one load. Of the two monthly layouts, the one that
determines which months are still pending is committed last, and the other skips values that it already contains.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import checkpoint, run_concurrently, run_with_metrics
from riverledger.functions.times import (
    DAILY,
    HOURLY,
    MONTHLY,
    ONE_HOUR,
    timestamp_ntz_lit,
    month_of,
)
from riverledger.jobs.refusals import Refusals
from riverledger.operators import (
    admission,
    histories,
    series,
    staged,
    store_checks,
    strips,
)
from riverledger.sources.river_store import RiverStore
from riverledger.sources.stores import SeriesStore
from riverledger.sources.workspace import Workspace


def get_discharge_rejections(routed: DataFrame, workspace: Workspace) -> Refusals:
    """Return the record of routed files that have failed validation in this workspace."""
    return Refusals(workspace.note("refused_discharge"), routed, staged.file_strips)


def validate_discharge_files(
    routed: DataFrame,
    hourly: SeriesStore,
    high_water: datetime | None,
    rejections: Refusals,
) -> tuple[DataFrame, DataFrame]:
    """Return each routed file's validation result, and file statistics for the rows after `high_water`.

    Accepted files lie after `high_water`, so the statistics cover them.
    """
    extents, file_stats, summary = run_concurrently(
        routed.sparkSession,
        lambda: checkpoint(staged.get_file_extents(routed)),
        lambda: checkpoint(
            staged.compute_file_stats(
                routed.filter(F.col("step_time") > timestamp_ntz_lit(high_water))
            )
        ),
        hourly.summary,
    )
    files = staged.with_validation_errors(
        file_stats, extents, summary.filter("axis = 'river'")
    )
    return (
        checkpoint(admission.judge_files(files, high_water, rejections.standing)),
        file_stats,
    )


def _split_by_month(df: DataFrame, file_stats: DataFrame) -> dict[date, DataFrame]:
    """Split `df` by the months in `file_stats`, reading only the files that overlap each month."""
    files = (
        file_stats.groupBy(month_of("period")).agg(F.collect_set("file_name")).collect()
    )
    return {
        month: series.select_months(df.filter(F.col("file_name").isin(names)), [month])
        for month, names in files
    }


def append_discharge(
    routed: DataFrame,
    hourly: SeriesStore,
    daily: SeriesStore,
    high_water: datetime | None,
    workspace: Workspace,
) -> DataFrame:
    """Append the routed files that pass validation, along with their daily means, and return the appended rows.

    `high_water` is the latest stored hour before this append. Rerunning with the same value is idempotent.
    Files that contain every hour exactly once and in order, as routing writes them, are stored without a shuffle.
    """
    rejections = get_discharge_rejections(routed, workspace)
    validation_results, file_stats = validate_discharge_files(
        routed, hourly, high_water, rejections
    )
    accepted_files = admission.admitted_names(validation_results)

    def record_validation_results() -> None:
        workspace.report(
            "routed_files_set_aside", validation_results.filter("verdict != 'admitted'")
        )
        rejections.record(validation_results)

    if not accepted_files:
        record_validation_results()
        return store_checks.stacked(
            {HOURLY: hourly.read_load(), DAILY: daily.read_load()}
        )
    first_hour = high_water + ONE_HOUR
    is_accepted = F.col("file_name").isin(accepted_files)
    accepted_df = routed.filter(
        is_accepted & (F.col("step_time") > timestamp_ntz_lit(high_water))
    )
    file_stats = file_stats.filter(is_accepted)
    if (
        staged.can_write_without_shuffle(file_stats)
        and hourly.read(first_hour).isEmpty()
    ):
        daily_means = series.means_to_series(file_stats, "period")
        append_hourly = partial(hourly.extend, _split_by_month(accepted_df, file_stats))
    else:
        packed_df = checkpoint(staged.file_strips(accepted_df))
        daily_means = series.means_to_series(
            series.compute_daily_means(packed_df), "flow_date"
        )
        hourly_df = strips.unpack(
            strips.in_shares(packed_df, "period", "river_id"), HOURLY
        )
        append_hourly = partial(hourly.append, hourly_df, first_hour, rebalance=False)
    with hourly.loads.load() as load_id:
        appended_hourly, appended_daily, _ = run_concurrently(
            workspace.spark,
            lambda: append_hourly(load_id=load_id),
            lambda: daily.append(daily_means, first_hour.date(), load_id=load_id),
            record_validation_results,
        )
    return store_checks.stacked({HOURLY: appended_hourly, DAILY: appended_daily})


def verify_stores(
    hourly: SeriesStore, daily: SeriesStore, workspace: Workspace
) -> None:
    """Report time gaps and rivers with missing values across both entire stores, using their ledger summaries."""
    summaries = dict(
        zip(
            (HOURLY, DAILY),
            run_concurrently(workspace.spark, hourly.summary, daily.summary),
            strict=True,
        )
    )
    steps = {
        cadence: summary.filter("axis = 'time'")
        for cadence, summary in summaries.items()
    }
    run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "uneven_steps",
            store_checks.unbroken_runs(steps).filter("skipped_steps IS NOT NULL"),
        ),
        lambda: workspace.report(
            "rivers_with_missing_values", store_checks.missing_values(summaries)
        ),
    )


def backfill_daily(hourly_df: DataFrame, daily: SeriesStore) -> DataFrame:
    """Append and return the means of days that are complete in the hourly store but missing from the daily store."""
    first_hour = hourly_df.agg(F.min("step_time")).first()[0]
    existing = daily.read(first_hour and first_hour.date()).selectExpr(
        "river_id", "to_date(step_time) AS flow_date"
    )
    daily_means = series.compute_complete_day_means(
        series.pack_river_strips(hourly_df, HOURLY)
    )
    missing = daily_means.join(
        existing.distinct(), ["river_id", "flow_date"], "left_anti"
    )
    missing, metrics = run_with_metrics(
        checkpoint, missing, first_day=F.min("flow_date")
    )
    if metrics["first_day"]:
        daily.append(series.means_to_series(missing, "flow_date"), metrics["first_day"])
    return missing


def filter_blocked_months(
    workspace: Workspace, pending: Sequence[date], **blockers: Collection[date]
) -> list[date]:
    """Return the `pending` months not listed in any of the `blockers`, and report the rest with their reasons."""
    blocked = [
        (month, reason)
        for reason, months in blockers.items()
        for month in pending
        if month in months
    ]
    workspace.report(
        "months_held_back",
        workspace.spark.createDataFrame(
            blocked, "month_start date, reason string"
        ).coalesce(1),
    )
    return [month for month in pending if month not in dict(blocked)]


def get_ready_months(
    archive: Archive, pending: Sequence[date], for_grading: bool = False
) -> list[date]:
    """Return the `pending` months that can be averaged, and optionally classified, even if seeding skipped old data."""
    if not any(archive.store[cadence].is_partial() for cadence in (DAILY, MONTHLY)):
        return list(pending)
    needs_baseline = for_grading and not archive.places.thresholds_file
    return filter_blocked_months(
        archive.work,
        pending,
        daily_values_unavailable=archive.unavailable_months(DAILY),
        baseline_unavailable=(
            pending if needs_baseline and archive.absent_baseline() else ()
        ),
    )


def update_by_river_store(
    by_month: SeriesStore,
    workspace: Workspace,
    new_df: DataFrame | None = None,
    months: Collection[date] = (),
) -> None:
    """Add `new_df` for `months` to the by-river store, with a full rebuild on first use or if the history changed."""
    by_river = workspace.monthly_by_river()
    if by_river.basis() != by_month.origin():
        monthly_df = (
            by_month.read() if new_df is None else by_month.read().unionByName(new_df)
        )
        write_river_histories(by_river, monthly_df, by_month.origin())
    elif new_df is not None:
        append_river_histories(by_river, new_df, months)


def write_river_histories(
    store: RiverStore, monthly_df: DataFrame, source_version: str = ""
) -> None:
    """Overwrite a by-river store with `monthly_df`. One shuffle both groups each river's years and sets the layout."""
    store.divide(monthly_df)
    store.overwrite(
        histories.pack(monthly_df, in_order=True), source_version, rebalance=False
    )


def append_river_histories(
    store: RiverStore, monthly_df: DataFrame, months: Collection[date]
) -> None:
    """Upsert `monthly_df` for `months` into a by-river store, skipping values that it already contains."""
    store.upsert(
        histories.changes(
            histories.side_by_side(histories.pack(monthly_df), store.read(months))
        )
    )


def append_monthly_means(
    archive: Archive, means: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Append the per-river `means` for `months` to both monthly layouts and return them."""
    by_month = archive.store[MONTHLY]
    workspace = archive.work
    if months:
        means = checkpoint(means)
        monthly_df = series.means_to_series(means, "month_start")
        with archive.loads.load() as load_id:
            run_concurrently(
                archive.spark,
                lambda: update_by_river_store(by_month, workspace, monthly_df, months),
                lambda: by_month.append(monthly_df, min(months), load_id=load_id),
            )
    elif workspace.monthly_by_river().exists():
        update_by_river_store(by_month, workspace)
    return means
