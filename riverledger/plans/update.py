"""Archive update jobs, available as individual steps and as an end-to-end pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import checkpoint, run_concurrently
from riverledger.functions.times import DAILY, HOURLY, MONTHLY
from riverledger.jobs import append, clearing, cluster, ingest, prepare, publish, route
from riverledger.jobs.river_copy import RiverCopyCheck
from riverledger.jobs.strict import StrictRun
from riverledger.jobs.weekly import WeeklyRun
from riverledger.operators import histories, series, states
from riverledger.operators.runoff import LAG_DAYS
from riverledger.sources import folders

# Default run timestamp, fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2020, 8, 9, 6)


def weekly_update_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = LAG_DAYS,
    runoff_dir: str | None = None,
) -> DataFrame:
    """Run one scheduled archive update, from landed runoff to published stores and maps.

    Returns each basin's flow and class for the months added by this run. Repeating the call resumes an interrupted
    run; once the run is complete, it is a no-op until an input changes. The workspace persists the published
    directory and the `runoff_dir` of separately landed files for all later jobs. See `jobs.weekly`.
    """
    archive = Archive(
        spark, data_dir, work_dir, published_dir, runoff_dir=runoff_dir
    ).attached()
    return WeeklyRun(archive, as_of, lag_days).run()


def strict_update_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = LAG_DAYS,
    runoff_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled update in fail-fast mode and return the result of each of its eight checks.

    Before routing: the stores match their `replica`, every region has a `state`, a day is `due`, runoff is
    admitted, no runoff file is rejected, and all `regions` are routable. After routing: every file passes the
    `append`, and the `stores` have no gaps or missing values. The CLI exits with code 1 if any check has `failed`.
    """
    archive = Archive(
        spark, data_dir, work_dir, published_dir, runoff_dir=runoff_dir
    ).attached()
    return StrictRun(archive, as_of, lag_days).run_checked()


def weekly_run_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = LAG_DAYS,
    runoff_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled update and return one summary row for each of the four stores.

    Each row has the time steps and rivers missing from the published copy before the run, the number of rows added
    and the sum of their flows, and the published copy's last time step after the run.
    """
    archive = Archive(
        spark, data_dir, work_dir, published_dir, runoff_dir=runoff_dir
    ).attached()
    run = WeeklyRun(archive, as_of, lag_days)
    run.run()
    return run.summary()


def clear_used_up_data(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = LAG_DAYS,
    runoff_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled update, then delete the intermediate data it wrote that later runs do not need.

    Returns one row per admitted runoff file, per region's flows from each file, and per region snapshot. Runoff and
    flows up to the last stored hour, and snapshots for any other hour, are `removed` only after the stores are
    published. Data written by an earlier application is reported as `expired` instead. See `jobs.clearing`.
    """
    archive = Archive(
        spark, data_dir, work_dir, published_dir, runoff_dir=runoff_dir
    ).attached()
    WeeklyRun(archive, as_of, lag_days).run()
    return clearing.clean_up_workspace(archive)


def start_new_cluster(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a new cluster to produce the same classes as the old one, and return the status of the new months.

    Seeds the working stores and fetches the full monthly store, since thresholds need all thirty baseline years.
    A month whose daily values are partly archived is `held_back`. No month is `graded` without the monthly store.
    After bootstrapping, the weekly run no longer needs any of the three input stores.
    """
    return cluster.bootstrap_cluster(
        Archive(spark, data_dir, work_dir, published_dir).attached()
    )


def seed_working_stores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Seed a new cluster's working stores by unpacking the published copy.

    The archived chunk is not copied, and existing stores are left unchanged. Returns the stores as read back,
    with a null `q` wherever the published copy has a time step but no value.
    """
    archive = Archive(spark, data_dir, work_dir, published_dir).attached()
    prepare.seed_stores(archive["published_series"], archive.work)
    committed = archive.work.stores.read().filter(
        F.col("load_id").isin(archive.loads.committed)
    )
    return committed.drop("month_start", "load_id")


def prepare_run_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover each river's flow at the last stored hour, from which routing resumes.

    Local snapshots are used if they cover all regions; otherwise a region's published snapshot takes precedence
    over its local one. `site` identifies the source. Regions with neither snapshot, and stores that differ from
    their published copy, are reported.
    """
    archive = Archive(spark, data_dir, work_dir)

    def recover_state() -> DataFrame:
        network = archive["river_network"]
        high_water_mark = archive.high_water()
        snapshots = states.select_snapshots_at(
            archive.snapshots(high_water_mark), network, high_water_mark
        )
        return prepare.recover_state(snapshots, network, high_water_mark, archive.work)

    state, _ = run_concurrently(
        spark, recover_state, lambda: prepare.check_replica(archive)
    )
    return state


def snapshot_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the retention policy to routing snapshots so that a stale local snapshot cannot be used.

    Each snapshot is `current`, `older` or `newer` relative to the last stored hour, or has a `malformed` token.
    Local snapshots are retained only if current. Retained snapshots are written to the workspace; nothing is
    deleted.
    """
    archive = Archive(spark, data_dir, work_dir)
    high_water_mark = archive.high_water()
    archive.work.kept_snapshots.overwrite(
        archive.raw("channel_states").filter(states.is_retained(high_water_mark))
    )
    return states.build_snapshot_inventory(archive["channel_states"], high_water_mark)


def plan_runoff_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Plan the next runoff downloads, with one request per calendar month.

    Requests cover the period from the hour after the last stored one until `lag_days` before the `as_of` date.
    Requests whose file has not `landed` are also written out for a downloader.
    """
    archive = Archive(spark, data_dir, work_dir)
    return ingest.plan_requests(
        archive["hourly_discharge"],
        archive["runoff_files"],
        as_of,
        lag_days,
        archive.work,
    )


def ingest_runoff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and ingest routable runoff, returning one row per cell and hour.

    A file's last day is first dropped unless it extends to 23:00. Files are then accepted in natural sort order
    as long as each is contiguous with the previous one and has a depth for all its cells in every hour. Rejected
    files are reported with a reason.
    """
    archive = Archive(spark, data_dir, work_dir)
    return ingest.admit_runoff(
        archive.landing() or archive["runoff_grid"], archive.high_water(), archive.work
    )


def _build_routing_run(archive: Archive) -> route.RoutingRun:
    """Build a routing run for all landed runoff from the saved state, reading each region from its own directory."""

    def load_initial_state() -> tuple[DataFrame, datetime | None]:
        high_water_mark = archive.high_water()
        return archive.starting_state(high_water_mark), high_water_mark

    def load_regions() -> list[DataFrame]:
        prepare.install_regions(archive)
        return prepare.read_regions(archive.work)

    input_fingerprint = archive.fingerprint(*route.ROUTED_FROM)
    (state, high_water_mark), (network, weights) = run_concurrently(
        archive.spark, load_initial_state, load_regions
    )
    run_digest = folders.compute_digest("landed", high_water_mark, input_fingerprint)
    return route.RoutingRun(
        archive["runoff_grid"],
        network,
        weights,
        state,
        high_water_mark,
        basis=run_digest,
    )


def route_regions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route landed runoff into hourly discharge for every river using the Muskingum method.

    Routing starts from the state at the last stored hour and stops before the first day with a missing hour
    or depth. Regions with a cycle, or without parameters, weights or state, are reported and skipped.
    Flows can be negative and are not clamped. A rerun skips completed regions unless an input has changed.
    """
    archive = Archive(spark, data_dir, work_dir)
    run = _build_routing_run(archive)
    workspace = archive.work
    run_concurrently(
        spark, lambda: run.route_pending(workspace), lambda: run.report(workspace)
    )
    return run.discharge(workspace).drop("file_name")


def resume_routing_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route in two attempts, with the second resuming from the first, and return the final state.

    The first attempt stops after half of the regions. The second detects completed regions solely from their
    final snapshots. `attempt` identifies which attempt routed each river.
    """
    archive = Archive(spark, data_dir, work_dir)
    run = _build_routing_run(archive)
    workspace = archive.work
    run_concurrently(
        spark,
        lambda: run.route_pending(workspace, through_vpu=run.median_region()),
        lambda: run.report(workspace),
    )
    run.route_pending(workspace)
    return run.final_state(workspace)


def export_forecast_inits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the state at the last stored hour as the forecast model's initial flows, partitioned by region.

    A region's published snapshot takes precedence over its local one. Negative flows are clamped to 0 in the
    export only.
    """
    archive = Archive(spark, data_dir, work_dir)
    high_water_mark = archive.high_water()
    state = archive.starting_state(high_water_mark)
    return route.export_forecast_inits(
        state.filter("site IS NOT NULL"), high_water_mark, archive.work
    )


def append_routed_discharge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append staged discharge to the hourly store and its daily means to the daily store.

    Files are accepted in natural sort order as long as each is contiguous with the store, ends at 23:00 and has
    a value for exactly the stored rivers in every hour. Existing rows are never modified. Returns the appended
    rows; rejected files and store integrity errors are reported. A failed file blocks all later files until it
    is changed or removed.
    """
    archive = Archive(spark, data_dir, work_dir)
    hourly = archive.store[HOURLY]
    daily = archive.store[DAILY]
    workspace = archive.work
    appended = append.append_discharge(
        archive["staged_discharge"], hourly, daily, hourly.last_step(), workspace
    )
    append.verify_stores(hourly, daily, workspace)
    return appended


def backfill_daily_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a daily store that lags behind the hourly store, and return the added means.

    A river-day is backfilled if it has all 24 hourly rows and no daily row. Rows with a null value are not replaced.
    """
    archive = Archive(spark, data_dir, work_dir)
    return append.backfill_daily(archive["hourly_discharge"], archive.store[DAILY])


def update_monthly_stores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the due months to both layouts of the monthly store, and return their means.

    A month is due if it is in the daily store but not the monthly store; the latest month must also include its
    last day. The monthly mean is the average of the available daily means.
    """
    archive = Archive(spark, data_dir, work_dir)
    months = append.get_ready_months(archive, archive.due_months())
    return append.append_monthly_means(archive, archive.month_means(months), months)


def rechunk_monthly_by_river(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the monthly store to one row per river, so that a full history takes a single read.

    Months and values are parallel arrays in time order. `river_chunk` buckets the rivers into groups of 250 by
    id, and each file holds a sorted range of complete chunks.
    """
    archive = Archive(spark, data_dir, work_dir)
    river_histories = series.river_histories(archive["monthly_discharge"])
    archive.work.river_histories.overwrite(
        river_histories.repartitionByRange("river_chunk")
    )
    return archive.work.river_histories.read()


def basin_river_histories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the full monthly history of every river listed in a basin, e.g. for status map charts.

    Months and values are parallel arrays in time order. They are read from the by-river store, which is built first
    if it does not exist. Only ranges that contain a listed river are scanned.
    """
    archive = Archive(spark, data_dir, work_dir)
    append.update_by_river_store(archive.store[MONTHLY], archive.work)
    return (
        archive.work.monthly_by_river()
        .read_rivers(archive["basin_rivers"])
        .drop("archived")
    )


def publish_stores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Upsert the working stores into the published copy, and return the changes.

    A value is an `insert` if its time step is missing from the copy and an `update` if the copy's value differs.
    Archived time steps are never published, and nothing is deleted.
    """
    return publish.publish_stores(
        Archive(spark, data_dir, work_dir, published_dir).attached()
    )


def publish_river_histories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Reconcile the published by-river store with the monthly store, append the due months, and publish both.

    Returns, per published river, the counts of missing, extra and changed months before publishing, the number of
    months sent, and an overview of the resulting history. Each difference is also reported individually. Archived
    months are never published.
    """
    archive = Archive(spark, data_dir, work_dir, published_dir).attached()
    months = append.get_ready_months(archive, archive.due_months())
    append.append_monthly_means(archive, archive.month_means(months), months)
    comparison = checkpoint(
        publish.compare_histories(
            archive, archive["monthly_discharge"], archive["published_series"]
        )
    )
    differences = archive.work.report(
        "monthly_layouts_differ", histories.differences(comparison, months)
    )
    publish.send_histories(archive, comparison)
    diff_types = {
        f"{diff_type}_months": diff_type
        for diff_type in ("lacking", "extra", "changed")
    }
    diff_counts = differences.groupBy("river_id").agg(
        *(
            F.count_if(F.col("difference") == diff_type).cast("int").alias(name)
            for name, diff_type in diff_types.items()
        )
    )
    return (
        diff_counts.join(
            histories.levelled(comparison).select("river_id", "sent_months"),
            "river_id",
            "right",
        )
        .fillna(0, list(diff_types))
        .join(histories.overview(archive.public.monthly_by_river().read()), "river_id")
    )


def audit_river_histories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Find river-months that are `lacking`, `extra` or `changed` in the published by-river store.

    Merkle trees locate the river ranges and months that differ from the working store, and only those are read.
    Archived values are not compared. A store that does not exist yet is first built from its monthly series.
    """
    archive = Archive(spark, data_dir, work_dir, published_dir)
    append.update_by_river_store(archive.store[MONTHLY], archive.work)
    if not (published_store := archive.public.monthly_by_river()).exists():
        published_store.overwrite(
            histories.from_chunks(archive["published_series"]),
            like=archive.work.monthly_by_river(),
        )
    return archive.work.report(
        "by_river_differences", RiverCopyCheck(archive).differences()
    )
