"""Maintenance commands for a workspace, directory or file. Each takes a SparkSession and returns a DataFrame."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.execution import create_local_df
from riverledger.jobs import clearing, compaction, map_archive, state_import, sync
from riverledger.operators import maps
from riverledger.sources.inputs import InputTables
from riverledger.sources.landing import RunoffLanding
from riverledger.sources.workspace import Workspace


def configure_workspace(
    spark: SparkSession,
    work_dir: str,
    published_dir: str | None = None,
    runoff_dir: str | None = None,
    thresholds_file: str | None = None,
    outlines_file: str | None = None,
) -> DataFrame:
    """Persist the directory and file paths used by a workspace's jobs, and return all configured paths.

    Omitted settings are left unchanged. An empty string resets a setting to its default.
    """
    workspace = Workspace.open(spark, work_dir)
    workspace.attach(
        published_dir=published_dir,
        runoff_dir=runoff_dir,
        thresholds_file=thresholds_file,
        outlines_file=outlines_file,
    )
    return create_local_df(
        spark, list(asdict(workspace.places()).items()), "place string, path string"
    )


def sync_folders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    work_dir: str | None = None,
    dry_run: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Report each file in two directory trees as `new`, `changed`, `lost` or `same`, and copy new and changed files.

    Supports any number and type of files and compares them by content. Nothing is deleted. Later calls with the same
    `work_dir` read only files whose size or modification time has changed, unless `reread` is set. A file modified
    during the sync is deferred to the next call and listed in `reports/files_in_flux`.
    """
    return sync.sync_folders(
        source_dir, target_dir, Workspace.open(spark, work_dir), dry_run, reread
    )


def check_landed_files(spark: SparkSession, runoff_dir: str) -> DataFrame:
    """Find files that must be downloaded again because they are truncated, corrupt or missing runoff grid columns.

    Returns each file's part count, size in bytes, and either its row count or its `fault`. Ingestion rejects files
    for the same errors.
    """
    landing = RunoffLanding(spark, runoff_dir)
    return landing.screen(landing.digests)


def import_snapshots(
    spark: SparkSession, data_dir: str, states_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import snapshot files that contain only flows, matching values to each region's rivers by row position.

    Files must be in a partition directory such as `vpu=7` and have a timestamp suffix, as in
    `state_202006212300.parquet`. Files with the wrong row count are rejected and reported. Routing and the forecast
    export then start from the imported snapshots.
    """
    network = InputTables(spark, data_dir)["river_network"]
    return state_import.import_snapshots(
        states_dir, network, Workspace.open(spark, work_dir)
    )


def backfill_maps(
    spark: SparkSession,
    data_dir: str,
    thresholds_file: str,
    outlines_file: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Render a status map for every stored month that lacks one, using prebuilt thresholds and GeoParquet outlines.

    Maps keep the outlines' coordinate reference system; projected outlines are reported and never rendered. Returns
    pixel counts per map and class, computed from the stored tiles.
    """
    archive = Archive(
        spark,
        data_dir,
        work_dir,
        thresholds_file=thresholds_file,
        outlines_file=outlines_file,
    )
    return maps.class_counts(map_archive.backfill_maps(archive))


def compact_histories(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Compact the segments created by monthly appends in the working and published by-river stores.

    Readers see the same values throughout. Returns each store's file count and size in bytes before and after.
    Appends compact small segments automatically; this also merges the large ones, leaving one segment per range.
    """
    return compaction.compact_river_histories(Archive(spark, data_dir, work_dir))


def list_used_up_data(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """List a workspace's runoff, routed flows and snapshots, flagging those no longer needed. Nothing is deleted.

    The expired paths, including those of obsolete records, are written to `reports/expired_paths`.
    """
    return clearing.clean_up_workspace(Archive(spark, data_dir, work_dir), dry_run=True)
