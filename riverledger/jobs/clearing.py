"""Workspace cleanup: find obsolete data and delete it where allowed.

The next run resumes from the latest stored hour. It needs that hour's snapshots and the runoff and routed flows after
it. All other intermediate data passed between jobs is obsolete once the stores are published.

An application only deletes data that it wrote itself. Data left by earlier applications is marked `expired` instead,
and its paths are reported for the site's own retention tool.
"""

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import checkpoint, create_local_df, union_all
from riverledger.functions.names import to_discharge_file_name, to_runoff_file_name
from riverledger.functions.times import (
    DAILY,
    HOURLY,
    format_time_token,
    timestamp_ntz_lit,
)
from riverledger.jobs import publish, river_copy, route, weekly
from riverledger.sources import folders
from riverledger.sources.tables import Table
from riverledger.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Intermediate tables passed between jobs, mapped to their item kind and time column.
_CONSUMED_TABLES = {
    "routed_discharge": ("routed", "step_time"),
    "admitted_runoff": ("runoff", "valid_time"),
    "start_states": ("state", "state_time"),
    "final_states": ("state", "state_time"),
}


def _summarize_table_folders(workspace: Workspace, table_name: str) -> DataFrame:
    """Aggregate a table's `last_time` and `size_bytes` by top-level partition (`folder`) and region."""
    (kind, time_col), table = _CONSUMED_TABLES[table_name], getattr(
        workspace, table_name
    )
    region_expr = "vpu" if "vpu" in table.partitions else "bigint(null) AS vpu"
    df = table.read_folders(
        [f"{table.path}/{folder}" for folder in table.folder_names()], with_files=True
    )
    return (
        df.selectExpr(
            f"{table.partitions[0]} AS folder",
            region_expr,
            time_col,
            "location",
            "size_bytes",
        )
        .groupBy("folder", "vpu", "location", "size_bytes")
        .agg(F.max(time_col).alias("last_time"))
        .groupBy("folder", "vpu")
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .withColumns({"table_name": F.lit(table_name), "kind": F.lit(kind)})
    )


def _get_cleanup_blocker(archive: Archive) -> str | None:
    """Return the reason cleanup cannot run yet, or None if it can."""
    if archive.work.note(weekly.RUN_RECORD).read({}).get("ended_in", "") is None:
        return "a run is unfinished"
    backlog_days = publish.series_backlog(archive).days
    if backlog_days is None or backlog_days[HOURLY.name] or backlog_days[DAILY.name]:
        return "the hourly and daily stores are not published in full"
    return None


def _find_orphaned_records(
    archive: Archive, high_water: datetime | None
) -> Iterator[str]:
    """Yield the paths of metadata notes, summaries, loads and segments that are no longer referenced."""

    def find_stale_parts(table: Table, live_parts: dict) -> Iterator[str]:
        return (
            path
            for part, path in table.folder_paths().items()
            if part not in live_parts
        )

    workspace = archive.work
    for name in folders.list_children(archive.spark, f"{workspace.root}/notes"):
        is_stale = (
            high_water
            and route.ROUTING_RECORD
            < name
            < route.ROUTING_RECORD + format_time_token(high_water)
        )
        yield from (
            [workspace.note(name).path]
            if is_stale
            else workspace.note(name).superseded()
        )
    for store in archive.store.values():
        yield from find_stale_parts(store.ledger.table, store.parts())
    yield from find_stale_parts(
        archive.published_ledger.table, archive.published_parts()
    )
    for tree in river_copy.hash_trees(archive):
        yield from find_stale_parts(tree.table, tree.parts())
    yield from archive.loads.abandoned()
    yield from workspace.monthly_by_river().superseded()


def clean_up_workspace(archive: Archive, dry_run: bool = False) -> DataFrame:
    """Delete obsolete data and return a `verdict` per runoff file, routed file and snapshot in the workspace.

    The verdict is `kept`, `removed` or `expired`. Orphaned records are handled the same way but get no result row.
    Everything is kept while a run is unfinished or the stores are unpublished. The record of rejected files, streaming
    directories and data visible to readers are never touched. A `dry_run` returns the same rows but deletes nothing.
    """
    spark = archive.spark
    workspace = archive.work
    high_water = archive.high_water()
    summary = checkpoint(
        union_all(
            _summarize_table_folders(workspace, name) for name in _CONSUMED_TABLES
        )
    )
    cutoff = timestamp_ntz_lit(high_water)
    is_obsolete = F.when(
        F.col("kind") == "state", F.col("last_time") != cutoff
    ).otherwise(F.col("last_time") <= cutoff)
    obsolete_paths: dict[tuple[str, str], str] = {}
    if blocker := _get_cleanup_blocker(archive):
        log.warning("nothing is cleared: %s", blocker)
    else:
        paths = {
            name: getattr(workspace, name).folder_paths() for name in _CONSUMED_TABLES
        }
        obsolete_df = (
            summary.groupBy("table_name", "folder")
            .agg(F.bool_and(is_obsolete).alias("is_used"))
            .filter("is_used")
        )
        obsolete_paths = {
            (name, folder): paths[name][folder]
            for name, folder, _ in obsolete_df.collect()
        }

    candidate_paths = (
        []
        if blocker
        else [*obsolete_paths.values(), *_find_orphaned_records(archive, high_water)]
    )
    owned_paths = dict.fromkeys(filter(folders.is_own, candidate_paths))
    expired_rows = [
        (path,) for path in candidate_paths if dry_run or path not in owned_paths
    ]
    workspace.report(
        "expired_paths", create_local_df(spark, expired_rows, "path string").coalesce(1)
    )
    if not dry_run:
        for path in owned_paths:
            folders.remove(spark, path)

    status_rows = [
        (*key, "removed" if path in owned_paths else "expired")
        for key, path in obsolete_paths.items()
    ]
    status_df = create_local_df(
        spark, status_rows, "table_name string, folder string, verdict string"
    )
    source_files = summary.filter("kind = 'runoff'").select(
        F.lit("routed").alias("kind"),
        to_discharge_file_name("folder").alias("folder"),
        F.col("folder").alias("origin"),
    )
    name = F.coalesce(
        "origin",
        F.when(F.col("kind") == "routed", to_runoff_file_name("folder")),
        "folder",
    )
    return (
        summary.join(status_df, ["table_name", "folder"], "left")
        .fillna("kept", "verdict")
        .join(source_files, ["kind", "folder"], "left")
        .groupBy("kind", F.concat_ws("/", "vpu", name).alias("item_name"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.min("verdict").alias("verdict"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
