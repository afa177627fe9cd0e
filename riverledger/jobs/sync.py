"""Sync one folder tree to another, file by file. Listing, comparison and copying all run on the executors."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import materialize, union_all
from riverledger.kernels import files
from riverledger.sources import folders, inventory
from riverledger.sources.workspace import Workspace

SOURCE, TARGET = "source", "target"

_FILE_IDENTITY_COLUMNS = ["side", "path", "size_bytes", "modified_ns"]


def build_file_inventory(roots: dict[str, str], previous_df: DataFrame) -> DataFrame:
    """List the files in both folders, computing a `checksum` where path and size match on both sides.

    A file whose size and modification time match `previous_df` reuses its checksum and is not read. Files deleted
    between listing and reading are omitted.
    """
    is_temp_file = (F.col("side") == TARGET) & F.col("path").rlike(
        rf"(^|/)\.[0-9a-f]{{64}}\{files.IN_PROGRESS_SUFFIX}$"
    )
    files_df = materialize(
        inventory.list_trees(previous_df.sparkSession, roots)
        .filter(~is_temp_file)
        .withColumn(
            "has_twin", F.count("*").over(Window.partitionBy("path", "size_bytes")) > 1
        )
        .join(
            previous_df.select(*_FILE_IDENTITY_COLUMNS, "checksum"),
            _FILE_IDENTITY_COLUMNS,
            "left",
        )
    )
    needs_checksum = F.col("has_twin") & F.isnull("checksum")
    hashed_df = inventory.with_checksums(
        files_df.filter(needs_checksum).select(_FILE_IDENTITY_COLUMNS), roots
    ).filter("checksum IS NOT NULL")
    return materialize(
        hashed_df.unionByName(files_df.filter(~needs_checksum).drop("has_twin"))
    )


def diff_inventory(inventory_df: DataFrame) -> DataFrame:
    """Return a `verdict` for each path: `new` (source only), `lost` (target only), `changed` or `same`."""
    source_df, target_df = (
        inventory_df.filter(F.col("side") == side).selectExpr(
            "path", f"size_bytes AS {side}_bytes", f"checksum AS {side}_sum"
        )
        for side in (SOURCE, TARGET)
    )
    verdict_sql = """CASE WHEN target_bytes IS NULL THEN 'new' WHEN source_bytes IS NULL THEN 'lost'
                      WHEN source_sum = target_sum THEN 'same' ELSE 'changed' END AS verdict"""
    return source_df.join(target_df, "path", "full").selectExpr(
        "path", verdict_sql, "source_bytes", "target_bytes"
    )


def _copy_files(pending_df: DataFrame, source_uri: str, target_uri: str) -> DataFrame:
    """Copy the given source files and return the per-file results of `files.copy`."""
    files_df = inventory.repartition_by_size(
        pending_df.select("path", "size_bytes", "modified_ns")
    )
    schema = "path string, size_bytes bigint, modified_ns bigint, is_blocked boolean, checksum string, copied_ns bigint"
    return materialize(
        files_df.mapInArrow(
            partial(files.copy, source=source_uri, target=target_uri), schema
        )
    )


def _update_inventory_after_copy(
    inventory_df: DataFrame, copied_df: DataFrame
) -> DataFrame:
    """Upsert the copied files into both sides of the inventory, using the checksums computed during the copy."""
    unpivot_sql = f"stack(2, '{SOURCE}', modified_ns, '{TARGET}', copied_ns) AS (side, modified_ns)"
    synced_df = copied_df.selectExpr("path", "size_bytes", "checksum", unpivot_sql)
    return union_all([inventory_df.join(copied_df, "path", "left_anti"), synced_df])


def sync_folders(
    source: str,
    target: str,
    workspace: Workspace,
    dry_run: bool = False,
    rehash: bool = False,
) -> DataFrame:
    """Copy new and changed files from `source` to `target`, and return the pre-copy result of `diff_inventory`.

    Files that exist only in `target` are not deleted. Each file is replaced atomically, so readers never see a partial
    copy. The post-copy inventory is saved in the workspace, and the next call only reads files whose size or
    modification time has changed, unless `rehash` is set.

    `source` may be modified concurrently. A file that changes or is deleted during the job is reported in
    `files_in_flux`, and the target keeps its previous version until a later call. If a path is a file on one side and
    a folder on the other, nothing is replaced and the affected files are reported in `files_blocked`.
    """
    spark = workspace.spark
    roots = {SOURCE: source, TARGET: target}
    source_uri, target_uri = (
        f"{folders.to_uri(spark, root).rstrip('/')}/" for root in roots.values()
    )
    if not folders.exists(spark, source):
        raise FileNotFoundError(f"There is no folder {source}.")
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError("Neither folder may lie inside the other.")

    pair_key = folders.compute_digest(source_uri, target_uri)
    inventory_df = build_file_inventory(
        roots, workspace.file_inventory.read([] if rehash else [pair_key])
    )
    diff_df = materialize(diff_inventory(inventory_df))
    workspace.report("files_differ", diff_df.filter("verdict != 'same'"))
    if not dry_run:
        pending_df = inventory_df.filter(F.col("side") == SOURCE).join(
            diff_df.filter("verdict != 'same'"), "path", "left_semi"
        )
        results_df = _copy_files(pending_df, source_uri, target_uri)
        workspace.report(
            "files_in_flux",
            results_df.filter("checksum IS NULL AND NOT is_blocked").select("path"),
        )
        workspace.report(
            "files_blocked", results_df.filter("is_blocked").select("path")
        )
        inventory_df = _update_inventory_after_copy(
            inventory_df, results_df.filter("checksum IS NOT NULL")
        )
    root = F.when(F.col("side") == SOURCE, source_uri).otherwise(target_uri)
    workspace.file_inventory.replace_partitions(
        inventory_df.withColumns({"root": root, "folder_pair": F.lit(pair_key)})
    )
    return diff_df
