"""File listings as DataFrames, so that they can be aggregated and joined at any scale.

`list_data_files` lists the files visible to Spark readers, on any Hadoop file system. `list_trees` lists all files,
including hidden and empty ones, on file systems that PyArrow can open from the executors: shared disks, HDFS, S3, GCS
and Azure.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import (
    create_local_df,
    materialize,
    run_with_metrics,
    create_empty_df,
    union_all,
)
from riverledger.kernels import files
from riverledger.operators.running import with_running_aggregate
from riverledger.sources import folders

_DATA_FILES_SCHEMA = (
    "path string, location string, size_bytes bigint, modified_ns bigint"
)
_ENTRIES_SCHEMA = (
    "side string, path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)

# File sizes are skewed, so use more tasks than cores.
_TASKS_PER_CORE = 2

# Target bytes per task, which bounds the cost of a retry, and the estimated cost in bytes of opening a file.
TASK_BYTES = 2**30
OPEN_COST_BYTES = 2**20

_NUM_BUCKETS = 4096


def list_data_files(
    spark: SparkSession, root: str, entries: Iterable[str] | None = None
) -> DataFrame:
    """List the data files under `root`, or under the given `entries` (which must exist), without opening them.

    Each row has the file's `path` relative to `root`, its `size_bytes` and `modified_ns`, and a `location` that matches
    `_metadata.file_path` when the file is read.
    """
    if entries is None:
        paths = [root] if folders.exists(spark, root) else []
    else:
        paths = [f"{root}/{folders.escape_glob(entry)}" for entry in entries]
    if not paths:
        return create_empty_df(spark, _DATA_FILES_SCHEMA)
    root_prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{folders.depth(spark, root)}}}/?"
    )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select(
        F.regexp_replace("path", root_prefix_pattern, "").alias("path"),
        F.col("_metadata.file_path").alias("location"),
        F.col("length").alias("size_bytes"),
        F.expr("1000 * unix_micros(modificationTime) AS modified_ns"),
    ).coalesce(spark.sparkContext.defaultParallelism)


def listing_digest() -> Column:
    """Aggregate `list_data_files` rows into a `digest` that changes when a file is added, removed or rewritten."""
    return F.expr(
        "lower(hex(xxhash64(count(*), bit_xor(xxhash64(location, size_bytes, modified_ns))))) AS digest"
    )


def digests(
    spark: SparkSession, root: str, entries: Iterable[str], depth: int = 1
) -> dict[str, str]:
    """Return the `listing_digest` of each file or directory `depth` levels below `root`, limited to `entries`."""
    if not (entries := list(entries)):
        return {}
    by_prefix = list_data_files(spark, root, entries).groupBy(
        F.substring_index("path", "/", depth)
    )
    return dict(sorted(by_prefix.agg(listing_digest()).collect()))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return the `listing_digest` of a single file or directory."""
    return list_data_files(spark, path).agg(listing_digest()).first()[0]


def repartition_listing(
    df: DataFrame, key: str = "path", *extra_keys: str
) -> DataFrame:
    """Repartition a listing into a fixed number of tasks, since its tiny rows do not reflect the work per file."""
    return df.repartition(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        key,
        *extra_keys,
    )


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a listing into tasks balanced by `size_bytes`, scaling the task count with the total size.

    Files are assigned to partitions by cumulative size, so no task exceeds the target size by more than one file.
    """
    cost = F.col("size_bytes") + OPEN_COST_BYTES
    bucket = F.pmod(F.xxhash64("path"), F.lit(_NUM_BUCKETS))
    cumulative_df = with_running_aggregate(
        files_df, "ahead", F.sum, cost, keys=(), bucket=bucket, order=["path"]
    )
    cumulative_df, metrics = run_with_metrics(
        materialize, cumulative_df, total=F.sum(cost)
    )
    total_bytes = metrics["total"] or 0
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(total_bytes // (_TASKS_PER_CORE * cores) + 1, TASK_BYTES)
    return cumulative_df.repartitionById(
        total_bytes // target_bytes + 1,
        F.expr(f"int(coalesce(ahead, 0) div {target_bytes}L)"),
    ).drop("ahead")


def list_trees(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Recursively list all files under `roots`, with `side` (the root's key), `path`, `size_bytes` and `modified_ns`.

    The listing runs breadth-first on the executors, one directory level per pass. A missing root yields no files.
    """
    list_folders = partial(
        files.list_folders,
        roots={side: folders.to_uri(spark, root) for side, root in roots.items()},
    )
    pending_df = create_local_df(
        spark, [(side, "") for side in roots], "side string, path string"
    )
    level_dfs = []
    while True:
        level_df, metrics = run_with_metrics(
            materialize,
            pending_df.mapInArrow(list_folders, _ENTRIES_SCHEMA),
            deeper=F.count_if("is_folder"),
        )
        level_dfs.append(level_df)
        if not metrics["deeper"]:
            return union_all(level_dfs).filter("NOT is_folder").drop("is_folder")
        pending_df = repartition_listing(
            level_df.filter("is_folder").select("side", "path")
        )


def with_checksums(files_df: DataFrame, roots: Mapping[str, str]) -> DataFrame:
    """Add a `checksum` of each file's contents to rows from `list_trees`."""
    uris = {
        side: folders.to_uri(files_df.sparkSession, root)
        for side, root in roots.items()
    }
    schema = f"{files_df.schema.toNullable().toDDL()}, checksum string"
    return repartition_by_size(files_df).mapInArrow(
        partial(files.add_checksums, roots=uris), schema
    )
