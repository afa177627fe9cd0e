"""Bootstrap a new cluster from the published data alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.execution import (
    checkpoint,
    run_concurrently,
    run_with_metrics,
    estimate_num_partitions,
)
from riverledger.functions.times import DAILY, MONTHLY
from riverledger.jobs import append, prepare, products
from riverledger.operators import basins, replica, series, status
from riverledger.sources import folders
from riverledger.sources.stores import FETCHED_MARKER

_FETCHED_LOAD_NAME = "fetched"


def fetch_monthly_store(archive: Archive) -> tuple[bool, DataFrame]:
    """Copy the entire by-month store into the workspace once, or report that it could not be fetched.

    Returns whether the store is available and a checkpoint of the fetched rows. Each task sorts all the rows that it
    writes to month partitions, so the number of tasks scales with the row count.
    """
    store = archive.work.store(MONTHLY, loads=archive.loads)
    fetched_df = None
    if not store.is_marked(FETCHED_MARKER) and store.name in archive.inputs:
        df, metrics = run_with_metrics(
            checkpoint,
            series.deduplicate_series(archive.inputs[store.name], MONTHLY),
            size=F.count("*"),
        )
        # An empty store accepts every row, so there is no need to read them back.
        fetched_df = None if store.table.folder_names() else df
        partitioned_df = df.repartitionByRange(
            estimate_num_partitions(archive.spark, metrics["size"]),
            "step_time",
            "river_id",
        )
        with archive.loads.load(_FETCHED_LOAD_NAME) as load_id:
            store.append(partitioned_df, None, rebalance=False, load_id=load_id)
        folders.write_marker(archive.spark, f"{store.table.path}/{FETCHED_MARKER}")
    missing = archive.spark.range(int(not store.is_marked(FETCHED_MARKER))).select(
        F.lit(store.name).alias("table_name")
    )
    archive.work.report("stores_not_fetched", missing)
    return store.is_marked(FETCHED_MARKER), fetched_df or checkpoint(
        store.read_load(_FETCHED_LOAD_NAME)
    )


def bootstrap_cluster(archive: Archive) -> DataFrame:
    """Seed the workspace, fetch the baseline, then store and classify new complete months of the published daily data.

    A month that overlaps an archived chunk without values is deferred for all rivers and remains pending.
    """
    workspace = archive.work
    published = archive["published_series"]
    basin_rivers = archive["basin_rivers"]
    has_baseline, monthly = fetch_monthly_store(archive)
    daily = replica.unpack_published_values(
        published.filter(F.col("store_name") == DAILY.name)
    )
    pending_months, unavailable_months, thresholds, _ = run_concurrently(
        archive.spark,
        lambda: (
            series.due_months(daily, series.get_stored_months(monthly))
            if has_baseline
            else []
        ),
        lambda: replica.find_months_without_values(
            replica.select_archived_chunk(published, DAILY)
        ),
        lambda: products.build_thresholds(monthly, basin_rivers, workspace),
        lambda: prepare.seed_stores(published, workspace),
    )
    ready_months = append.filter_blocked_months(
        workspace, pending_months, daily_values_unavailable=unavailable_months
    )
    means = checkpoint(series.compute_means_for_months(daily, pending_months))
    is_ready = F.col("month_start").isin(ready_months)
    status_df = checkpoint(
        status.classify_flows(
            basins.sum_river_flows(means, basin_rivers),
            thresholds,
            details=["baseline_years"],
        )
    )
    workspace.basin_status.replace_partitions(status_df.filter(is_ready))
    append.append_monthly_means(archive, means.filter(is_ready), ready_months)
    return status_df.select(
        "basin_id",
        "month_start",
        F.when(is_ready, "graded").otherwise("held_back").alias("verdict"),
        *(F.when(is_ready, F.col(name)).alias(name) for name in ("q", "status_class")),
        "baseline_years",
    )
