"""Replay a stored table through a streaming job, for example to backfill its output tables."""

from functools import partial
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import run_concurrently
from riverledger.sources import folders
from riverledger.sources.inputs import SCHEMAS, InputTables
from riverledger.sources.tables import Table
from riverledger.streaming.base import StreamJob

NUM_DELIVERIES = 3

Job = TypeVar("Job", bound=StreamJob)


def replay(
    job_type: type[Job],
    inputs: InputTables,
    root: str,
    arrival_order: Column,
    **options: Any,
) -> Job:
    """Create a job at `root`, replay its source table one partition at a time, and return the job.

    Partitions are delivered in order of the numeric column `arrival_order`, and the job restarts from its
    checkpoint for each one. An interrupted replay resumes with the undelivered partitions when called again.
    """
    spark = inputs.spark
    landing_dir = f"{root}/landing"
    staging_table = Table(
        spark, f"{root}/waiting", f"{SCHEMAS[job_type.source]}, part int", ("part",)
    )
    if staging_table.is_complete():
        job = job_type(inputs, root, **options)
        job.catch_up(landing_dir)
    else:
        job, _ = run_concurrently(
            spark,
            lambda: job_type(inputs, root, **options),
            lambda: _write_partitions(
                _assign_partitions(inputs.raw(job_type.source), arrival_order),
                staging_table,
            ),
        )
    for part in sorted(map(int, staging_table.folder_values())):
        if not staging_table.read([part]).isEmpty():
            folders.atomic_rename(
                spark, f"{staging_table.path}/part={part}", f"{landing_dir}/part-{part}"
            )
            job.catch_up(landing_dir)
    return job


def _write_partitions(df: DataFrame, staging_table: Table) -> None:
    """Write each partition with a separate scan, since a single write would first sort the whole table by `part`."""

    def write_partition(part: int) -> None:
        part_df = df.filter(F.coalesce("part", F.lit(0)) == part).drop("part")
        Table(
            staging_table.spark,
            f"{staging_table.path}/part={part}",
            part_df.schema.toDDL(),
        ).overwrite(part_df)

    run_concurrently(
        staging_table.spark,
        *(partial(write_partition, part) for part in range(NUM_DELIVERIES)),
    )
    folders.write_marker(staging_table.spark, f"{staging_table.path}/_SUCCESS")


def _assign_partitions(df: DataFrame, arrival_order: Column) -> DataFrame:
    """Add a `part` column by quantile of the distinct arrival values. Rows with equal values share a partition."""
    df = df.withColumn("arrival", arrival_order)
    quantiles = [part / NUM_DELIVERIES for part in range(1, NUM_DELIVERIES)]
    bounds = (
        df.select("arrival")
        .distinct()
        .agg(F.percentile_approx("arrival", quantiles))
        .first()[0]
        or []
    )
    return df.withColumn(
        "part",
        sum(((F.col("arrival") > bound).cast("int") for bound in bounds), F.lit(0)),
    )
