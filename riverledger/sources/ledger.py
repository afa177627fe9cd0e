"""Cached summaries of each part of a store, so that checks can cover the whole store without rescanning it.

A part is keyed by a digest of its files. A corrected part therefore gets a new key and is summarised again,
regardless of how old its time steps are.
"""

import threading
from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import union_all
from riverledger.sources import folders
from riverledger.sources.tables import Table

PartSummarisers = Mapping[str, Callable[[], DataFrame]]

_SCHEMA = (
    "store_name string, time_chunk int, step_time timestamp_ntz, checksum bigint, "
    "river_id bigint, missing_values bigint, first_missing timestamp_ntz, part string, axis string"
)


class DaySummary(NamedTuple):
    """The time step count and checksum for one day within one part."""

    part: str
    store_name: str | None
    time_chunk: int | None
    day: date
    steps: int
    checksum: int


def _union_axes(steps_df: DataFrame, rivers_df: DataFrame) -> DataFrame:
    return union_all(
        [
            steps_df.withColumn("axis", F.lit("time")),
            rivers_df.withColumn("axis", F.lit("river")),
        ]
    )


def summarise_series(series_df: DataFrame) -> DataFrame:
    """Return one row per time step with a `checksum` of its values, and one per river with its `missing_values`."""
    row_hash = F.xxhash64("river_id", "q")
    checksum = F.xxhash64(F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 32)))
    rivers_df = (
        series_df.selectExpr("river_id", "if(q IS NULL, step_time, null) AS missing")
        .distinct()
        .groupBy("river_id")
        .agg(
            F.count("missing").alias("missing_values"),
            F.min("missing").alias("first_missing"),
        )
    )
    return _union_axes(
        series_df.groupBy("step_time").agg(checksum.alias("checksum")), rivers_df
    )


def summarise_published(published_df: DataFrame) -> DataFrame:
    """Return one row per store, chunk and time step, and one per store and river, without reading discharge values."""
    # Deduplicate before exploding: nearly all rivers in a chunk share the same time steps.
    step_arrays_df = published_df.select(
        "store_name", "time_chunk", "step_times"
    ).distinct()
    steps_df = step_arrays_df.selectExpr(
        "store_name", "time_chunk", "explode(step_times) AS step_time"
    ).distinct()
    return _union_axes(
        steps_df, published_df.select("store_name", "river_id").distinct()
    )


class SummaryLedger:
    """Persisted summaries of one table's parts. `summarisers` maps each current part to a function that summarises it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ("part", "axis"))
        self._days: dict[str, list[DaySummary]] = {}
        self._working = threading.RLock()

    def has(self, part: str) -> bool:
        """Return whether a part has been summarised."""
        return folders.exists(self.table.spark, self._marker(part))

    def read(self, summarisers: PartSummarisers) -> DataFrame:
        """Return the summaries of the given parts, first computing and writing any that are missing."""
        with self._working:
            if missing_parts := [part for part in summarisers if not self.has(part)]:
                summaries_df = union_all(
                    summarisers[part]().withColumn("part", F.lit(part))
                    for part in missing_parts
                )
                self.table.replace_partitions(summaries_df, rebalance=False)
            for part in missing_parts:
                folders.write_marker(self.table.spark, self._marker(part))
        return self.table.read(summarisers)

    def days(self, summarisers: PartSummarisers) -> list[DaySummary]:
        """Collect the daily summaries of the given parts. The result size is bounded by the date range."""
        with self._working:
            if uncached := {
                part: summarise
                for part, summarise in summarisers.items()
                if part not in self._days
            }:
                daily_summaries = (
                    self.read(uncached)
                    .filter("axis = 'time'")
                    .groupBy(
                        "part",
                        "store_name",
                        "time_chunk",
                        F.to_date("step_time").alias("day"),
                    )
                    .agg(
                        F.count("*").alias("steps"),
                        F.expr("bit_xor(xxhash64(step_time, checksum)) AS checksum"),
                    )
                    .toArrow()
                )
                self._days |= {part: [] for part in uncached}
                for row in daily_summaries.to_pylist():
                    self._days[row["part"]].append(DaySummary(**row))
        return [summary for part in summarisers for summary in self._days[part]]

    def _marker(self, part: str) -> str:
        return f"{self.table.path}/part={part}/_SUCCESS"
