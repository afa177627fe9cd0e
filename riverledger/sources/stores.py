"""Append-only working stores for discharge time series."""

import threading
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import run_concurrently
from riverledger.functions.times import timestamp_ntz_lit, month_of
from riverledger.sources import folders, inventory
from riverledger.sources.inputs import InputTables
from riverledger.sources.ledger import SummaryLedger, PartSummarisers, summarise_series
from riverledger.sources.loads import CommitLog, load_of
from riverledger.sources.tables import Table

SERIES_KEY = ["river_id", "step_time"]

# Marker files for a store restored from the published copy: without its oldest time steps (seeded) or in full (fetched).
SEEDED_MARKER = "_SEEDED"
FETCHED_MARKER = "_FETCHED"

_HISTORY = "history"
_VALUES_SCHEMA = "river_id bigint, step_time timestamp_ntz, q double"


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.partition("/")[0].removeprefix("month_start="))


class SeriesStore:
    """An append-only store with one value per river and time step.

    Reads union the read-only input table `name`, if present, with the appended rows, so an existing
    archive can back a store without being copied. A seeded or fetched store ignores the input table.
    Each append writes new partitions by month and load ID, so existing files are never rewritten and
    a failed append cannot corrupt them. Appended rows become visible once committed in `loads`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger: SummaryLedger,
        loads: CommitLog,
        inputs: InputTables | None,
        name: str,
    ):
        schema = f"{_VALUES_SCHEMA}, month_start date, load_id string"
        self.spark = spark
        self.table = Table(spark, path, schema, ("month_start", "load_id"))
        self.ledger = ledger
        self.loads = loads
        self.inputs = inputs
        self.name = name
        self._digests: dict[str, str | None] = {}
        self._listing = threading.Lock()

    def is_marked(self, marker: str) -> bool:
        """Return whether the store has the given marker file, `SEEDED_MARKER` or `FETCHED_MARKER`."""
        return folders.exists(self.spark, f"{self.table.path}/{marker}")

    def is_partial(self) -> bool:
        """Return whether the store was seeded but not fetched, so its oldest time steps are only in the published copy."""
        return self.is_marked(SEEDED_MARKER) and not self.is_marked(FETCHED_MARKER)

    def origin(self) -> str:
        """Return a digest identifying the base data that rows are appended to."""
        return folders.compute_digest(
            list(self._history()), self.is_marked(FETCHED_MARKER)
        )

    def read(self, since: date | datetime | None = None) -> DataFrame:
        """Read all rows, or those at or after `since`.

        Older month partitions are pruned, and the input table is skipped if it is known to end before `since`.
        """
        if since is None:
            return self._rows(self._read(self._folders()), self._has_history())
        start_date = date(since.year, since.month, since.day)
        history_parts = self._history()
        skip_history = all(map(self.ledger.has, history_parts)) and all(
            stats.day < start_date for stats in self.ledger.days(history_parts)
        )
        recent_df = self._read(
            folder
            for folder in self._folders()
            if _parse_partition_month(folder) >= start_date.replace(day=1)
        )
        return self._rows(recent_df, not skip_history).filter(
            F.col("step_time") >= timestamp_ntz_lit(since)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for `days`, scanning only the parts that contain them."""
        requested_days = set(days)
        return self._parts_with(requested_days).filter(
            F.to_date("step_time").isin(requested_days)
        )

    def read_before(self, day: date) -> DataFrame:
        """Read the rows before `day`, scanning only the parts that contain them."""
        earlier_days = {
            stats.day for stats in self.ledger.days(self.parts()) if stats.day < day
        }
        return self._parts_with(earlier_days).filter(
            F.col("step_time") < timestamp_ntz_lit(day)
        )

    def read_load(self, *load_ids: str) -> DataFrame:
        """Read the rows written by the given loads, committed or not."""
        all_folders = folders.list_partitions(self.spark, self.table.path, 2)
        return self._read(
            folder for folder in all_folders if load_of(folder) in load_ids
        ).select(*SERIES_KEY, "q")

    def last_step(self) -> datetime | None:
        """Return the latest stored time step, scanning only the most recent month."""
        return (
            self.read(max(map(_parse_partition_month, self._folders()), default=None))
            .agg(F.max("step_time"))
            .first()[0]
        )

    def summary(self) -> DataFrame:
        """Return the ledger's summary rows for the whole store. Only new or changed parts are scanned."""
        return self.ledger.read(self.parts()).drop("store_name", "time_chunk")

    def rivers(self) -> DataFrame:
        """Return the stored river IDs from the ledger, with one row per river and part."""
        return self.summary().filter("axis = 'river'").select("river_id")

    def checksums(self) -> dict[date, int]:
        """Return a checksum of each day's values, computed from the ledger."""
        checksum_by_day: dict[date, int] = defaultdict(int)
        for stats in self.ledger.days(self.parts()):
            checksum_by_day[stats.day] += stats.checksum
        return dict(sorted(checksum_by_day.items()))

    def append(
        self,
        df: DataFrame,
        since: date | datetime | None,
        rebalance: bool = True,
        load_id: str | None = None,
    ) -> DataFrame:
        """Append the rows of `df` whose keys are not yet stored, and return the written rows.

        All rows must be at or after `since`. The append is idempotent. It opens and commits its own
        load unless `load_id` identifies an open one.
        """
        if load_id is None:
            with self.loads.load() as load_id:
                return self.append(df, since, rebalance, load_id)
        existing_keys_df = self.read(since).select(SERIES_KEY)
        if not existing_keys_df.isEmpty():
            df = df.join(existing_keys_df.distinct(), SERIES_KEY, "left_anti")
        output_df = df.withColumns(
            {"month_start": month_of("step_time"), "load_id": F.lit(load_id)}
        )
        self.table.replace_partitions(output_df, rebalance)
        return self.read_load(load_id)

    def extend(self, dfs_by_month: Mapping[date, DataFrame], load_id: str) -> DataFrame:
        """Write each month's rows under the open load `load_id`, and return the written rows.

        The rows must not already be stored. They are written directly to their month's partition,
        which avoids a shuffle and a sort.
        """

        def write_month(month: date) -> None:
            folder = f"{self.table.path}/month_start={month}/load_id={load_id}"
            if not folders.exists(self.spark, folder):
                folders.note_own(folder)
            Table(self.spark, folder, _VALUES_SCHEMA).overwrite(dfs_by_month[month])

        run_concurrently(
            self.spark, *(partial(write_month, month) for month in dfs_by_month)
        )
        return self.read_load(load_id)

    def parts(self) -> PartSummarisers:
        """Return summarisers for the input table and each committed load, keyed by name and file digest."""

        def summarise_load(load_id: str) -> DataFrame:
            return summarise_series(self.read_load(load_id))

        committed_folders = self._folders()
        digests_by_load = defaultdict(list)
        with self._listing:
            uncached_folders = dict.fromkeys(
                folder for folder in committed_folders if folder not in self._digests
            )
            self._digests |= uncached_folders | inventory.digests(
                self.spark, self.table.path, uncached_folders, depth=2
            )
        for folder in committed_folders:
            digests_by_load[load_of(folder)].append(self._digests[folder])
        load_parts = {
            f"{load_id}-{folders.compute_digest(digests)}": partial(
                summarise_load, load_id
            )
            for load_id, digests in digests_by_load.items()
        }
        return {**self._history(), **load_parts}

    def _has_history(self) -> bool:
        return (
            self.inputs is not None
            and self.name in self.inputs
            and not any(map(self.is_marked, (SEEDED_MARKER, FETCHED_MARKER)))
        )

    def _history(self) -> PartSummarisers:
        """Return the summariser for the input table, or an empty mapping if the store does not use one."""
        if not self._has_history():
            return {}
        return {
            f"{_HISTORY}-{self.inputs.fingerprint(self.name)}": lambda: summarise_series(
                self.inputs[self.name]
            )
        }

    def _folders(self) -> list[str]:
        committed_load_ids = set(self.loads.committed)
        return [
            folder
            for folder in folders.list_partitions(self.spark, self.table.path, 2)
            if load_of(folder) in committed_load_ids
        ]

    def _parts_with(self, days: set[date]) -> DataFrame:
        """Read the parts that contain any of `days`, pruning each load to the matching month partitions."""
        source_ids = {
            stats.part.partition("-")[0]
            for stats in self.ledger.days(self.parts())
            if stats.day in days
        }
        months = {day.replace(day=1) for day in days}
        appended_df = self._read(
            folder
            for folder in self._folders()
            if _parse_partition_month(folder) in months
            and load_of(folder) in source_ids
        )
        return self._rows(appended_df, _HISTORY in source_ids)

    def _read(self, partition_folders: Iterable[str]) -> DataFrame:
        return self.table.read_folders(
            [f"{self.table.path}/{folder}" for folder in partition_folders]
        )

    def _rows(self, appended_df: DataFrame, include_history: bool) -> DataFrame:
        df = appended_df.select(*SERIES_KEY, "q")
        return self.inputs[self.name].unionByName(df) if include_history else df
