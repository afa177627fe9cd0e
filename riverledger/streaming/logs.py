"""State storage for the streaming jobs: a log of all ingested strips, compacted to bound the folders per period."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import create_local_df, run_with_metrics
from riverledger.functions.times import HOURLY, Cadence
from riverledger.operators import strips
from riverledger.sources import folders, inventory
from riverledger.sources.ranges import RiverRanges
from riverledger.sources.tables import Table

# Maximum number of active entries per log partition. A batch that exceeds it triggers compaction.
MAX_ENTRIES = 8


class _LogEntry(NamedTuple):
    """A folder with the strips of one batch or, if `is_merged`, of all batches up to and including `batch_id`.

    `shelf` is the relative path of the log partition that contains the entry.
    """

    shelf: str
    batch_id: int
    is_merged: bool

    @property
    def folder(self) -> str:
        return f"{self.shelf}/batch_id={self.batch_id}"


class StripLog:
    """A log of strips partitioned by period, in which each batch writes one entry per affected partition.

    Compacting a partition writes one merged entry that supersedes all of its batches so far. The entry is committed
    by a single rename, after which readers ignore the per-batch entries. A batch replayed after compaction therefore
    only rewrites a superseded entry, and an interrupted compaction has no effect. Only one job may use a log at a time.
    """

    folder_columns: ClassVar[tuple[str, ...]] = ("period",)

    def __init__(
        self, spark: SparkSession, path: str, keys: str, cadence: Cadence = HOURLY
    ):
        schema = f"{keys}, present int, valid int, slots array<double>, period date, batch_id bigint"
        self.spark = spark
        self.cadence = cadence
        self.keys = [key.split()[0] for key in keys.split(",")]
        self.table = Table(spark, path, schema, (*self.folder_columns, "batch_id"))
        self.merged = replace(self.table, path=f"{path}.merged")
        self._tables = {False: self.table, True: self.merged}

    def record(self, packed: DataFrame, batch_id: int) -> list[date]:
        """Write a batch's strips to the log and return the affected periods."""
        return list(map(_parse_partition_period, self._write(packed, batch_id)))

    def periods(self) -> list[date]:
        """Return the logged periods in ascending order."""
        return sorted({*self.table.folder_dates(), *self.merged.folder_dates()})

    def read(self, periods: Iterable[date]) -> DataFrame:
        """Read the strips for the given periods."""
        return self._read(_get_active_entries(self._entries(periods)))

    def read_from(self, first: date) -> DataFrame:
        """Read the strips for all periods on or after `first`."""
        return self.read(period for period in self.periods() if period >= first)

    def compact(self) -> None:
        """Compact every partition that has more than one active entry."""
        self._merge(self._entries(self.periods()), more_than=1)

    def files(self) -> DataFrame:
        """List the data files of the active entries, in the format of `inventory.list_data_files`."""
        active_folders = self._by_table(
            _get_active_entries(self._entries(self.periods()))
        )
        unmerged_df, merged_df = (
            inventory.list_data_files(self.spark, table.path, entry_folders)
            for table, entry_folders in active_folders.items()
        )
        return unmerged_df.unionByName(merged_df)

    def superseded(self) -> list[str]:
        """Return the paths superseded by a merged entry. Those written by this application have already been deleted."""
        entries = self._entries(self.periods())
        return sorted(
            map(self._path, set(entries).difference(_get_active_entries(entries)))
        )

    def _shelf(self) -> Column:
        return F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(name), name) for name in self.folder_columns)
        )

    def _path(self, entry: _LogEntry) -> str:
        return f"{self._tables[entry.is_merged].path}/{entry.folder}"

    def _by_table(self, entries: Collection[_LogEntry]) -> dict[Table, list[str]]:
        return {
            table: [entry.folder for entry in entries if entry.is_merged == is_merged]
            for is_merged, table in self._tables.items()
        }

    def _entries(self, periods: Iterable[date]) -> list[_LogEntry]:
        entries = []
        for period in set(periods):
            for is_merged, table in self._tables.items():
                for subpath in folders.list_partitions(
                    self.spark,
                    f"{table.path}/period={period}",
                    len(self.folder_columns),
                ):
                    partition, _, batch_id = f"period={period}/{subpath}".rpartition(
                        "/batch_id="
                    )
                    entries.append(_LogEntry(partition, int(batch_id), is_merged))
        return entries

    def _read(self, entries: Collection[_LogEntry]) -> DataFrame:
        unmerged_df, merged_df = (
            table.read_folders([f"{table.path}/{folder}" for folder in entry_folders])
            for table, entry_folders in self._by_table(entries).items()
        )
        return unmerged_df.unionByName(merged_df)

    def _write(self, packed: DataFrame, batch_id: int) -> list[str]:
        rebalanced_df = packed.hint("rebalance", *self.folder_columns).withColumn(
            "batch_id", F.lit(batch_id)
        )
        write_fn = partial(self.table.replace_partitions, rebalance=False)
        affected_partitions = set(
            run_with_metrics(
                write_fn, rebalanced_df, shelves=F.collect_set(self._shelf())
            )[1]["shelves"]
        )
        folders.note_own(
            *(
                self._path(_LogEntry(partition, batch_id, False))
                for partition in affected_partitions
            )
        )
        self._merge(
            [
                entry
                for entry in self._entries(
                    map(_parse_partition_period, affected_partitions)
                )
                if entry.shelf in affected_partitions
            ],
            MAX_ENTRIES,
        )
        return sorted(affected_partitions)

    def _merge(self, entries: Collection[_LogEntry], more_than: int) -> None:
        """Compact the partitions whose active entry count exceeds `more_than`.

        Each is compacted up to its own latest batch, since an interrupted batch may have written only some partitions.
        """
        entries_by_partition = defaultdict(list)
        for entry in _get_active_entries(entries):
            entries_by_partition[entry.shelf].append(entry)
        merged_entries = [
            max(group)._replace(is_merged=True)
            for group in entries_by_partition.values()
            if len(group) > more_than
        ]
        if merged_entries:
            source_df = self._read(
                [
                    source_entry
                    for entry in merged_entries
                    for source_entry in entries_by_partition[entry.shelf]
                ]
            )
            latest_batches_df = create_local_df(
                self.spark,
                [entry[:2] for entry in merged_entries],
                "shelf string, batch_id bigint",
            )
            repartitioned_df = strips.in_shares(
                source_df, *dict.fromkeys([*self.folder_columns, *self.keys])
            )
            merged_df = strips.merge(
                repartitioned_df, self.keys, self.cadence
            ).withColumn("shelf", self._shelf())
            self.merged.replace_partitions(
                merged_df.join(F.broadcast(latest_batches_df), "shelf"), rebalance=False
            )
            folders.note_own(*map(self._path, merged_entries))
        for path in filter(
            folders.is_own,
            map(
                self._path,
                set(entries).difference(
                    _get_active_entries([*entries, *merged_entries])
                ),
            ),
        ):
            folders.remove(self.spark, path)


def _parse_partition_period(shelf: str) -> date:
    return date.fromisoformat(shelf.partition("/")[0].removeprefix("period="))


def _get_active_entries(entries: Collection[_LogEntry]) -> list[_LogEntry]:
    """Return each partition's latest merged entry, if any, and all subsequent batch entries."""
    latest_merged = {entry.shelf: entry for entry in sorted(entries) if entry.is_merged}
    return [
        entry for entry in entries if entry >= latest_merged.get(entry.shelf, entry)
    ]


class RiverLog(StripLog):
    """A log of routed discharge, partitioned by day and river range."""

    folder_columns = ("period", "river_range")

    def __init__(self, spark: SparkSession, path: str, ranges: RiverRanges):
        super().__init__(
            spark, path, "file_name string, river_id bigint, river_range int"
        )
        self.ranges = ranges

    def record_ranges(self, packed: DataFrame, batch_id: int) -> dict[date, list[int]]:
        """Write a batch's strips to the log and return the affected river ranges by day, in ascending date order."""
        ranges_by_day: dict[date, list[int]] = {}
        for partition in self._write(self.ranges.place(packed), batch_id):
            ranges_by_day.setdefault(_parse_partition_period(partition), []).append(
                int(partition.rpartition("=")[2])
            )
        return ranges_by_day

    def read_ranges(self, ranges_by_day: dict[date, list[int]]) -> DataFrame:
        """Read the strips for the given river ranges on each day, pruning all other partitions."""
        partitions = {
            f"period={day}/river_range={range_id}"
            for day, range_ids in ranges_by_day.items()
            for range_id in range_ids
        }
        return self._read(
            [
                entry
                for entry in _get_active_entries(self._entries(ranges_by_day))
                if entry.shelf in partitions
            ]
        )
