"""Monthly store optimised for looking up a single river's history."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, run_with_metrics
from riverledger.sources import folders, inventory
from riverledger.sources.notes import VersionedJson
from riverledger.sources.ranges import RiverRanges
from riverledger.sources.tables import Table

_ARRAY_COLUMNS = ("month_starts", "q_values", "archived")
_SCHEMA = (
    "river_id bigint, month_starts array<date>, q_values array<double>, archived array<boolean>, "
    "segment int, river_range int"
)

# An upsert that leaves a range with more slices than this triggers compaction of the small ones.
MAX_SEGMENTS_PER_RANGE = 8

# A slice is considered small unless its size exceeds this multiple of the total size of all newer slices.
SIZE_RATIO = 2


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first slice to compact, given slice `sizes` ordered oldest first.

    Sizes before that index decrease geometrically, so the number of slices stays logarithmic, and a long history is
    not rewritten until the newer slices reach a significant fraction of its size.
    """
    return next(
        (i for i, size in enumerate(sizes) if size <= SIZE_RATIO * sum(sizes[i + 1 :])),
        len(sizes),
    )


def _filter_histories_by_months(
    histories_df: DataFrame, months: Collection[date]
) -> DataFrame:
    """Keep histories containing any of `months` and add the matching entries as a `months` column.

    The element-wise filter runs only on histories that also contain other months.
    """
    requested_months = F.split(F.lit(" ".join(map(str, months)) or None), " ").cast(
        "array<date>"
    )
    all_entries = F.arrays_zip(*_ARRAY_COLUMNS)
    filtered_entries = F.filter(
        all_entries, lambda entry: entry["month_starts"].isin(list(months))
    )
    matching_entries = F.when(
        F.size(F.array_except("month_starts", requested_months)) == 0, all_entries
    ).otherwise(filtered_entries)
    return histories_df.filter(
        F.arrays_overlap("month_starts", requested_months)
    ).withColumn("months", matching_entries)


class SegmentSlice(NamedTuple):
    """One river range partition of a segment, with the first and last month of the whole segment."""

    segment: int
    river_range: int
    first_month: date
    last_month: date

    @property
    def folder(self) -> str:
        return f"segment={self.segment}/river_range={self.river_range}"


class RiverStore:
    """River histories: one row per river, with its months, values and `archived` flags as time-ordered arrays.

    Each write creates a new segment, partitioned by river range and sorted by river ID within files. Files are
    immutable, so adding a month writes only that month's rows. Segments are merged on read, keeping the latest value
    for each month, and a single-river lookup reads one partition per segment. Upserts limit the segment count by
    periodically compacting small, recent slices, and `compact` reduces each range to a single partition.

    A segment becomes visible only once it is listed in the manifest, so an interrupted write has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._ranges = f"{path}.ranges"
        self._manifest = VersionedJson(spark, f"{path}.manifest")
        self.table = Table(
            spark, path, _SCHEMA, ("segment", "river_range"), ("river_id",)
        )

    def exists(self) -> bool:
        """Return whether the store has been written."""
        return self._manifest.read() is not None

    def basis(self) -> str | None:
        """Return the `basis` passed to `overwrite`, which identifies the data the store was built from."""
        return self._manifest.read({}).get("basis")

    def ranges(self) -> RiverRanges:
        """Return the river ID ranges that partition the store."""
        return RiverRanges.recorded(self.spark, self._ranges)

    def pieces(self) -> list[SegmentSlice]:
        """Return the live slices (listed in the manifest and present in storage), oldest first."""
        manifest_slices = [
            SegmentSlice(
                segment["number"],
                river_range,
                *map(date.fromisoformat, segment["months"]),
            )
            for segment in self._manifest.read({}).get("segments", [])
            for river_range in segment["ranges"]
        ]
        existing_partitions = set(
            folders.list_partitions(self.spark, self.table.path, 2)
        )
        return [
            slice_ for slice_ in manifest_slices if slice_.folder in existing_partitions
        ]

    def read(
        self,
        months: Collection[date] | None = None,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read histories, optionally filtered by `months` and `ranges`. Slices that cannot match are pruned."""
        return self.read_pieces(self._holding(months, ranges), months).drop(
            "river_range"
        )

    def read_river(self, river_id: int) -> DataFrame:
        """Read a single river's history."""
        return self.read(ranges=[self.ranges().number(river_id)]).filter(
            F.col("river_id") == river_id
        )

    def read_rivers(
        self, rivers_df: DataFrame, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read one history for each distinct stored river in `rivers_df`, which can be of any size.

        Only the matching ranges are scanned, and other rivers are filtered out before the segments are merged.
        """
        river_lookup = LookupTable(rivers_df.select("river_id").dropna().distinct())
        ranges = (
            self.ranges()
            .place(river_lookup.rows)
            .agg(F.collect_set("river_range"))
            .first()[0]
        )
        return self.read_pieces(
            self._holding(months, set(ranges)), months, river_lookup
        ).drop("river_range")

    def read_pieces(
        self,
        slices: Sequence[SegmentSlice],
        months: Collection[date] | None = None,
        river_lookup: LookupTable | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Read and merge the given slices into histories, including the `river_range` column.

        With `in_order`, the result is range-partitioned by river ID, so it can be written without another shuffle.
        """
        df = self.table.read_folders(
            [f"{self.table.path}/{slice_.folder}" for slice_ in slices]
        )
        if river_lookup:
            df = df.join(river_lookup.for_join(), "river_id", "left_semi")
        unzipped_columns = {name: F.col("months")[name] for name in _ARRAY_COLUMNS}
        if months is not None:
            df = _filter_histories_by_months(df, months).withColumns(unzipped_columns)
        if in_order:
            df = df.repartitionByRange("river_id")
        if len({slice_.river_range for slice_ in slices}) < len(slices):
            versioned_expr = "arrays_zip(month_starts, array_repeat(segment, size(month_starts)), q_values, archived)"
            deduplicate_expr = "filter(months, (month, n) -> NOT month.month_starts <=> get(months, n + 1).month_starts)"
            has_duplicates_expr = (
                "size(array_distinct(months.month_starts)) < size(months)"
            )
            # Shuffle before zipping, since plain arrays are smaller than arrays of versioned structs.
            df = (
                (df if in_order else df.repartition("river_id"))
                .groupBy("river_id", "river_range")
                .agg(
                    F.expr(
                        f"sort_array(flatten(collect_list({versioned_expr}))) AS months"
                    )
                )
                .withColumn(
                    "months",
                    F.expr(f"if({has_duplicates_expr}, {deduplicate_expr}, months)"),
                )
                .withColumns(unzipped_columns)
            )
        return df.select("river_id", *_ARRAY_COLUMNS, "river_range")

    def divide(self, rivers_df: DataFrame) -> None:
        """Initialise evenly sized ranges from the IDs in `rivers_df`, unless the store already has ranges."""
        RiverRanges.open(self.spark, self._ranges, lambda: rivers_df)

    def overwrite(
        self,
        histories_df: DataFrame,
        basis: str = "",
        like: "RiverStore | None" = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the store's contents with `histories_df`. A new store copies the ranges of `like`, if that exists.

        `rebalance` can be disabled if the input is already range-partitioned by river ID.
        """
        if like and like.exists() and not self.exists():
            VersionedJson(self.spark, self._ranges).write(list(like.ranges().bounds))
        self.divide(histories_df)
        self._manifest.write(
            {"basis": basis, "segments": self._write(histories_df, rebalance)}
        )

    def upsert(self, histories_df: DataFrame) -> None:
        """Upsert the months in `histories_df` as a new segment. Other months and existing files are unchanged."""
        if (manifest := self._manifest.read()) is None:
            self.overwrite(histories_df)
        else:
            self._manifest.write(
                manifest
                | {"segments": manifest["segments"] + self._write(histories_df)}
            )
            self._merge(self._small_pieces())

    def compact(self) -> None:
        """Compact each range into one slice. Old slices are retained for in-flight readers (see `superseded`)."""
        self._merge([slice_ for group in self._piles(more_than=1) for slice_ in group])

    def files(self) -> DataFrame:
        """List the data files of the live slices (see `inventory.list_data_files`)."""
        return inventory.list_data_files(
            self.spark, self.table.path, (slice_.folder for slice_ in self.pieces())
        )

    def digests(self) -> dict[SegmentSlice, str]:
        """Return a digest of the files in each live slice."""
        slices_by_folder = {slice_.folder: slice_ for slice_ in self.pieces()}
        folder_digests = inventory.digests(
            self.spark, self.table.path, slices_by_folder, depth=2
        )
        return {
            slices_by_folder[folder]: digest
            for folder, digest in folder_digests.items()
        }

    def superseded(self) -> list[str]:
        """Return the partition directories that have been replaced or were never committed."""
        live_folders = {slice_.folder for slice_ in self.pieces()}
        return [
            f"{self.table.path}/{folder}"
            for folder in folders.list_partitions(self.spark, self.table.path, 2)
            if folder not in live_folders
        ]

    def _holding(
        self, months: Collection[date] | None, ranges: Collection[int] | None
    ) -> list[SegmentSlice]:
        return [
            slice_
            for slice_ in self.pieces()
            if (ranges is None or slice_.river_range in ranges)
            and (
                months is None
                or any(
                    slice_.first_month <= month <= slice_.last_month for month in months
                )
            )
        ]

    def _piles(self, more_than: int) -> list[list[SegmentSlice]]:
        """Group the slices by range, oldest first, and return the groups whose size exceeds `more_than`."""
        slices_by_range = defaultdict(list)
        for slice_ in self.pieces():
            slices_by_range[slice_.river_range].append(slice_)
        return [group for group in slices_by_range.values() if len(group) > more_than]

    def _small_pieces(self) -> list[SegmentSlice]:
        """Return the slices from `find_compaction_start` onwards in each range that exceeds `MAX_SEGMENTS_PER_RANGE`."""
        if not (groups := self._piles(more_than=MAX_SEGMENTS_PER_RANGE)):
            return []
        files_df = inventory.list_data_files(
            self.spark,
            self.table.path,
            (slice_.folder for group in groups for slice_ in group),
        )
        sizes = dict(
            files_df.groupBy(F.substring_index("path", "/", 2))
            .sum("size_bytes")
            .collect()
        )
        return [
            slice_
            for group in groups
            for slice_ in group[
                find_compaction_start([sizes.get(s.folder, 0) for s in group]) :
            ]
        ]

    def _merge(self, slices: Sequence[SegmentSlice]) -> None:
        """Replace `slices` with one new segment. It takes precedence on read, so they must be their range's newest."""
        if slices:
            manifest = self._manifest.read()
            replaced_keys = {(slice_.segment, slice_.river_range) for slice_ in slices}
            merged_segments = self._write(
                self.read_pieces(slices, in_order=True).drop("river_range"),
                rebalance=False,
            )
            remaining_segments = [
                segment
                | {
                    "ranges": [
                        river_range
                        for river_range in segment["ranges"]
                        if (segment["number"], river_range) not in replaced_keys
                    ]
                }
                for segment in manifest["segments"]
            ]
            self._manifest.write(
                manifest
                | {
                    "segments": [
                        segment for segment in remaining_segments if segment["ranges"]
                    ]
                    + merged_segments
                }
            )

    def _write(self, histories_df: DataFrame, rebalance: bool = True) -> list[dict]:
        """Write a segment under an unused number and return a list with its manifest entry, or `[]` if it is empty."""
        manifest_numbers = (
            segment["number"] for segment in self._manifest.read({}).get("segments", [])
        )
        segment_number = (
            max([0, *manifest_numbers, *map(int, self.table.folder_values())]) + 1
        )
        with_range_df = self.ranges().place(histories_df)
        _, metrics = run_with_metrics(
            partial(self.table.replace_partitions, rebalance=False),
            (
                with_range_df.hint("rebalance", "river_range")
                if rebalance
                else with_range_df
            ).withColumn("segment", F.lit(segment_number)),
            ranges=F.collect_set("river_range"),
            first=F.min(F.array_min("month_starts")),
            last=F.max(F.array_max("month_starts")),
        )
        if metrics["first"] is None:
            return []
        return [
            {
                "number": segment_number,
                "ranges": sorted(metrics["ranges"]),
                "months": [str(metrics["first"]), str(metrics["last"])],
            }
        ]
