"""Parquet tables with a declared schema and idempotent write operations.

Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverledger.execution import LookupTable, create_empty_df
from riverledger.sources import folders

# Maximum number of write tasks for a table that is partitioned by region and has a few rows per river.
REGION_WRITERS = 256

# Map tiles are mostly long runs of repeated values, and flows cast from float to double have trailing zero bits.
# Snappy compresses both poorly.
_CODEC = "zstd"

_APPLIED_MARKER = ".applied"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(folder_name: str) -> str:
    escaped_value = folder_name.partition("=")[2]
    return "" if escaped_value == _HIVE_DEFAULT_PARTITION else unquote(escaped_value)


@dataclass(frozen=True)
class Table:
    """A Parquet dataset partitioned by `partitions`, with rows sorted by `order` within each file."""

    spark: SparkSession
    path: str
    schema: str
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the table's current rows in the declared column order. The result is empty before the first write.

        `partition_values` filters on the first partition column, without listing files in other partitions.
        """
        if partition_values is None:
            return self.read_folders(
                [self.path] if folders.exists(self.spark, self.path) else []
            )
        requested_values = set(map(str, partition_values))
        return self.read_folders(
            [
                f"{self.path}/{name}"
                for name in self.folder_names()
                if _parse_partition_value(name) in requested_values
            ]
        )

    def read_folders(self, paths: Sequence[str], with_files: bool = False) -> DataFrame:
        """Read the rows under `paths`. `with_files` adds the file metadata columns `location` and `size_bytes`."""
        if not paths:
            return create_empty_df(
                self.spark,
                self.schema
                + (", location string, size_bytes bigint" if with_files else ""),
            )
        schema = StructType.fromDDL(self.schema)
        # Spark reads an empty string partition value back as null.
        string_partition_columns = {
            f.name
            for f in schema
            if f.name in self.partitions and f.dataType.typeName() == "string"
        }
        select_exprs = [
            (
                f"coalesce({name}, '') AS {name}"
                if name in string_partition_columns
                else name
            )
            for name in schema.names
        ]
        if with_files:
            select_exprs += [
                "_metadata.file_path AS location",
                "_metadata.file_size AS size_bytes",
            ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*select_exprs)
        )

    def is_complete(self) -> bool:
        """Return whether an `overwrite` has completed, based on the `_SUCCESS` marker."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS")

    def folder_names(self) -> list[str]:
        """List the top-level partition folders, named `<column>=<escaped value>`."""
        return [
            name
            for name in folders.list_children(self.spark, self.path)
            if name.startswith(f"{self.partitions[0]}=")
        ]

    def folder_values(self) -> list[str]:
        """Return the values of the first partition column as strings, without reading any data files."""
        return [_parse_partition_value(name) for name in self.folder_names()]

    def folder_paths(self) -> dict[str, str]:
        """Map each value of the first partition column to its partition path."""
        return {
            _parse_partition_value(name): f"{self.path}/{name}"
            for name in self.folder_names()
        }

    def folder_dates(self) -> list[date]:
        """Return the partition values of a date-partitioned table in ascending order."""
        return [date.fromisoformat(value) for value in self.folder_values()]

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with `df`."""
        self._writer(df, rebalance).option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        existing_folders = set(self.folder_names())
        self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        folders.note_own(
            *(
                f"{self.path}/{name}"
                for name in self.folder_names()
                if name not in existing_folders
            )
        )

    def rebuild(self, input_digest: str, build_fn: Callable[[], object]) -> bool:
        """Call `build_fn` to overwrite the table if `input_digest` has changed, and return whether it was rebuilt."""
        marker_path = f"{self.path}/_BASIS-{input_digest}"
        if is_stale := not folders.exists(self.spark, marker_path):
            build_fn()
            folders.write_marker(self.spark, marker_path)
        return is_stale

    def replace_folders(
        self,
        df: DataFrame,
        *partition_values: Iterable[date | int],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions in the cross product of `partition_values`, truncating those with no rows in `df`."""
        existing_paths = [self.path]
        for column, column_values in zip(
            self.partitions, partition_values, strict=True
        ):
            target_names = {f"{column}={value}" for value in column_values}
            existing_paths = [
                f"{parent}/{name}"
                for parent in existing_paths
                for name in folders.list_children(self.spark, parent)
                if name in target_names
            ]
        files_before_write = {
            folder: folders.list_children(self.spark, folder)
            for folder in existing_paths
        }
        self.replace_partitions(df, rebalance)
        for folder, files in files_before_write.items():
            # File names are unique to each write, so an unchanged listing means the partition received no rows.
            if (
                "_SUCCESS" not in files
                and folders.list_children(self.spark, folder) == files
            ):
                create_empty_df(self.spark, self.schema).drop(
                    *self.partitions
                ).write.mode("overwrite").parquet(folder)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Update or insert rows by key, rewriting only the affected partitions.

        The partition swap is not atomic, so the merged rows are written to a journal first.
        If the swap is interrupted, `finish_upserts` replays it from the journal. `updates_df` is
        evaluated more than once.
        """
        self.finish_upserts()
        affected_partitions_df = LookupTable(
            updates_df.select(*self.partitions).distinct()
        ).for_join()
        unchanged_df = (
            self.read()
            .join(affected_partitions_df, list(self.partitions), "left_semi")
            .join(updates_df, list(keys), "left_anti")
        )
        journal_entry = self._journal_entry(uuid.uuid4().hex)
        folders.note_own(journal_entry.path, journal_entry.path + _APPLIED_MARKER)
        journal_entry.overwrite(
            unchanged_df.unionByName(updates_df.select(unchanged_df.columns))
        )
        self._apply(journal_entry)
        for path in (journal_entry.path, journal_entry.path + _APPLIED_MARKER):
            folders.remove(self.spark, path)

    def finish_upserts(self) -> None:
        """Replay any `upsert` that was interrupted after its journal entry was written."""
        names = set(folders.list_children(self.spark, f"{self.path}.journal"))
        for name in names:
            journal_entry = self._journal_entry(name)
            if (
                not name.endswith(_APPLIED_MARKER)
                and name + _APPLIED_MARKER not in names
                and journal_entry.is_complete()
            ):
                self._apply(journal_entry)

    def _journal_entry(self, name: str) -> "Table":
        return replace(
            self, path=f"{self.path}.journal/{name}", partitions=(), order=()
        )

    def _apply(self, journal_entry: "Table") -> None:
        self.replace_partitions(journal_entry.read())
        folders.write_marker(self.spark, journal_entry.path + _APPLIED_MARKER)

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        """Build an overwrite-mode writer with the table's schema, partitioning and sort order.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        Callers disable it when they have already repartitioned the rows in packed form.
        """
        df = df.to(StructType.fromDDL(self.schema))
        if rebalance and "vpu" in self.partitions:
            # With one partition per region, opening files costs more than writing them. Range partitioning
            # distributes the regions across tasks and still splits a large one. Only ID columns are added as
            # range keys, since a floating-point sum recomputed after executor loss may differ in its last digit.
            id_columns = [
                name
                for name, dtype in df.dtypes
                if dtype == "bigint" and name not in self.partitions
            ]
            num_writers = min(
                self.spark.sparkContext.defaultParallelism, REGION_WRITERS
            )
            df = df.repartitionByRange(num_writers, *self.partitions, *id_columns)
        elif rebalance and self.partitions:
            df = df.hint("rebalance", *map(F.col, self.partitions))
        if self.order:
            df = df.sortWithinPartitions(*self.partitions, *self.order)
        return (
            df.write.mode("overwrite")
            .option("compression", _CODEC)
            .partitionBy(*self.partitions)
        )
