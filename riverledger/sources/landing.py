"""Landing directory for downloaded runoff: one file per request, with the file name available only from its path."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, create_empty_df
from riverledger.functions.names import url_decode_name
from riverledger.kernels import screening
from riverledger.sources import folders, inventory

GRID_SCHEMA = "cell_id bigint, valid_time timestamp_ntz, latitude double, longitude double, ro float"

# Regex per column matching the Arrow types that Spark can read it from.
_READABLE_TYPES = {
    "cell_id": r"int\d+",
    "valid_time": r"timestamp\[[mu]s.*",
    "latitude": "float|double",
    "longitude": "float|double",
    "ro": "float",
}
_NON_NULLABLE_COLUMNS = ("cell_id", "valid_time", "latitude", "longitude")


class RunoffLanding:
    """A snapshot of the landing directory. Each entry is a landed file: a Parquet file or a directory of part files.

    `file_name` is the URL-decoded entry name without any `.parquet` suffix. Names starting with a dot or an underscore
    are ignored, so a download can be staged under such a name and then renamed. There is one file per request, so the
    file count is bounded by the date range, although the part file count is not.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        files_df = inventory.list_data_files(spark, folder).withColumn(
            "entry", F.substring_index("path", "/", 1)
        )
        self._parts = LookupTable(
            files_df.withColumn(
                "file_name",
                url_decode_name(F.regexp_replace("entry", r"\.parquet$", "")),
            )
        )
        file_rows = (
            self._parts.rows.groupBy("file_name")
            .agg(inventory.listing_digest(), F.collect_set("entry"))
            .collect()
        )
        self.digests: dict[str, str] = {
            name: digest for name, digest, _ in sorted(file_rows)
        }
        self._entries: dict[str, list[str]] = {
            name: entries for name, _, entries in file_rows
        }

    def files(self) -> DataFrame:
        """Return each `file_name` with its latest modification time as `landed_at`."""
        landed_at_expr = "timestampadd(MICROSECOND, max(modified_ns) div 1000, TIMESTAMP_NTZ '1970-01-01') AS landed_at"
        return self._parts.rows.groupBy("file_name").agg(F.expr(landed_at_expr))

    def screen(self, names: Collection[str]) -> DataFrame:
        """Validate the named files, returning `part_count`, `size_bytes` and either `row_count` or `fault` for each.

        The faults are `unreadable` (no Parquet footer), `missing_columns`, `wrong_types`, `damaged` (a page fails to
        decode or fails its checksum) and `missing_keys` (a row has no cell ID, time or coordinates). If several apply,
        the first in alphabetical order is reported. Row groups are decoded in parallel, so files can be of any size.
        Files that are only accessible through Spark readers have neither a row count nor a fault.
        """
        parts_df = self._parts.rows.filter(F.col("file_name").isin(list(names)))
        read_footers = partial(screening.row_groups, types=_READABLE_TYPES)
        decode_pages = partial(
            screening.decode, columns=list(_READABLE_TYPES), keys=_NON_NULLABLE_COLUMNS
        )
        locations_df = inventory.repartition_listing(
            parts_df.select("file_name", "location"), "location"
        )
        row_groups_df = inventory.repartition_listing(
            locations_df.mapInArrow(read_footers, screening.ROW_GROUP_SCHEMA),
            "location",
            "row_group",
        )
        return (
            parts_df.unionByName(
                row_groups_df.mapInArrow(decode_pages, screening.ROW_GROUP_SCHEMA),
                allowMissingColumns=True,
            )
            .groupBy("file_name")
            .agg(
                F.count("size_bytes").alias("part_count"),
                F.sum("size_bytes").alias("size_bytes"),
                F.expr("if(count(fault) = 0, sum(row_count), null) AS row_count"),
                F.min("fault").alias("fault"),
            )
        )

    def faults(self, names: Collection[str]) -> dict[str, str]:
        """Return the fault of each named file that fails validation in `screen`."""
        if not names:
            return {}
        return dict(
            self.screen(names)
            .filter("fault IS NOT NULL")
            .select("file_name", "fault")
            .collect()
        )

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read all files, or only the named ones, and add a `file_name` column. No other files are opened."""
        entries = [
            entry
            for name in (self.digests if names is None else names)
            for entry in self._entries[name]
        ]
        if not entries:
            return create_empty_df(self.spark, f"{GRID_SCHEMA}, file_name string")
        reader = self.spark.read.schema(GRID_SCHEMA).option("recursiveFileLookup", True)
        grid_df = reader.parquet(
            *(f"{self.folder}/{folders.escape_glob(entry)}" for entry in entries)
        )
        with_location_df = grid_df.withColumn("location", F.col("_metadata.file_path"))
        return with_location_df.join(self._parts.for_join(), "location").select(
            *grid_df.columns, "file_name"
        )
