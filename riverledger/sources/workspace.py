"""The workspace folder that jobs write to, and its table definitions."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import run_with_metrics, new_checkpoint_path
from riverledger.functions.times import Cadence
from riverledger.sources.inputs import InputTables
from riverledger.sources.ledger import SummaryLedger
from riverledger.sources.loads import CommitLog
from riverledger.sources.notes import VersionedJson
from riverledger.sources.river_store import RiverStore
from riverledger.sources.stores import SeriesStore
from riverledger.sources.tables import Table

log = logging.getLogger(__name__)


class declared:
    """Descriptor that declares a `Table` at `<root>/<attribute name>` on any object with `spark` and `root`."""

    def __init__(self, schema: str, *partitions: str, order: tuple[str, ...] = ()):
        self.layout = schema, partitions, order

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, instance: "Folder", owner: type | None = None) -> Table:
        return Table(instance.spark, f"{instance.root}/{self.name}", *self.layout)


@dataclass
class Folder:
    """A collection of tables under a common root path."""

    spark: SparkSession
    root: str

    def report(self, name: str, findings_df: DataFrame) -> DataFrame:
        """Write `findings_df` to `reports/<name>`, log a warning if it is not empty, and return the written rows."""
        table = Table(
            self.spark,
            f"{self.root}/reports/{name}",
            findings_df.schema.toNullable().toDDL(),
        )
        _, metrics = run_with_metrics(table.overwrite, findings_df, rows=F.count("*"))
        if metrics["rows"]:
            log.warning(
                "%s: %d, see %s", name.replace("_", " "), metrics["rows"], table.path
            )
        return table.read()

    def findings(self, name: str) -> DataFrame:
        """Read the latest report with the given name."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")


class OutputTables(Folder):
    """Output tables that exist in both the workspace and the published folder."""

    final_states = declared(
        "river_id bigint, vpu bigint, state_time timestamp_ntz, q double, attempt int, state_token string",
        "state_token",
        "vpu",
    )
    forecast_inits = declared(
        "river_id bigint, vpu bigint, init_label string, rivid int, valid_time timestamp_ntz, "
        "time_s int, qout double, lat double, lon double",
        "init_label",
        "vpu",
    )
    map_tiles = declared(
        "map_name string, tile_row int, tile_col int, red binary, green binary, blue binary, "
        "origin_lon double, origin_lat double, resolution_deg double, tile_size int, crs string, nodata int",
        "map_name",
    )

    def monthly_by_river(self) -> RiverStore:
        """Return the copy of the monthly store that is optimised for reading a single river's history."""
        return RiverStore(self.spark, f"{self.root}/monthly_by_river")


class PublishedTables(OutputTables):
    """Tables published to downstream consumers of the archive."""

    series = declared(
        "river_id bigint, store_name string, time_chunk int, step_times array<timestamp_ntz>, q_values array<double>, "
        "river_range int",
        "store_name",
        "time_chunk",
        "river_range",
        order=("river_id",),
    )


@dataclass(frozen=True)
class ExternalPaths:
    """Optional paths outside the workspace that its jobs use."""

    published_dir: str | None = None
    runoff_dir: str | None = None
    """Landing folder of runoff files, used instead of the two runoff tables."""
    thresholds_file: str | None = None
    """Precomputed thresholds for classifying new months, used instead of those from the stored baseline."""
    outlines_file: str | None = None
    """GeoParquet outlines for the status maps, used instead of the shapes table."""


class Workspace(OutputTables):
    """The working stores and the intermediate tables shared between jobs."""

    check_report = declared(
        "check_order int, check_name string, violations bigint, verdict string"
    )
    region_network = declared(
        "river_id bigint, vpu bigint, ordinal bigint, downstream_id bigint, k_s double, x double",
        "vpu",
    )
    region_weights = declared(
        "river_id bigint, vpu bigint, cell_id bigint, area_m2 double", "vpu"
    )
    kept_snapshots = declared(
        "vpu bigint, site string, state_token string, ordinal bigint, q float",
        "state_token",
        "vpu",
    )
    start_states = declared(
        "river_id bigint, vpu bigint, state_time timestamp_ntz, site string, q double, state_token string",
        "state_token",
        "vpu",
    )
    imported_states = declared(
        "river_id bigint, vpu bigint, site string, q double, state_token string",
        "state_token",
        "site",
        "vpu",
    )
    cold_states = declared(
        "river_id bigint, vpu bigint, inflow_m3s double, q double", "vpu"
    )
    runoff_requests = declared(
        "file_name string, first_day date, last_day date, day_count int, request string"
    )
    admitted_runoff = declared(
        "cell_id bigint, valid_time timestamp_ntz, latitude double, longitude double, ro double, file_name string",
        "file_name",
    )
    routed_discharge = declared(
        "river_id bigint, step_time timestamp_ntz, vpu bigint, q double, file_name string",
        "file_name",
        "vpu",
    )
    stores = declared(
        "store_name string, river_id bigint, time_chunk int, step_time timestamp_ntz, q double, "
        "month_start date, load_id string",
        "store_name",
        "month_start",
        "load_id",
    )
    river_histories = declared(
        "river_id bigint, river_chunk bigint, month_count int, month_starts array<date>, q_values array<double>",
        order=("river_id",),
    )
    thresholds = declared(
        "basin_id bigint, month_of_year int, p10 double, p25 double, p75 double, p90 double, baseline_years int"
    )
    basin_status = declared(
        "basin_id bigint, month_start date, q double, status_class int", "month_start"
    )
    outlines = declared(
        "basin_id bigint, draw_order bigint, verdict string, "
        "polygons array<array<struct<lon: array<double>, lat: array<double>>>>"
    )
    pixel_cover = declared(
        "basin_id bigint, draw_order bigint, pixel_row int, pixel_col int"
    )
    basin_weights = declared(
        "basin_id bigint, cell_row int, cell_col int, cell_id bigint, cell_share double, area_m2 double"
    )
    drought_members = declared(
        "basin_id bigint, month_start date, first_month date, first_basin_id bigint"
    )
    file_inventory = declared(
        "side string, root string, path string, size_bytes bigint, modified_ns bigint, checksum string, "
        "folder_pair string",
        "folder_pair",
    )
    compaction_report = declared(
        "store_name string, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint"
    )

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Open the workspace at `root`, or a new one in the cluster's shared folder if `root` is omitted."""
        return cls(spark, root or new_checkpoint_path(spark, "workspace"))

    def places(self, **overrides: str | None) -> ExternalPaths:
        """Return the workspace's saved `ExternalPaths` with `overrides` applied."""
        saved_paths = ExternalPaths(**self.note("places").read({}))
        return replace(
            saved_paths,
            **{
                name: path or None
                for name, path in overrides.items()
                if path is not None
            },
        )

    def attach(self, **overrides: str | None) -> None:
        """Save `overrides` to the workspace's `ExternalPaths` so that later jobs use them by default."""
        if (updated_paths := self.places(**overrides)) != self.places():
            self.note("places").write(asdict(updated_paths))

    def published(self, root: str | None = None) -> PublishedTables:
        """Return the published tables at `root`, falling back to the saved path and then to a sibling of the workspace."""
        return PublishedTables(
            self.spark,
            root or self.places().published_dir or f"{self.root.rstrip('/')}-published",
        )

    def loads(self) -> CommitLog:
        """Return the current commit log of the working stores."""
        return CommitLog(self.spark, self.stores.path)

    def store(
        self,
        cadence: Cadence,
        inputs: InputTables | None = None,
        loads: CommitLog | None = None,
    ) -> SeriesStore:
        """Return the month-partitioned store for `cadence`, using the matching table in `inputs`, if any, as its history."""
        path = f"{self.stores.path}/store_name={cadence.name}"
        ledger = self.ledger(cadence.name)
        return SeriesStore(
            self.spark,
            path,
            ledger,
            loads or self.loads(),
            inputs,
            f"{cadence.name}_discharge",
        )

    def ledger(self, name: str) -> SummaryLedger:
        """Return a store's summary ledger. Its summaries are safe to delete, at the cost of rescanning the store."""
        return SummaryLedger(self.spark, f"{self.root}/ledgers/{name}")

    def note(self, name: str) -> VersionedJson:
        """Return a versioned JSON document that persists job state between runs."""
        return VersionedJson(self.spark, f"{self.root}/notes/{name}")
