"""Read-only access to the archive's input tables, using explicit schemas."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.functions.times import CADENCES, Cadence
from riverledger.sources import folders, inventory
from riverledger.sources.landing import GRID_SCHEMA, RunoffLanding

_SERIES_SCHEMA = "river_id bigint, step_time timestamp_ntz, q float"

SCHEMAS = {
    "runoff_files": "file_name string, landed_at timestamp_ntz",
    "runoff_grid": f"{GRID_SCHEMA}, file_name string",
    "river_network": "river_id bigint, vpu bigint, ordinal bigint, downstream_id bigint, k_s double, x double",
    "grid_weights": "river_id bigint, vpu bigint, cell_id bigint, area_m2 double",
    "channel_states": "vpu bigint, site string, state_token string, ordinal bigint, q float",
    "staged_discharge": (
        "vpu bigint, file_name string, river_id bigint, step_time timestamp_ntz, q float, written_at timestamp_ntz"
    ),
    "hourly_discharge": _SERIES_SCHEMA,
    "daily_discharge": _SERIES_SCHEMA,
    "monthly_discharge": _SERIES_SCHEMA,
    "published_series": (
        "river_id bigint, store_name string, time_chunk int, step_times array<timestamp_ntz>, q_values array<float>"
    ),
    "basin_rivers": "basin_id bigint, river_id bigint",
    "basin_shapes": "basin_id bigint, draw_order bigint, shape_wkb binary",
}

MEASURE_COLUMNS = ("q", "ro", "k_s", "x", "area_m2")

# Tables that are read from the landing directory when one is configured.
_LANDING_TABLES = ("runoff_files", "runoff_grid")


def clean_measures(df: DataFrame) -> DataFrame:
    """Cast the measure columns to double and replace NaN with null.

    Spark sorts NaN above every number and propagates it through sums, whereas nulls are skipped.
    Downstream code can rely on null being the only representation of a missing value.
    """
    measure_columns = [name for name in MEASURE_COLUMNS if name in df.columns]
    return df.withColumns(
        {name: F.expr(f"nanvl(double({name}), null)") for name in measure_columns}
    )


class InputTables:
    """Reader for a directory with one Parquet file or dataset, `<name>.parquet`, per table.

    If `runoff_dir` is set, the two runoff tables are read from the individual files there instead. Each table's file
    listing is cached on first use, so all steps that share this instance see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, runoff_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self.runoff_dir = runoff_dir
        self._opened: dict[str, DataFrame] = {}
        self._digests: dict[str, str | None] = {}
        self._landing: RunoffLanding | None = None
        self._opening = threading.Lock()
        self._listing = threading.RLock()

    def __getitem__(self, name: str) -> DataFrame:
        return clean_measures(self.raw(name))

    def __contains__(self, name: str) -> bool:
        return self._is_landed(name) or folders.exists(self.spark, self._path(name))

    def raw(self, name: str) -> DataFrame:
        """Return a table exactly as stored, for checks that distinguish NaN from null."""
        with self._opening:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def landing(self) -> RunoffLanding | None:
        """Return the runoff landing directory reader, or None if `runoff_dir` is not set."""
        with self._listing:
            if self.runoff_dir and not self._landing:
                self._landing = RunoffLanding(self.spark, self.runoff_dir)
        return self._landing

    def stores(self) -> dict[Cadence, DataFrame]:
        """Return the hourly, daily and monthly discharge tables, keyed by cadence."""
        return {cadence: self[f"{cadence.name}_discharge"] for cadence in CADENCES}

    def gradable_history(self) -> DataFrame:
        """Return the monthly discharge used to compute thresholds."""
        return self["monthly_discharge"]

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes when any file of the named tables changes. All are listed in a single job."""
        with self._listing:
            uncached_names = [name for name in names if name not in self._digests]
            entries = (
                f"{name}.parquet"
                for name in uncached_names
                if not self._is_landed(name) and name in self
            )
            entry_digests = inventory.digests(self.spark, self.folder, entries)
            for name in uncached_names:
                landing_digest = self._is_landed(name) and folders.compute_digest(
                    self.landing().digests
                )
                self._digests[name] = landing_digest or entry_digests.get(
                    f"{name}.parquet"
                )
        return folders.compute_digest(*map(self._digests.get, names))

    def _is_landed(self, name: str) -> bool:
        return bool(self.runoff_dir) and name in _LANDING_TABLES

    def _open(self, name: str) -> DataFrame:
        if self._is_landed(name):
            return (
                self.landing().files()
                if name == "runoff_files"
                else self.landing().read()
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
