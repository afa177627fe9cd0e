"""Current view of the archive: the input tables combined with everything that jobs have added to them."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, create_empty_df, union_all
from riverledger.functions.times import (
    BASELINE_END,
    BASELINE_START,
    CADENCES,
    DAILY,
    HOURLY,
    MONTHLY,
    Cadence,
    format_time_token,
)
from riverledger.operators import replica, series, states
from riverledger.sources import folders, inventory
from riverledger.sources.inputs import SCHEMAS, InputTables, clean_measures
from riverledger.sources.landing import RunoffLanding
from riverledger.sources.ledger import DaySummary, PartSummarisers, summarise_published
from riverledger.sources.tables import Table
from riverledger.sources.workspace import Workspace

log = logging.getLogger(__name__)


class Archive(InputTables):
    """Input tables by name, including any updates to the stores, snapshots and published series.

    Without `work_dir`, the workspace is a new directory, so reads return the input tables unchanged. The published
    directory and the other `ExternalPaths` default to those attached to the workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        published_dir: str | None = None,
        **external_paths: str | None,
    ):
        self.work = Workspace.open(spark, work_dir)
        self.places = self.work.places(published_dir=published_dir, **external_paths)
        super().__init__(spark, data_dir, self.places.runoff_dir)
        self.inputs, self.loads = (
            InputTables(spark, data_dir, self.runoff_dir),
            self.work.loads(),
        )
        self.public = self.work.published(self.places.published_dir)
        self.store = {
            cadence: self.work.store(cadence, self.inputs, self.loads)
            for cadence in CADENCES
        }
        self.published_ledger = self.work.ledger("published")
        self._dismissal = self.work.note("dismissed_snapshots")

    def attached(self) -> "Archive":
        """Persist the `ExternalPaths` for later jobs and return `self`. Jobs that publish or seed call this first."""
        self.work.attach(**asdict(self.places))
        return self

    def landing(self) -> RunoffLanding | None:
        return self.inputs.landing()

    def fingerprint(self, *names: str) -> str:
        return self.inputs.fingerprint(*names)

    def raw(self, name: str) -> DataFrame:
        if name == "channel_states":
            return self._snapshots()
        if name == "published_series" and self._has_written_copy():
            self.public.series.finish_upserts()
            return self.public.series.read().drop("river_range")
        for store in self.store.values():
            if store.name == name and folders.exists(self.spark, store.table.path):
                return store.read()
        return self.inputs.raw(name)

    def high_water(self) -> datetime | None:
        """Return the high-water mark: the latest hour in the hourly store."""
        return self.store[HOURLY].last_step()

    def starting_state(self, state_time: datetime | None) -> DataFrame:
        """Return each river's state at `state_time`, preferring its region's published snapshot to the local one."""
        return states.starting_state(
            self.snapshots(state_time), self["river_network"], state_time
        )

    def snapshots(self, state_time: datetime | None) -> DataFrame:
        """Return the `channel_states` at `state_time`, without listing the partitions of other weeks."""
        tokens = [format_time_token(state_time)] if state_time else []
        return clean_measures(self._snapshots(tokens)).filter(
            F.col("state_token").isin(tokens)
        )

    def dismiss_snapshots(self, high_water: datetime | None) -> None:
        """Invalidate saved local snapshots for any hour other than `high_water`, until the input table changes.

        A snapshot that is ahead of the store was not derived from the stored flows, so it stays invalid even after
        the store reaches its hour.
        """
        fingerprint = self.fingerprint("channel_states")
        if high_water and self._dismissal.read({}).get("files") != fingerprint:
            self._dismissal.write({"files": fingerprint, "except_at": str(high_water)})

    def steps(self, cadence: Cadence) -> DataFrame:
        """Return the time steps in a store's ledger plus those skipped by seeding. May contain duplicates."""
        return self.with_archived(
            cadence,
            self.store[cadence].summary().filter("axis = 'time'").select("step_time"),
        )

    def published_summary(self) -> DataFrame:
        """Summarise the time steps and rivers of the published series, reading only new or changed chunks."""
        return self.published_ledger.read(self.published_parts())

    def published_days(self) -> list[DaySummary]:
        """Return the day summaries for each chunk of the published series."""
        return self.published_ledger.days(self.published_parts())

    def published_parts(self) -> PartSummarisers:
        """Return a summariser for each chunk of the published series, keyed by a digest of the chunk's files."""
        if not self._has_written_copy():
            return {
                self.fingerprint("published_series"): lambda: summarise_published(
                    self["published_series"]
                )
            }
        table = self.public.series
        table.finish_upserts()

        def summarise_chunk(chunk: str) -> DataFrame:
            return summarise_published(table.read_folders([f"{table.path}/{chunk}"]))

        digests = inventory.digests(
            self.spark, table.path, table.folder_names(), depth=2
        )
        return {
            folders.compute_digest(digest): partial(summarise_chunk, chunk)
            for chunk, digest in digests.items()
        }

    def with_archived(self, cadence: Cadence, df: DataFrame) -> DataFrame:
        """Union the store rows in `df` with any published values that seeding skipped."""
        if not self.store[cadence].is_partial():
            return df
        return df.unionByName(
            replica.unpack_published_values(self._archived(cadence)).select(df.columns)
        )

    def unavailable_months(self, cadence: Cadence) -> list[date]:
        """Return the months with a time step that seeding skipped and that has no published values either."""
        return (
            replica.find_months_without_values(self._archived(cadence))
            if self.store[cadence].is_partial()
            else []
        )

    def absent_baseline(self) -> list[date]:
        """Return the `unavailable_months` that fall within the baseline period."""
        return [
            month
            for month in self.unavailable_months(MONTHLY)
            if BASELINE_START <= month <= BASELINE_END
        ]

    def gradable_history(self) -> DataFrame:
        """Return the monthly flows used to compute thresholds, or no rows if the baseline is incomplete."""
        monthly = self.with_archived(MONTHLY, self["monthly_discharge"])
        if missing_months := self.absent_baseline():
            log.warning(
                "nothing is graded: %d months of the baseline are unavailable",
                len(missing_months),
            )
        return monthly.limit(0) if missing_months else monthly

    def due_months(self) -> list[date]:
        """Return the months that are complete in the daily store but missing from the monthly store."""
        daily, monthly = (
            self.with_archived(cadence, self[self.store[cadence].name])
            for cadence in (DAILY, MONTHLY)
        )
        return series.due_months(daily, series.get_stored_months(monthly))

    def month_means(self, months: Sequence[date]) -> DataFrame:
        """Compute each river's mean flow for `months` from the daily store."""
        daily = self.with_archived(
            DAILY, self.store[DAILY].read(min(months, default=None))
        )
        return series.compute_means_for_months(daily, months)

    def _archived(self, cadence: Cadence) -> DataFrame:
        return replica.select_archived_chunk(self["published_series"], cadence)

    def _has_written_copy(self) -> bool:
        return self.public.series.is_complete() or "published_series" not in self

    def _snapshots(self, tokens: Sequence[str] | None = None) -> DataFrame:
        """Merge saved snapshots, imported snapshots and final routing states, in increasing order of precedence.

        The last two sources identify their rivers and add a `river_id` column.
        """

        def has_snapshots(table: Table) -> bool:
            return any(
                tokens is None or token in tokens for token in table.folder_values()
            )

        imported = self.work.imported_states
        overrides = []
        if has_snapshots(imported):
            overrides.append((imported.read(tokens), ["vpu", "site", "state_token"]))
        sites = {
            states.LOCAL: self.work.final_states,
            states.PUBLISHED: self.public.final_states,
        }
        if any(map(has_snapshots, sites.values())):
            routed = union_all(
                table.read(tokens).withColumn("site", F.lit(site))
                for site, table in sites.items()
            )
            overrides.append((routed, ["vpu", "state_token"]))

        no_input = "channel_states" not in self
        merged = (
            create_empty_df(self.spark, SCHEMAS["channel_states"])
            if no_input
            else self.inputs.raw("channel_states")
        )
        if (invalidation := self._dismissal.read()) and invalidation[
            "files"
        ] == self.fingerprint("channel_states"):
            merged = merged.filter(
                states.is_retained(datetime.fromisoformat(invalidation["except_at"]))
            )
        for override_df, join_keys in overrides:
            override_keys = LookupTable(override_df.select(join_keys).distinct())
            with_ordinals = override_df.join(self["river_network"], ["vpu", "river_id"])
            updates = with_ordinals.select(
                "vpu", "site", "state_token", "ordinal", "q", "river_id"
            )
            merged = union_all(
                [updates, merged.join(override_keys.for_join(), join_keys, "left_anti")]
            )
        return merged
