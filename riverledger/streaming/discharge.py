"""Streaming jobs for routed discharge, which each region delivers separately.

Rows are deduplicated by river and hour, keeping the one whose file name sorts first.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riverledger.execution import checkpoint, run_concurrently
from riverledger.functions.times import HOURLY, ONE_DAY, timestamp_ntz_lit
from riverledger.operators import series, spells, staged, strips
from riverledger.sources.inputs import InputTables
from riverledger.sources.ranges import RiverRanges
from riverledger.sources.workspace import declared
from riverledger.streaming.base import StreamJob
from riverledger.streaming.logs import RiverLog

_SPELL_SCHEMA = "river_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, hour_count int, peak_q double"
_PARTITION_COLUMNS = ("flow_date", "river_range")


class DischargeAppend(StreamJob):
    """Maintains hourly discharge and the daily means of complete days.

    Rows at or before the high-water mark of the existing hourly table are quarantined.
    """

    source = "staged_discharge"
    hourly = declared(
        "river_id bigint, step_time timestamp_ntz, q double, flow_date date, river_range int",
        *_PARTITION_COLUMNS,
    )
    daily = declared(
        "river_id bigint, flow_date date, q double, valid_hours int, river_range int",
        *_PARTITION_COLUMNS,
    )
    quarantine = declared(
        "vpu bigint, file_name string, river_id bigint, step_time timestamp_ntz, q double, "
        "written_at timestamp_ntz, batch_id bigint",
        "batch_id",
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        stored_df = inputs["hourly_discharge"]
        self.high_water = series.last_step(stored_df)
        self.log = RiverLog(
            self.spark,
            f"{root}/log",
            RiverRanges.open(self.spark, f"{root}/ranges", lambda: stored_df),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_stored = (
            F.col("step_time") <= timestamp_ntz_lit(self.high_water)
            if self.high_water
            else F.lit(False)
        )
        strips_df = staged.file_strips(
            batch_df.withColumn("is_stored", is_stored), "is_stored"
        )
        observation = Observation()
        observed_df = strips_df.observe(
            observation, F.count_if("is_stored").alias("stored")
        )
        affected_ranges = self.log.record_ranges(
            observed_df.filter("NOT is_stored").drop("is_stored"), batch_id
        )
        # Rescan the batch only if it may contain rows to quarantine. Spark drops the observed metric
        # from a plan that writes nothing.
        if not affected_ranges or observation.get["stored"]:
            self.quarantine.replace_partitions(
                batch_df.filter(is_stored).withColumn("batch_id", F.lit(batch_id))
            )
        # A single shuffle covers deduplication, merging strips across files and partitioning the output.
        logged_df = strips.in_shares(
            self.log.read_ranges(affected_ranges), "period", "river_id"
        )
        packed_df = checkpoint(
            strips.merge(
                staged.deduplicate_by_first_file(logged_df),
                ["river_id", "river_range"],
                HOURLY,
            )
        )
        hourly_df = strips.unpack(packed_df, HOURLY).withColumnRenamed(
            "period", "flow_date"
        )
        run_concurrently(
            self.spark,
            lambda: self.hourly.replace_partitions(hourly_df, rebalance=False),
            lambda: self.daily.replace_partitions(
                self.log.ranges.place(series.compute_complete_day_means(packed_df)),
                rebalance=False,
            ),
        )

    def result(self) -> DataFrame:
        return self.daily.read().drop("river_range")


class HighFlowSpells(StreamJob):
    """Maintains high-flow spells, partitioned by the date of the first hour after each spell.

    A batch can only affect spells in its own river ranges, from its earliest day onwards. Those are
    recomputed, resuming from the spells that were still open at the preceding midnight.
    """

    source = "staged_discharge"
    spells = declared(
        f"{_SPELL_SCHEMA}, flow_date date, river_range int", *_PARTITION_COLUMNS
    )
    running_at_midnight = declared(
        f"{_SPELL_SCHEMA}, flow_date date, river_range int", *_PARTITION_COLUMNS
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        self.limits = checkpoint(
            spells.compute_high_flow_thresholds(inputs.gradable_history())
        )
        self.ranges = RiverRanges.open(
            self.spark, f"{root}/ranges", lambda: self.limits
        )
        self.log = RiverLog(self.spark, f"{root}/log", self.ranges)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_ranges = self.log.record_ranges(staged.file_strips(batch_df), batch_id)
        if affected_ranges:
            days = [day for day in self.log.periods() if day >= min(affected_ranges)]
            self._rework(days, sorted(set().union(*affected_ranges.values())))

    def _rework(self, days: list[date], range_ids: list[int]) -> None:
        previous_day = days[0] - ONE_DAY
        logged_df = self.log.read_ranges(dict.fromkeys(days, range_ids))
        high_flow_df = spells.find_high_flow_hours(
            staged.deduplicate_by_first_file(logged_df), self.limits
        )
        carryover_df = (
            self.running_at_midnight.read([previous_day])
            .filter(F.col("river_range").isin(range_ids))
            .select(high_flow_df.columns)
        )
        daily_spells_df = checkpoint(
            self.ranges.place(
                spells.merge_spells_by_day(high_flow_df.unionByName(carryover_df))
            )
        )
        open_spells_df = daily_spells_df.filter(
            (F.col("flow_date") > previous_day) & (F.hour("last_time") == 23)
        )
        closed_spells_df = daily_spells_df.filter("is_final").withColumn(
            "flow_date", F.to_date(HOURLY.shift("last_time", 1))
        )
        run_concurrently(
            self.spark,
            lambda: self.spells.replace_folders(
                closed_spells_df, [*days, *(day + ONE_DAY for day in days)], range_ids
            ),
            lambda: self.running_at_midnight.replace_folders(
                open_spells_df, days, range_ids
            ),
        )

    def result(self) -> DataFrame:
        return self.spells.read().drop(*_PARTITION_COLUMNS)
