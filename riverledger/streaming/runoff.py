"""Streaming jobs that validate incoming runoff, convert it to inflow, and route it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, checkpoint, run_concurrently
from riverledger.functions.times import (
    HOURLY,
    ONE_HOUR,
    TIME_TOKEN_FORMAT,
    format_time_token,
    to_time_token,
)
from riverledger.jobs.route import routable_regions
from riverledger.operators import inflow, routing, runoff, series, states, strips
from riverledger.operators.blocks import BLOCK_RIVERS
from riverledger.sources.inputs import InputTables
from riverledger.sources.workspace import declared
from riverledger.streaming.base import StreamJob
from riverledger.streaming.logs import StripLog

log = logging.getLogger(__name__)

_FILE_CELL_SCHEMA = "file_name string, cell_id bigint"


class RunoffAdmission(StreamJob):
    """Maintains a validation verdict per file and day, and writes the rows of the admitted days.

    A late row with a new cell can invalidate a previously admitted day, whose rows are then removed.
    """

    source = "runoff_grid"
    verdicts = declared(
        "file_name string, flow_date date, hour_count int, cell_count bigint, value_count bigint, "
        "ro_sum double, verdict string",
        "flow_date",
    )
    admitted = declared(
        "cell_id bigint, valid_time timestamp_ntz, latitude double, longitude double, ro double, "
        "file_name string, flow_date date",
        "flow_date",
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        self.high_water = series.last_step(inputs["hourly_discharge"])
        self.log = StripLog(
            self.spark,
            f"{root}/log",
            f"{_FILE_CELL_SCHEMA}, latitude double, longitude double",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.log.record(
            runoff.pack_file_strips(batch, "latitude", "longitude"), batch_id
        )
        merge_keys = ["file_name", "cell_id", "latitude", "longitude"]
        strips_df = checkpoint(
            strips.merge(self.log.read(affected_days), merge_keys, HOURLY)
        )
        verdicts = LookupTable(runoff.validate_days(strips_df, self.high_water))
        valid_days = (
            verdicts.for_join()
            .filter("verdict = 'admitted'")
            .selectExpr("file_name", "flow_date AS period")
        )
        df = runoff.unpack_runoff_strips(
            strips_df.join(valid_days, ["file_name", "period"]).hint(
                "rebalance", "period"
            )
        )
        df = df.withColumn("flow_date", F.to_date("valid_time"))
        run_concurrently(
            self.spark,
            lambda: self.verdicts.replace_partitions(verdicts.rows),
            lambda: self.admitted.replace_folders(df, affected_days, rebalance=False),
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()


class DailyInflow(StreamJob):
    """Maintains the daily inflow volume per river. Values from later files override those from earlier files."""

    source = "runoff_grid"
    volumes = declared(
        "vpu bigint, river_id bigint, flow_date date, volume_m3 double, hour_count int",
        "flow_date",
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        self.areas = checkpoint(inflow.sum_cell_areas(inputs["grid_weights"]))
        self.log = StripLog(self.spark, f"{root}/log", _FILE_CELL_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_days = self.log.record(runoff.pack_file_strips(batch), batch_id)
        depths_df = runoff.deduplicate_by_latest_file(self.log.read(affected_days))
        self.volumes.replace_folders(
            inflow.compute_daily_volumes(depths_df, self.areas), affected_days
        )

    def result(self) -> DataFrame:
        return self.volumes.read()


class StreamRouting(StreamJob):
    """Routes each day once it is complete. Runoff must arrive in time order, with no hour split across batches.

    A batch starts from the latest snapshot before its first hour rather than the latest overall, so
    retrying it after a failure routes the same days and produces the same flows. Routed hours are never
    revised: late runoff for them fails the job.
    """

    source = "runoff_grid"
    discharge = declared(
        "river_id bigint, step_time timestamp_ntz, vpu bigint, q double, flow_date date",
        "flow_date",
    )
    daily_flows = declared(
        "river_id bigint, flow_date date, vpu bigint, q_mean double, q_end double",
        "flow_date",
    )
    snapshots = declared(
        "river_id bigint, vpu bigint, state_time timestamp_ntz, q double, batch_id bigint, state_token string",
        "state_token",
    )

    def __init__(
        self, inputs: InputTables, root: str, block_rivers: int = BLOCK_RIVERS
    ):
        super().__init__(inputs.spark, root)
        network = inputs["river_network"]
        weights = inputs["grid_weights"]
        self.high_water = series.last_step(inputs["hourly_discharge"])
        state = states.starting_state(
            inputs["channel_states"], network, self.high_water
        )
        self.channels, self.first_state, skipped = routable_regions(
            network, weights, state, block_rivers
        )
        self.report("skipped_regions", skipped.rows)
        self.log = StripLog(self.spark, f"{root}/log", _FILE_CELL_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = routing.runoff_after(batch, self.high_water)
        first_hour, affected_days = run_concurrently(
            self.spark,
            lambda: batch.agg(F.min("valid_time")).first()[0],
            lambda: self.log.record(runoff.pack_file_strips(batch), batch_id),
        )
        if not affected_days:
            return
        state_time, state = self._state_before(first_hour, batch_id)
        first_day = (state_time + ONE_HOUR).date()
        # If this day blocked earlier batches, check it alone first to avoid scanning the backlog after it.
        pending_df = runoff.deduplicate_by_latest_file(self.log.read([first_day]))
        span = None
        if first_day in affected_days or routing.routable_span(pending_df, state_time):
            pending_df = checkpoint(
                runoff.deduplicate_by_latest_file(self.log.read_from(first_day))
            )
            span = routing.routable_span(pending_df, state_time)
        if span is not None:
            self._write(
                routing.route(self.channels, pending_df, state, span), span, batch_id
            )
        elif affected_days[-1] > first_day:
            log.warning(
                "batch %d is held back: no whole day continues the state at %s",
                batch_id,
                state_time,
            )

    def _state_before(
        self, hour: datetime, batch_id: int
    ) -> tuple[datetime, DataFrame]:
        snapshot_times = [
            datetime.strptime(token, TIME_TOKEN_FORMAT)
            for token in self.snapshots.folder_values()
        ]
        later_tokens = [format_time_token(ts) for ts in snapshot_times if ts >= hour]
        if (
            later_tokens
            and not self.snapshots.read(later_tokens)
            .filter(F.col("batch_id") < batch_id)
            .isEmpty()
        ):
            raise ValueError(
                f"Batch {batch_id} brings runoff for {hour}, which has been routed already."
            )
        latest_time = max(
            (ts for ts in snapshot_times if self.high_water < ts < hour), default=None
        )
        if latest_time is None:
            return self.high_water, self.first_state
        return latest_time, self.snapshots.read([format_time_token(latest_time)])

    def _write(self, flows: DataFrame, span: routing.Span, batch_id: int) -> None:
        """Write the flows and then the snapshot, so that a later batch never resumes past unwritten days."""
        dated_df = flows.withColumn("flow_date", F.col("period"))
        daily_df = dated_df.withColumns(
            {"q_mean": strips.mean(HOURLY), "q_end": F.element_at("slots", -1)}
        )
        hourly_df = strips.unpack(
            strips.in_shares(dated_df, "flow_date", "river_id"), HOURLY
        )
        run_concurrently(
            self.spark,
            lambda: self.discharge.replace_partitions(hourly_df, rebalance=False),
            lambda: self.daily_flows.replace_partitions(daily_df),
        )
        metadata_columns = {
            "batch_id": F.lit(batch_id),
            "state_token": to_time_token("state_time"),
        }
        self.snapshots.replace_partitions(
            routing.final_state(flows, span).withColumns(metadata_columns)
        )

    def result(self) -> DataFrame:
        return self.daily_flows.read()
