"""Streaming jobs run in replay mode: each processes its full input table in batches, restarting between them.

To stream from a live landing directory instead, instantiate the job directly and call its `start` method.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.archive import Archive
from riverledger.functions.times import DAILY, HOURLY
from riverledger.streaming.base import StreamJob
from riverledger.streaming.discharge import DischargeAppend, HighFlowSpells
from riverledger.streaming.months import MonthlyClose, RunningBasinStatus
from riverledger.streaming.replay import replay
from riverledger.streaming.runoff import DailyInflow, RunoffAdmission, StreamRouting
from riverledger.streaming.snapshots import LatestState


def _run_replay(
    job_type: type[StreamJob],
    arrival: Column,
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
) -> DataFrame:
    archive = Archive(spark, data_dir, work_dir)
    return replay(
        job_type, archive, f"{archive.work.root}/streams/{job_type.__name__}", arrival
    ).result()


def stream_ingest_runoff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate incoming runoff per file and day, and emit the days that can be routed.

    Each day's status is `stored` (already in the store), `unfinished`, `missing_values` or `admitted`.
    """
    return _run_replay(
        RunoffAdmission, HOURLY.number("valid_time"), spark, data_dir, work_dir
    )


def stream_catchment_inflow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each river's daily inflow volume from incoming runoff.

    Overlapping files are deduplicated by keeping the greatest file name, regardless of arrival order.
    """
    return _run_replay(
        DailyInflow, HOURLY.number("valid_time"), spark, data_dir, work_dir
    )


def stream_route_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route each day of incoming runoff once it is complete, and return each river's daily mean and last flow.

    The flows match those from routing all the runoff in a single batch.
    """
    return _run_replay(
        StreamRouting, HOURLY.number("valid_time"), spark, data_dir, work_dir
    )


def stream_append_discharge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append routed discharge in the order the regions wrote it, and return the means of complete river-days.

    Overlapping files are deduplicated by keeping the smallest file name. Hours already in the archive are quarantined.
    """
    return _run_replay(
        DischargeAppend, HOURLY.number("written_at"), spark, data_dir, work_dir
    )


def stream_high_flow_spells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track runs of consecutive hours in which a river exceeds its baseline 90th percentile for the month.

    A late-arriving row may merge two runs or split one.
    """
    return _run_replay(
        HighFlowSpells, HOURLY.number("written_at"), spark, data_dir, work_dir
    )


def stream_monthly_close(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a month's river means as soon as its last day, or any later day, has arrived.

    Late-arriving rows update the month. Months already in the monthly store are skipped.
    """
    return _run_replay(
        MonthlyClose, DAILY.number("step_time"), spark, data_dir, work_dir
    )


def stream_basin_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify basins as daily flows arrive. Classes for a month that is still open are `provisional`."""
    return _run_replay(
        RunningBasinStatus, DAILY.number("step_time"), spark, data_dir, work_dir
    )


def stream_latest_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each river's latest valid state from snapshots that arrive out of order.

    When timestamps tie, the published value takes precedence.
    """
    return _run_replay(
        LatestState, F.hash("vpu", "site", "state_token"), spark, data_dir, work_dir
    )
