"""Test that streaming jobs match the batch results regardless of arrival order or reprocessed micro-batches."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riverledger.functions.times import HOURLY
from riverledger.operators import staged, strips
from riverledger.plans.catalog import read_reference_sql
from riverledger.sources import folders, ranges
from riverledger.sources.inputs import InputTables
from riverledger.streaming import logs
from riverledger.streaming.discharge import DischargeAppend, HighFlowSpells
from riverledger.streaming.months import MonthlyClose, RunningBasinStatus
from riverledger.streaming.replay import replay
from riverledger.streaming.runoff import DailyInflow, RunoffAdmission, StreamRouting
from riverledger.streaming.snapshots import LatestState
from tests import archives, brute_force
from tests.archives import HOUR, NAN, hours
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.interrupting import files_in, stopping_at

START = datetime(2020, 4, 30)


def replay_with_crash(job_type, inputs, root, arrival_order=None, **options):
    """Replay the input (shuffled by default), crash between writing and checkpointing the second batch, and restart."""
    if arrival_order is None:
        arrival_order = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(300))
    crash_after_second_batch = stopping_at(
        job_type, "process", when=lambda _, __, batch_id: batch_id == 1, after=True
    )
    with crash_after_second_batch, pytest.raises(StreamingQueryException):
        replay(job_type, inputs, str(root), arrival_order, **options)
    return replay(job_type, inputs, str(root), arrival_order, **options)


@pytest.fixture(autouse=True)
def several_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_RIVERS", 8)


@pytest.fixture
def untidy(spark, untidy_dir):
    return InputTables(spark, untidy_dir)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to the landing directory, runs a job on them and returns its result."""
    file_counter = itertools.count()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, rows):
        pq.write_table(
            archives.to_arrow_table(job.source, rows),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job.catch_up(str(landing_dir))
        return job.result()

    return write_and_process


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory that creates a job from the given static tables."""

    def create_job(job_type, **tables):
        return job_type(
            InputTables(spark, archives.write(tables, tmp_path / "data")),
            f"{tmp_path}/job",
        )

    return create_job


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (DailyInflow, "stream_catchment_inflow"),
        (HighFlowSpells, "stream_high_flow_spells"),
        (MonthlyClose, "stream_monthly_close"),
        (RunningBasinStatus, "stream_basin_status"),
    ],
)
@pytest.mark.parametrize("in_time_order", [False, True])
def test_result_is_independent_of_arrival_order_and_restarts(
    untidy, tmp_path, job_type, name, in_time_order
):
    event_hour = HOURLY.number(
        "valid_time" if job_type.source == "runoff_grid" else "step_time"
    )
    job = replay_with_crash(
        job_type, untidy, tmp_path, event_hour if in_time_order else None
    )
    assert_matches_sql(job.result(), name, untidy.folder)


def test_runoff_admission_writes_only_admitted_days(untidy, tmp_path):
    job = replay_with_crash(RunoffAdmission, untidy, tmp_path)
    assert_matches_sql(job.result(), "stream_ingest_runoff", untidy.folder)
    expected_sql = f"""FROM (SELECT *, valid_time::DATE AS flow_date FROM ({read_reference_sql("runoff_values")}))
        SEMI JOIN (FROM ({read_reference_sql("stream_ingest_runoff")}) WHERE verdict = 'admitted')
        USING (file_name, flow_date)"""
    assert_same_rows(job.admitted.read(), run_sql(expected_sql, untidy.folder))


def test_discharge_is_stored_once_or_quarantined(untidy, tmp_path):
    job = replay_with_crash(DischargeAppend, untidy, tmp_path)
    assert_matches_sql(job.result(), "stream_append_discharge", untidy.folder)
    new_rows_sql = f"SELECT river_id, step_time, q FROM ({read_reference_sql('effective_staged')}) WHERE step_time > '{job.high_water}'"
    assert_same_rows(
        job.hourly.read().drop("flow_date", "river_range"),
        run_sql(new_rows_sql, untidy.folder),
    )
    stale_df = untidy["staged_discharge"].filter(
        f"step_time <= TIMESTAMP_NTZ '{job.high_water}'"
    )
    assert_same_rows(job.quarantine.read().drop("batch_id"), stale_df)


def test_keeps_latest_state_and_quarantines_invalid_rows(spark, untidy, tmp_path):
    job = replay_with_crash(LatestState, untidy, tmp_path)
    assert_matches_sql(job.result(), "stream_latest_state", untidy.folder)
    quarantined_df = spark.read.parquet(f"{job.root}/quarantine")
    expected_faults = [
        ("unknown_site",),
        ("malformed_token",),
        ("missing_value",),
        ("unknown_river",),
    ]
    assert_same_rows(quarantined_df.select("fault").distinct(), expected_faults)
    assert_same_rows(quarantined_df, quarantined_df.distinct())


def test_replayed_routing_batch_resumes_from_previous_snapshot(untidy, tmp_path):
    job = replay_with_crash(
        StreamRouting, untidy, tmp_path, HOURLY.number("valid_time"), block_rivers=8
    )
    expected = brute_force.ReferenceRouting(
        archives.read(untidy.folder, *brute_force.ROUTING_TABLES)
    )
    assert len(job.snapshots.folder_values()) > 1
    assert_same_rows(job.result(), expected.daily(), atol=1e-10)
    assert_same_rows(job.discharge.read().drop("flow_date"), expected.flows, atol=1e-10)


def test_routing_waits_for_missing_hours_and_rejects_already_routed_hours(
    spark, start, deliver
):
    job = start(
        StreamRouting,
        hourly_discharge=[(1, START - HOUR, 1.0)],
        river_network=[(1, 7, 0, None, 3600.0, 0.25)],
        grid_weights=[(1, 7, 5, 7200.0)],
        channel_states=[(7, "local", "202004292300", 0, 1.0)],
    )
    runoff = [(5, time, 0.0, 0.0, 0.5, "a") for time in hours(START, 48)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_interim_dirs = set(checkpoint_dir.glob("interim-*"))
    assert deliver(job, runoff[1:30]).isEmpty() and deliver(job, runoff[30:]).isEmpty()
    assert_same_rows(
        deliver(job, runoff[:1]),
        [(1, day, 7, 1.0, 1.0) for day in (START.date(), date(2020, 5, 1))],
    )
    assert set(checkpoint_dir.glob("interim-*")) == initial_interim_dirs
    with pytest.raises(StreamingQueryException, match="routed already"):
        deliver(job, runoff[30:31])


def test_late_grid_cell_retracts_admitted_day(start, deliver):
    job = start(RunoffAdmission, hourly_discharge=[(1, START - HOUR, 1.0)])
    day_rows = [(1, time, 0.0, 0.0, 0.5, "a") for time in hours(START, 24)]
    for rows, verdict, admitted_count in [
        (day_rows[1:], "unfinished", 0),
        (day_rows[:2], "admitted", 24),
        ([(2, START, 0.0, 0.25, 0.5, "a")], "missing_values", 0),
    ]:
        assert_same_rows(deliver(job, rows).select("verdict"), [(verdict,)])
        assert job.admitted.read().count() == admitted_count


def test_missing_value_in_later_file_retracts_inflow(start, deliver):
    job = start(DailyInflow, grid_weights=[(1, 7, 5, 100.0)])
    assert_same_rows(
        deliver(job, [(5, START, 0.0, 0.0, 0.5, "a")]), [(7, 1, START.date(), 50.0, 1)]
    )
    assert deliver(job, [(5, START, 0.0, 0.0, NAN, "b")]).isEmpty()


def test_late_rows_merge_and_split_spells(start, deliver):
    job = start(
        HighFlowSpells,
        monthly_discharge=[(1, datetime(2000, month, 1), 1.0) for month in (4, 5)],
    )
    times = hours(START, 72)

    def make_rows(file_name, hour_offsets, q):
        return [
            (1, file_name, 1, times[n], 9.0 if n == 21 else q, START)
            for n in hour_offsets
        ]

    early_spell = (1, times[2], times[2], 1, 2.0)
    before_gap = (1, times[20], times[47], 28, 9.0)
    after_gap = (1, times[49], times[71], 23, 2.0)
    assert_same_rows(
        deliver(job, make_rows("b", [2, *range(20, 48), *range(49, 72)], 2.0)),
        [early_spell, before_gap, after_gap],
    )
    assert_same_rows(
        deliver(job, make_rows("b", [48], 3.0)),
        [early_spell, (1, times[20], times[71], 52, 9.0)],
    )
    assert_same_rows(
        deliver(job, make_rows("a", [48], 1.0)), [early_spell, before_gap, after_gap]
    )
    # Reprocessing the second day must not change spells that ended on the first day.
    split_spells = [
        (1, times[20], times[23], 4, 9.0),
        (1, times[25], times[47], 23, 2.0),
    ]
    assert_same_rows(
        deliver(job, make_rows("a", [24, *range(49, 72)], 0.0)),
        [early_spell, *split_spells],
    )


def test_month_is_written_on_close_and_rewritten_for_late_rows(start, deliver):
    job = start(MonthlyClose, monthly_discharge=[])
    april = date(2020, 4, 1)
    assert deliver(job, [(1, datetime(2020, 4, 29), 1.0)]).isEmpty()
    assert_same_rows(
        deliver(job, [(2, datetime(2020, 5, 3), 1.0)]), [(1, april, 1.0, 1)]
    )
    assert_same_rows(
        deliver(job, [(1, datetime(2020, 4, 2), 3.0), (1, datetime(2020, 4, 29), 1.0)]),
        [(1, april, 2.0, 2)],
    )


def test_later_month_finalizes_provisional_basin_status(start, deliver):
    job = start(
        RunningBasinStatus,
        monthly_discharge=[(1, datetime(2000, 4, 1), 1.0)],
        basin_rivers=[(9, 1)],
    )
    april_status = (9, date(2020, 4, 1), 1.0, 2)
    assert_same_rows(
        deliver(job, [(1, datetime(2020, 4, 29), 1.0)]), [(*april_status, True)]
    )
    assert_same_rows(
        deliver(job, [(2, datetime(2020, 6, 1), 1.0)]), [(*april_status, False)]
    )


@pytest.mark.parametrize("job_type", [DischargeAppend, HighFlowSpells, LatestState])
def test_batch_for_one_region_does_not_rewrite_files_of_other_rivers(
    start, deliver, job_type
):
    rivers = range(16)
    job = start(
        job_type,
        hourly_discharge=[(river, START - HOUR, 1.0) for river in rivers],
        monthly_discharge=[(river, datetime(2000, 4, 1), 1.0) for river in rivers],
        river_network=[(river, river, 0, None, 1.0, 0.1) for river in rivers],
    )

    def make_rows(river):
        if job_type is LatestState:
            return [(river, "local", "202004292300", 0, 2.0)]
        return [(river, "a", river, time, 2.0, START) for time in hours(START, 24)]

    deliver(job, make_rows(0))
    files_before = files_in(job.root)
    assert_same_rows(deliver(job, make_rows(15)).select("river_id"), [(0,), (15,)])
    assert files_before < files_in(job.root)


def test_backlog_is_processed_in_size_limited_batches(start, tmp_path):
    job = start(MonthlyClose, monthly_discharge=[])
    for day in (29, 30):
        archives.write(
            {"daily_discharge": [(1, datetime(2020, 4, day), day)]},
            tmp_path / "waiting" / str(day),
        )
    job.catch_up(str(tmp_path / "waiting"), batch_bytes=1)
    assert job.log.table.read().select("batch_id").distinct().count() == 2
    assert_same_rows(job.result(), [(1, date(2020, 4, 1), 29.5, 2)])


@pytest.mark.parametrize("in_one_application", [True, False])
def test_log_compaction_limits_files_read_per_day(
    spark, table, tmp_path, monkeypatch, in_one_application
):
    log = logs.RiverLog(spark, f"{tmp_path}/log", ranges.RiverRanges((1,)))
    rivers_per_batch = [(1, 2)] * 3 + [(1,)] * 17
    batches = [
        [(river, "a", river, START + n * HOUR, n, START) for river in rivers]
        for n, rivers in enumerate(rivers_per_batch)
    ]
    if not in_one_application:
        monkeypatch.setattr(folders, "note_own", lambda *paths: None)
        batches = batches[: logs.MAX_ENTRIES + 2]

    for batch_id, rows in enumerate(batches):
        # Run the batch that triggers log compaction twice to simulate a retry after a crash.
        for _ in range(1 + (batch_id == logs.MAX_ENTRIES)):
            log.record_ranges(
                staged.file_strips(table("staged_discharge", rows)), batch_id
            )
        assert (
            len(log.read_ranges({START.date(): [0]}).inputFiles()) <= logs.MAX_ENTRIES
        )

    assert bool(log.superseded()) != in_one_application
    log.compact()
    assert log.files().count() == 2
    logged_df = strips.unpack(log.read([START.date()]), HOURLY).select(
        "river_id", "step_time", "q"
    )
    assert_same_rows(logged_df, [row[2:5] for rows in batches for row in rows])


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (DischargeAppend, "stream_append_discharge"),
        (MonthlyClose, "stream_monthly_close"),
    ],
)
def test_frequent_compaction_preserves_late_rows_and_replayed_batches(
    untidy, tmp_path, monkeypatch, job_type, name
):
    monkeypatch.setattr(logs, "MAX_ENTRIES", 1)
    assert_matches_sql(
        replay_with_crash(job_type, untidy, tmp_path).result(), name, untidy.folder
    )
