"""Test that partitioned writes limit the hourly rows per task, since each task sorts all the rows it writes."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riverledger import execution
from riverledger.plans import update
from tests import archives
from tests.comparing import assert_same_rows

RIVERS = range(20)
HOURS = archives.hours(datetime(2020, 3, 29), 24)
ROWS_PER_TASK = 120


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    """Write input tables for unconnected rivers in one region, each with a constant discharge of 1."""
    monkeypatch.setattr(execution, "ROWS_PER_TASK", ROWS_PER_TASK)
    tables = {
        "river_network": [(river, 1, river, None, 3600.0, 0.25) for river in RIVERS],
        "grid_weights": [(river, 1, 9, 3600.0) for river in RIVERS],
        "channel_states": [
            (1, "local", "202003282300", river, 1.0) for river in RIVERS
        ],
        "runoff_grid": [(9, hour, 0.0, 0.0, 1.0, "a") for hour in HOURS],
        "staged_discharge": [
            (1, "a", river, hour, 1.0, hour) for river in RIVERS for hour in HOURS
        ],
        "hourly_discharge": [
            (river, HOURS[0] - archives.HOUR, 1.0) for river in RIVERS
        ],
    }
    return archives.write(tables, tmp_path / "data")


def count_rows_per_task(output_dir: Path) -> list[int]:
    row_counts = Counter()
    for file in output_dir.rglob("part-*.parquet"):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return list(row_counts.values())


def test_resumed_routing_limits_rows_per_task(spark, data_dir, tmp_path):
    state_df = update.resume_routing_after_stop(spark, data_dir, f"{tmp_path}/work")
    assert_same_rows(
        state_df.select("river_id", "q"), [(river, 1.0) for river in RIVERS]
    )
    assert (
        count_rows_per_task(tmp_path / "work" / "routed_discharge")
        == [ROWS_PER_TASK] * 4
    )


def test_routing_single_region_and_file_limits_rows_per_task(spark, data_dir, tmp_path):
    flows_df = update.route_regions(spark, data_dir, f"{tmp_path}/work")
    assert_same_rows(
        flows_df, [(river, hour, 1, 1.0) for river in RIVERS for hour in HOURS]
    )
    assert (
        count_rows_per_task(tmp_path / "work" / "routed_discharge")
        == [ROWS_PER_TASK] * 4
    )


def test_hourly_append_limits_rows_per_task(spark, data_dir, tmp_path):
    appended_df = update.append_routed_discharge(
        spark, data_dir, f"{tmp_path}/work"
    ).filter("store_name = 'hourly'")
    assert_same_rows(
        appended_df.drop("store_name"),
        [(river, hour, 1.0) for river in RIVERS for hour in HOURS],
    )
    assert (
        count_rows_per_task(tmp_path / "work" / "stores" / "store_name=hourly")
        == [ROWS_PER_TASK] * 4
    )
