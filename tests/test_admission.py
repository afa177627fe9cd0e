"""Tests for runoff and discharge file validation and the reported rejection reasons."""

import json
from datetime import date, datetime

import pytest

from riverledger.functions.times import DAILY, HOURLY
from riverledger.jobs import append
from riverledger.sources.inputs import InputTables
from riverledger.sources.workspace import Workspace
from tests import archives
from tests.archives import DAY, HOUR, NAN, hours
from tests.comparing import assert_same_rows

START = datetime(2024, 1, 30)
HIGH_WATER = START - HOUR


@pytest.fixture
def work(spark, tmp_path):
    return Workspace.open(spark, f"{tmp_path}/work")


def report(workspace, name, *columns):
    return workspace.spark.read.parquet(f"{workspace.root}/reports/{name}").select(
        *columns
    )


def make_runoff_rows(file_name, times, cells=(1, 2)):
    return [
        (cell, time, 0.0, 0.0, -1e-9, file_name) for time in times for cell in cells
    ]


def make_routed_rows(file_name, times, rivers=(1, 2)):
    return [
        (river, file_name, river, time, float(time.hour), START)
        for time in times
        for river in rivers
    ]


@pytest.mark.parametrize(
    ("second_file", "reason"),
    [
        (make_routed_rows("f10", hours(START + DAY, 20)), "unfinished_day"),
        (
            make_routed_rows("f10", hours(START + DAY, 24), rivers=(1, 3)),
            "unknown_rivers",
        ),
        (make_routed_rows("f10", hours(START + DAY, 24), rivers=[1]), "absent_rivers"),
        (make_routed_rows("f10", hours(START + DAY, 24))[1:], "absent_rows"),
        (
            [
                *make_routed_rows("f10", hours(START + DAY, 24))[1:],
                (1, "f10", 1, START + DAY, None, START),
            ],
            "missing_values",
        ),
    ],
)
def test_appends_files_preceding_invalid_routed_file(
    spark, table, work, tmp_path, second_file, reason
):
    existing_tables = {
        "hourly_discharge": [(1, HIGH_WATER, 1.0), (2, HIGH_WATER, NAN)],
        "daily_discharge": [(2, START, None)],
    }
    inputs = InputTables(spark, archives.write(existing_tables, tmp_path))
    routed_df = table(
        "staged_discharge", make_routed_rows("f9", hours(START, 24)) * 2 + second_file
    )

    appended_df = append.append_discharge(
        routed_df,
        work.store(HOURLY, inputs),
        work.store(DAILY, inputs),
        HIGH_WATER,
        work,
    )

    first_day_rows = [
        ("hourly", river, time, time.hour)
        for river in (1, 2)
        for time in hours(START, 24)
    ]
    assert_same_rows(appended_df, [*first_day_rows, ("daily", 1, START, 11.5)])
    assert_same_rows(
        report(work, "routed_files_set_aside", "file_name", "reason"), [("f10", reason)]
    )
