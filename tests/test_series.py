import random
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riverledger import execution
from riverledger.functions.times import CADENCES, HOURLY, MONTHLY
from riverledger.operators import running, series
from riverledger.sources.inputs import InputTables
from tests import archives
from tests.archives import DAY
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("cadence", CADENCES, ids=lambda cadence: cadence.name)
def test_deduplicate_series_removes_only_exact_duplicates(spark, untidy_dir, cadence):
    df = InputTables(spark, untidy_dir).stores()[cadence].repartition(5)
    assert_same_rows(series.deduplicate_series(df, cadence), df.distinct())


@pytest.mark.parametrize(("start", "stop"), [(1, -1), (-2, 9), (-9, 2), (3, 1)])
def test_slice_steps_matches_list_slicing(table, start, stop):
    timestamps = archives.hours(datetime(2020, 1, 1), 10)[::2]
    df = table(
        "hourly_discharge", [(n % 2, time, 1.0) for n, time in enumerate(timestamps)]
    )
    expected = [(n % 2, time, n, 1.0) for n, time in enumerate(timestamps)][start:stop]
    assert_same_rows(series.slice_steps(df, HOURLY, start, stop), expected)


@pytest.mark.parametrize(
    ("last_day", "stored", "due"),
    [(28, [], [1]), (29, [], [1, 2]), (29, [1], [2]), (29, [2], [1]), (29, [1, 2], [])],
)
def test_due_months_requires_last_day_only_for_latest_month(
    table, last_day, stored, due
):
    days = [
        datetime(2024, 1, 15),
        datetime(2024, 2, last_day) - DAY,
        datetime(2024, 2, last_day),
    ]
    daily_df = table("daily_discharge", [(1, day, 1.0) for day in days])
    stored_months_df = table(
        "month_start date", [(date(2024, month, 1),) for month in stored]
    )
    assert series.due_months(daily_df, stored_months_df) == [
        date(2024, month, 1) for month in due
    ]


def test_select_rivers_returns_same_rows_above_broadcast_threshold(
    spark, untidy_dir, monkeypatch
):
    inputs = InputTables(spark, untidy_dir)
    broadcast_df = series.select_rivers(
        inputs["monthly_discharge"], MONTHLY, inputs["basin_rivers"]
    )
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 3)
    assert_same_rows(
        series.select_rivers(
            inputs["monthly_discharge"], MONTHLY, inputs["basin_rivers"]
        ),
        broadcast_df,
    )


def test_running_aggregate_handles_multiple_buckets_and_null_keys(table):
    rng = random.Random(1)
    rows_by_key = {
        key: [
            (key, place, rng.randint(-5, 5))
            for place in sorted(rng.sample(range(200), 60))
        ]
        for key in (1, None)
    }
    df = table(
        "key int, place int, amount int",
        [row for rows in rows_by_key.values() for row in rows],
    )
    totals_df = running.with_running_aggregate(
        df,
        "before",
        F.sum,
        F.col("amount"),
        keys=["key"],
        bucket=F.expr("place div 7"),
        order=["place"],
    )
    expected = [
        (*row, preceding_total)
        for rows in rows_by_key.values()
        for row, preceding_total in zip(
            rows, [None, *accumulate(row[2] for row in rows)]
        )
    ]
    assert_same_rows(totals_df, expected)


def test_rank_distinct_is_consecutive_across_range_partitions(spark, table):
    river_ids = sorted(
        {-(2**63), 2**63 - 1, *random.Random(2).sample(range(10**6), 500)}
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = running.rank_distinct(
            table("river_id bigint", [(river,) for river in river_ids * 2]),
            "river_id",
            "position",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(ranked_df, [(river, n) for n, river in enumerate(river_ids)])
