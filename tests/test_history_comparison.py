"""Tests for by-river store comparison, which checks individual months only for rivers whose arrays differ."""

from datetime import date

import pytest
from riverledger.sources.river_store import RiverStore

SCHEMA = "river_id bigint, month_starts array<date>, q_values array<double>, archived array<boolean>"
MONTHS = JANUARY, FEBRUARY, MARCH = [date(2020, month, 1) for month in (1, 2, 3)]


@pytest.mark.parametrize("wanted", [[], [FEBRUARY], [JANUARY, MARCH], MONTHS])
def test_read_returns_only_requested_months(spark, tmp_path, wanted):
    months_by_river = {1: MONTHS, 2: [JANUARY, MARCH]}
    store = RiverStore(spark, f"{tmp_path}/store")
    rows = [
        (river, months, [float(month.month) for month in months], [False] * len(months))
        for river, months in months_by_river.items()
    ]
    store.overwrite(spark.createDataFrame(rows, SCHEMA))

    filtered = {
        river: [month for month in months if month in wanted]
        for river, months in months_by_river.items()
    }
    expected = [
        (river, months, [float(month.month) for month in months])
        for river, months in filtered.items()
        if months
    ]
    assert sorted(map(tuple, store.read(wanted).drop("archived").collect())) == expected
