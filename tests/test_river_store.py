"""Tests for the by-river store: segment appends, compaction and reconciliation with the published copy."""

import math
import random
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from riverledger.jobs import append
from riverledger.plans import update
from riverledger.sources import ranges, river_store
from riverledger.sources.ranges import RiverRanges
from riverledger.sources.tables import Table
from riverledger.sources.workspace import Workspace
from tests.archives import month_starts

RIVERS = range(12)
OLD = month_starts(2018, 2019)
NEW = month_starts(2020, 2020)
HISTORY = [(river, step, river + step.month / 16) for river in RIVERS for step in OLD]


@pytest.fixture(autouse=True)
def three_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_RIVERS", 4)


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/work")


@pytest.fixture
def extend(table):
    def append_rows(store, rows):
        append.append_river_histories(
            store,
            table("monthly_discharge", rows),
            {step.date() for _, step, _ in rows},
        )

    return append_rows


@pytest.fixture
def store(work, extend):
    extend(work.monthly_by_river(), HISTORY)
    return work.monthly_by_river()


@pytest.mark.parametrize("history", [1, 1000])
def test_compaction_bounds_segment_count_and_write_amplification(history):
    segment_sizes = [history]
    months_rewritten = 0
    num_appends = 1200
    for _ in range(num_appends):
        segment_sizes.append(1)
        if len(segment_sizes) > river_store.MAX_SEGMENTS_PER_RANGE:
            start = river_store.find_compaction_start(segment_sizes)
            segment_sizes[start:] = [sum(segment_sizes[start:])]
            months_rewritten += segment_sizes[-1]
        assert len(segment_sizes) <= river_store.MAX_SEGMENTS_PER_RANGE
    assert months_rewritten < num_appends * math.log2(num_appends)


def test_finds_overlapping_river_ranges():
    left = RiverRanges((3, 7, 20))
    right = RiverRanges((7, 10))
    for range_index in range(3):
        expected = {
            left.number(river)
            for river in range(-5, 30)
            if right.number(river) == range_index
        }
        assert left.overlapping(right, [range_index]) == expected
