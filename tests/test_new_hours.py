"""Tests that new hourly rows, which make up most of a run's data volume, are shuffled as little as possible."""

import random
import re

import pytest
from riverledger.operators import replica, runoff, staged, strips
from riverledger.plans import update
from tests.archives import HOUR, hours
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interrupting import stopping_at
from tests.sites import FLOWS, START, make_clean_archive

WEEK_HOURS = hours(START, 168)
ROUTED_ROWS = [
    (1, "a", river, hour, river + n / 8, hour)
    for river in FLOWS
    for n, hour in enumerate(WEEK_HOURS)
]


def test_sorted_hours_are_appended_without_packing(site):
    site.land(**make_clean_archive(), staged_discharge=ROUTED_ROWS)
    with stopping_at(strips, "in_shares"):
        appended_df = site.run(update.append_routed_discharge)
    assert_matches_sql(appended_df, "append_routed_discharge", site.data)
    assert site.archive.high_water() == WEEK_HOURS[-1]
    assert site.run(update.append_routed_discharge).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [ROUTED_ROWS + ROUTED_ROWS[:24], ROUTED_ROWS[:1] + ROUTED_ROWS, ROUTED_ROWS[::-1]],
)
def test_duplicate_or_unsorted_hours_require_shuffle(table, rows):
    assert not staged.can_write_without_shuffle(
        staged.compute_file_stats(table("staged_discharge", rows).coalesce(1))
    )


def test_merging_overlapping_chunks_deduplicates_and_sorts_steps(table):
    rows = [row[2:5] for row in ROUTED_ROWS * 2]
    random.Random(1).shuffle(rows)
    partial_chunks_df = replica.build_partial_chunks(
        table("hourly_discharge", rows).repartition(3), strips.HOURLY, START.date(), 4
    )
    expected = [
        (
            "hourly",
            4,
            river,
            WEEK_HOURS,
            [river + n / 8 for n in range(len(WEEK_HOURS))],
        )
        for river in FLOWS
    ]
    assert_same_rows(replica.merge_partial_chunks(partial_chunks_df), expected)


def test_routed_flows_are_written_without_repartitioning(site):
    site.land(**make_clean_archive())
    with stopping_at(strips, "in_shares"):
        flows_df = site.run(update.route_regions)
    assert_same_rows(
        flows_df,
        [
            (river, hour, river, q)
            for river, q in FLOWS.items()
            for hour in WEEK_HOURS[:48]
        ],
    )
