"""Tests for successive weekly runs on one workspace: published output, inventory and cleanup."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riverledger.jobs import clearing
from riverledger.plans import update, upkeep
from riverledger.sources import folders, inventory
from tests.archives import DAY, HOUR, write_outlines, write_thresholds
from tests.comparing import assert_same_rows
from tests.interrupting import SimulatedCrash, files_in, stopping_at
from tests.sites import FLOWS, START, make_runoff_rows, make_clean_archive


def verdicts(cleanup_df):
    return {(row.kind, row.item_name): row.verdict for row in cleanup_df.collect()}


def test_workspace_is_cleaned_up_only_after_publishing(site, monkeypatch):
    site.land(
        **make_clean_archive()
        | {"runoff_grid": make_runoff_rows(0, 2) + make_runoff_rows(5, 1)}
    )
    consumed_items = [
        ("runoff", "era5_0.nc"),
        *(("routed", f"{vpu}/era5_0.nc") for vpu in FLOWS),
    ]
    consumed_items += [("state", f"{vpu}/202003302300") for vpu in FLOWS]
    final_states = [("state", f"{vpu}/202004012300") for vpu in FLOWS]
    with stopping_at(update.WeeklyRun, "_publish_stores"), pytest.raises(
        SimulatedCrash
    ):
        site.run()
    assert verdicts(clearing.clean_up_workspace(site.archive)) == dict.fromkeys(
        consumed_items + final_states, "kept"
    )
    site.run()
    workspace = site.archive.work
    all_files = files_in(site.data.parent)
    persistent_dirs = [
        site.data,
        workspace.stores.path,
        workspace.monthly_by_river().table.path,
        site.archive.public.root,
    ]
    files_before = list(map(files_in, persistent_dirs))
    expected = dict.fromkeys(consumed_items, "removed") | dict.fromkeys(
        final_states, "kept"
    )

    assert verdicts(site.run(upkeep.list_used_up_data)) == expected
    # Simulate a later application that did not create any of these files.
    with monkeypatch.context() as patch:
        patch.setattr(folders, "_own", set())
        assert verdicts(
            site.run(update.clear_used_up_data)
        ) == expected | dict.fromkeys(consumed_items, "expired")
    expired_paths = [row.path for row in site.findings("expired_paths").collect()]
    assert {
        entry for entry in all_files if "expired_paths" not in entry[0].parts
    } <= files_in(site.data.parent)
    assert any("/notes/weekly_run/" in path for path in expired_paths) and any(
        "/ledgers/" in path for path in expired_paths
    )

    with stopping_at(folders, "remove", after=True), pytest.raises(SimulatedCrash):
        site.run(update.clear_used_up_data)
    assert verdicts(site.run(update.clear_used_up_data)).items() < expected.items()

    assert verdicts(site.run(update.clear_used_up_data)) == dict.fromkeys(
        final_states, "kept"
    )
    assert (
        not any(Path(path).exists() for path in expired_paths)
        and list(map(files_in, persistent_dirs)) == files_before
    )
    assert list(workspace.note("refused_runoff").read()) == ["era5_5.nc"]
    site.land(runoff_grid=make_runoff_rows(0, 2) + make_runoff_rows(2, 1))
    site.run()
    flow_counts_df = (
        site.archive["hourly_discharge"].groupBy("river_id", F.round("q", 6)).count()
    )
    assert_same_rows(flow_counts_df, [(river, q, 5 * 24) for river, q in FLOWS.items()])


def test_snapshot_ahead_of_high_water_mark_stays_invalidated(site):
    snapshots = [
        (1, "local", "202003302300", 0, 1.0),
        (1, "local", "202004012300", 0, 2.0),
    ]
    site.land(channel_states=snapshots)
    site.archive.dismiss_snapshots(START - HOUR)
    site.archive.dismiss_snapshots(START + 2 * DAY - HOUR)
    assert_same_rows(site.archive["channel_states"], snapshots[:1])
    site.land(channel_states=snapshots[1:])
    assert_same_rows(site.archive["channel_states"], snapshots[1:])
