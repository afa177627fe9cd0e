"""Test ingestion of externally supplied runoff, snapshot, threshold and outline files. All data is synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverledger.archive import Archive
from riverledger.jobs import map_archive, products
from riverledger.plans import update, upkeep
from riverledger.sources import state_files
from riverledger.sources.workspace import Workspace
from tests import archives
from tests.archives import (
    DAY,
    HOUR,
    NAN,
    box_ring,
    hours,
    write_runoff_files,
    polygon_wkb,
)
from tests.comparing import assert_same_rows
from tests.interrupting import SimulatedCrash, files_in, make_unreadable, stopping_at

START = datetime(2024, 1, 30)
NAD83 = {"type": "GeographicCRS", "id": {"authority": "EPSG", "code": 4269}}
MERCATOR = {
    "type": "ProjectedCRS",
    "base_crs": NAD83,
    "id": {"authority": "EPSG", "code": 3857},
}


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/work")


def test_stored_file_is_not_reread_until_modified(spark, work, tmp_path):
    def day_rows(file_name, day_offset, depth=0.5):
        return [
            (1, time, 0.0, 0.0, depth, file_name)
            for time in hours(START + day_offset * DAY, 24)
        ]

    def ingest(stored_days):
        tables = {"hourly_discharge": [(1, START + stored_days * DAY - HOUR, 1.0)]}
        admitted_df = update.ingest_runoff(
            spark, archives.write(tables, tmp_path / "data"), work.root
        )
        skip_reasons = (
            work.findings("runoff_files_set_aside")
            .select("file_name", "reason")
            .collect()
        )
        return {row.file_name for row in admitted_df.collect()}, dict(skip_reasons)

    landing_dir = tmp_path / "landing"
    first_file = "a 1+é/[x].nc"
    work.attach(
        runoff_dir=write_runoff_files(
            day_rows(first_file, 0)
            + day_rows("b", 1)[:5]
            + day_rows("c", 1, NAN)
            + day_rows("d", 2),
            landing_dir,
        )
    )
    rejected = {"b": "no_whole_day", "c": "missing_values", "d": "follows_refused_file"}
    assert ingest(0) == ({first_file}, rejected)
    for path in sorted(landing_dir.iterdir())[:2]:
        make_unreadable(path)

    assert ingest(2) == (
        set(),
        rejected | {first_file: "already_stored", "c": "overlaps_earlier_hours"},
    )
    write_runoff_files(
        day_rows("b", 2) + day_rows("c", 3) + day_rows("d", 4), landing_dir
    )
    assert ingest(2) == ({"b", "c", "d"}, {first_file: "already_stored"})


def write_snapshot(path, values, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"Q": pa.array(values, pa.float32())}), path, **options)


def test_snapshot_rows_align_with_rivers_across_input_splits(
    spark, work, tmp_path, request
):
    rng = random.Random(1)
    states_dir = tmp_path / "states"
    # The ordinals have gaps and ties, and span several buckets.
    network = [
        (river, 7, rng.randrange(-9000, 90_000), None, 1.0, 0.1)
        for river in range(30_000)
    ]
    sorted_rivers = [
        river for river, *_ in sorted(network, key=lambda row: (row[2], row[0]))
    ]
    write_snapshot(
        states_dir / "vpu=7/state_202401292300.parquet",
        sorted_rivers,
        row_group_size=1000,
    )
    tables = {"river_network": network, "hourly_discharge": [(1, START - HOUR, 1.0)]}
    data_dir = archives.write(tables, tmp_path / "data")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    assert (
        state_files.read_values(spark, str(states_dir))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )

    imported_df = upkeep.import_snapshots(spark, data_dir, str(states_dir), work.root)

    assert_same_rows(
        imported_df.select("row_position", "river_id", "q"),
        [(n, r, r) for n, r in enumerate(sorted_rivers)],
    )
    inits_df = update.export_forecast_inits(spark, data_dir, work.root)
    assert_same_rows(
        inits_df.select("river_id", "qout"), [(river, river) for river in sorted_rivers]
    )


def test_invalid_snapshots_are_rejected_without_overwriting_existing_state(
    spark, work, tmp_path
):
    files = {
        "vpu=1/s_ok": [-1, NAN],
        "vpu=1/s_long": [1, 2, None],
        "vpu=1/s_empty": [],
        "vpu=2/s_a": [1],
        "s_b": [1],
    }
    files |= {"vpu=1/s_twice": [1, 2], "vpu=1/t_twice": [3, 4]}
    for name, values in files.items():
        write_snapshot(tmp_path / "states" / name, values)
    tables = {
        "river_network": [(10, 1, 5, None, 1.0, 0.1), (20, 1, 3, None, 1.0, 0.1)],
        "channel_states": [(1, "local", token, 3, 9.0) for token in ("ok", "long")],
    }
    data_dir = archives.write(tables, tmp_path / "data")

    upkeep.import_snapshots(spark, data_dir, f"{tmp_path}/states", work.root)

    assert_same_rows(
        work.findings("state_files_refused").select(
            "state_token", "row_count", "river_count", "verdict"
        ),
        [
            ("long", 3, 2, "wrong_length"),
            ("empty", 0, 2, "wrong_length"),
            *[("twice", 2, 2, "ambiguous")] * 2,
        ]
        + [(token, 1, 0, "unknown_region") for token in "ab"],
    )
    snapshots_df = Archive(spark, data_dir, work.root)["channel_states"].select(
        "state_token", "ordinal", "q"
    )
    assert_same_rows(snapshots_df, [("ok", 3, -1.0), ("ok", 5, None), ("long", 3, 9.0)])


def test_map_backfill_resumes_without_rewriting_and_rejects_projected_crs(
    spark, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(map_archive, "MAPS_PER_PASS", 2)
    flows = [
        (river, datetime(2023, month, 1), 2.0 * month)
        for river in (1, 2)
        for month in (1, 2, 3)
    ]
    data_dir = archives.write(
        {"monthly_discharge": flows, "basin_rivers": [(1, 1), (2, 2)]},
        tmp_path / "data",
    )
    threshold_rows = [(month, 1, 1.0, 2.0, 3.0, 6.0) for month in (1, 2, 3)] + [
        (1, 2, 7.0, 8.0, 9.0, 10.0)
    ]
    thresholds_path = archives.write_thresholds(
        threshold_rows, tmp_path / "thresholds.parquet"
    )
    shapes = [
        (2, polygon_wkb(box_ring(0, 0, 0.15, 0.05))),
        (1, polygon_wkb(box_ring(0.1, 0, 0.3, 0.05))),
        (3, b"cut"),
    ]

    def backfill(crs):
        outlines_path = archives.write_outlines(
            shapes, tmp_path / "outlines.parquet", crs=crs
        )
        return upkeep.backfill_maps(
            spark, data_dir, thresholds_path, outlines_path, work.root
        )

    assert backfill(MERCATOR).isEmpty()
    assert_same_rows(
        work.findings("outlines_refused").drop("path"), [("EPSG:3857", "projected")]
    )
    with stopping_at(products, "write_maps", after=True), pytest.raises(SimulatedCrash):
        backfill(NAD83)
    completed_files = files_in(work.map_tiles.path)

    expected_counts = [
        ("2023-01", 3, 4),
        ("2023-01", 1, 2),
        ("2023-02", 4, 4),
        ("2023-03", 5, 4),
    ]
    assert_same_rows(backfill(NAD83), [(*row, "EPSG:4269") for row in expected_counts])

    assert len(completed_files) == 2 and completed_files < files_in(work.map_tiles.path)
    assert_same_rows(work.findings("basins_without_thresholds"), [(2, 3)])
    assert_same_rows(work.findings("unreadable_shapes").select("basin_id"), [(3,)])
