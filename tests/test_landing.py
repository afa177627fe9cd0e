"""Tests for handling corrupt or invalid downloads. All files and corruption are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverledger.kernels import screening
from riverledger.plans import checks, update, upkeep
from tests import archives, sites
from tests.comparing import assert_same_rows


def make_runoff_table(first_day: int = 0, days: int = 1) -> pa.Table:
    return archives.to_arrow_table(
        "runoff_grid", sites.make_runoff_rows(first_day, days)
    ).drop_columns("file_name")


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema(
            {field.name: types.get(field.name, field.type) for field in table.schema}
        )
    )


@pytest.fixture
def land(tmp_path):
    def write_landing_file(name: str, table: pa.Table, **options) -> Path:
        path = tmp_path / "landing" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path, **options)
        return path

    return write_landing_file


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[:-100])


def corrupt_last_depth(path: Path) -> None:
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    depth_chunk = metadata.row_group(metadata.num_row_groups - 1).column(
        metadata.schema.names.index("ro")
    )
    content[depth_chunk.data_page_offset + depth_chunk.total_compressed_size - 1] ^= 1
    path.write_bytes(content)


def test_reports_each_validation_failure_type(spark, land, tmp_path):
    land("sound 100%25", make_runoff_table(days=2), row_group_size=5)
    land("empty", make_runoff_table().slice(0, 0))
    truncate_file(land("cut", make_runoff_table()))
    land("error page", make_runoff_table()).write_text("<html>Try again later</html>")
    land("parts/1", make_runoff_table())
    truncate_file(land("parts/2", make_runoff_table(1)))
    write_options = {
        "use_dictionary": False,
        "compression": None,
        "write_page_checksum": True,
    }
    corrupt_last_depth(
        land("flipped", make_runoff_table(), row_group_size=5, **write_options)
    )
    land("no cells", make_runoff_table().drop_columns("cell_id"))
    land(
        "null cell",
        make_runoff_table()
        .drop_columns("cell_id")
        .append_column("cell_id", [[5] * 23 + [None]]),
    )
    land(
        "nanoseconds", cast_columns(make_runoff_table(), valid_time=pa.timestamp("ns"))
    )

    assert_same_rows(
        upkeep.check_landed_files(spark, f"{tmp_path}/landing").drop("size_bytes"),
        [
            ("sound 100%", 1, 48, None),
            ("empty", 1, 0, None),
            ("cut", 1, None, "unreadable"),
            ("error page", 1, None, "unreadable"),
            ("parts", 2, None, "unreadable"),
            ("flipped", 1, None, "damaged"),
            ("no cells", 1, None, "missing_columns"),
            ("null cell", 1, None, "missing_keys"),
            ("nanoseconds", 1, None, "wrong_types"),
        ],
    )


def test_ingests_files_with_compatible_schemas(site, land, tmp_path):
    narrow_types = {
        "cell_id": pa.int16(),
        "valid_time": pa.timestamp("ms"),
        "latitude": pa.float32(),
    }
    land(
        "a",
        cast_columns(make_runoff_table(0), **narrow_types)
        .rename_columns({"ro": "RO"})
        .append_column("extra", [["x"] * 24]),
    )
    land(
        "b",
        cast_columns(
            make_runoff_table(1),
            cell_id=pa.int32(),
            valid_time=pa.timestamp("us", "UTC"),
        ),
    )
    land("c", make_runoff_table(2), use_deprecated_int96_timestamps=True)
    site.land(**sites.make_clean_archive())
    site.archive.work.attach(runoff_dir=f"{tmp_path}/landing")
    assert_same_rows(
        site.run(update.ingest_runoff).drop("file_name"),
        [row[:-1] for row in sites.make_runoff_rows(0, 3)],
    )


def test_ingestion_stops_at_corrupt_file_and_resumes_after_replacement(
    site, land, tmp_path
):
    land("a", make_runoff_table(0))
    truncate_file(land("b", make_runoff_table(1)))
    land("c", make_runoff_table(2))
    site.land(**sites.make_clean_archive())
    site.archive.work.attach(runoff_dir=f"{tmp_path}/landing")
    rejected = [("b", "refused", "unreadable"), ("c", "refused", "starts_late")]
    columns = ["file_name", "verdict", "reason"]

    assert_same_rows(
        site.run(checks.runoff_admission_report).select(columns),
        [("a", "admitted", None), *rejected],
    )
    site.run()

    assert site.archive.high_water() == sites.START + 23 * archives.HOUR
    assert_same_rows(site.findings("runoff_files_set_aside").select(columns), rejected)
    assert site.run(update.ingest_runoff).isEmpty()
    assert_same_rows(
        site.findings("runoff_files_set_aside")
        .select(columns)
        .filter("file_name != 'a'"),
        rejected,
    )
    land("b", make_runoff_table(1))
    assert_same_rows(
        site.run(update.ingest_runoff).select("file_name").distinct(), [("b",), ("c",)]
    )


def test_skips_validation_on_spark_only_file_systems():
    batch = pa.record_batch(
        {"file_name": ["a"], "location": ["elsewhere://host/a.parquet"]}
    )
    assert sum(map(len, screening.row_groups([batch], {}))) == 0
