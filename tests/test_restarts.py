"""Idempotency tests: rerunning or restarting a job produces the same tables as a single clean run."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from riverledger.functions.times import DAILY, HOURLY
from riverledger.operators import series
from riverledger.plans import update
from riverledger.sources.tables import Table
from riverledger.sources.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.interrupting import files_in


@pytest.fixture
def work(spark, tmp_path):
    return Workspace.open(spark, f"{tmp_path}/work")


def make_store_predicate(store_name):
    return lambda store, *_: store.table.path.endswith(f"store_name={store_name}")


def test_backfill_is_idempotent(spark, sample_dir, work):
    backfilled_df = update.backfill_daily_after_stop(spark, sample_dir, work.root)
    assert not backfilled_df.isEmpty()
    assert_same_rows(
        work.store(DAILY).read(), series.means_to_series(backfilled_df, "flow_date")
    )
    files_before = files_in(work.root)
    assert update.backfill_daily_after_stop(spark, sample_dir, work.root).isEmpty()
    assert files_in(work.root) == files_before


def test_forecast_init_files_preserve_column_metadata(spark, untidy_dir, work):
    update.export_forecast_inits(spark, untidy_dir, work.root)
    schema = spark.read.parquet(
        f"{work.forecast_inits.path}/init_label=2020032800/vpu=1"
    ).schema
    assert (
        schema["qout"].metadata.items()
        >= {"units": "m3 s-1", "Conventions": "CF-1.6", "crs": "EPSG:4326"}.items()
    )
    assert schema["time_s"].metadata["units"] == "seconds since 2020-03-28 23:00:00"


def test_only_retained_snapshots_are_written(spark, untidy_dir, work):
    files_before = files_in(Path(untidy_dir))
    inventory_df = update.snapshot_retention(spark, untidy_dir, work.root)
    key_cols = ["vpu", "site", "state_token"]
    written_df = (
        work.kept_snapshots.read()
        .groupBy(key_cols)
        .agg(F.count("*").alias("value_count"))
    )
    assert_same_rows(
        written_df, inventory_df.filter("kept").select(*key_cols, "value_count")
    )
    assert files_in(untidy_dir) == files_before
