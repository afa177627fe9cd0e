import random
from datetime import date, datetime

import numpy as np
import pytest
from riverledger.operators import runoff
from riverledger.functions.times import HOURLY
from riverledger.plans import drainage, streams, update
from riverledger.sources.tables import Table
from tests import archives, brute_force
from tests.comparing import assert_same_rows

HIGH_WATER = datetime(2020, 3, 28, 23)


def expected_routing(data_dir):
    return brute_force.ReferenceRouting(
        archives.read(data_dir, *brute_force.ROUTING_TABLES)
    )


@pytest.mark.parametrize("archive", ["sample_dir", "untidy_dir"])
def test_routing_matches_reference_implementation(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    expected = expected_routing(data_dir)
    assert expected.flows
    assert_same_rows(update.route_regions(spark, data_dir), expected.flows, atol=1e-10)


@pytest.mark.parametrize("archive", ["sample_dir", "untidy_dir"])
def test_water_is_conserved(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    balance = drainage.region_water_balance(spark, data_dir).toArrow()
    assert_same_rows(balance, expected_routing(data_dir).balances, atol=1e-6)
    daily_pdf = balance.to_pandas()
    np.testing.assert_allclose(
        daily_pdf.start_storage_m3 + daily_pdf.inflow_m3,
        daily_pdf.end_storage_m3 + daily_pdf.outflow_m3,
    )


def test_runoff_with_leading_gap_is_reported_and_not_routed(spark, tmp_path):
    tables = archives.generate_dirty_archive(seed=1)
    tables["runoff_grid"] = [
        row for row in tables["runoff_grid"] if row[1] != datetime(2020, 3, 29)
    ]
    data_dir = archives.write(tables, tmp_path / "data")

    assert update.route_regions(spark, data_dir, f"{tmp_path}/work").isEmpty()
    assert drainage.region_water_balance(spark, data_dir).isEmpty()
    report_df = spark.read.parquet(f"{tmp_path}/work/reports/runoff_does_not_continue")
    assert_same_rows(report_df, [(HIGH_WATER, datetime(2020, 3, 29, 1), 0, False)])


def test_resumed_routing_matches_uninterrupted_final_state(spark, untidy_dir):
    state = update.resume_routing_after_stop(spark, untidy_dir).toArrow()
    expected = expected_routing(untidy_dir)
    expected_state = [
        (river, vpu, time, q)
        for river, time, vpu, q in expected.flows
        if time == expected.hours[-1]
    ]
    assert_same_rows(state.drop_columns("attempt"), expected_state, atol=1e-10)
    assert set(zip(state["vpu"].to_pylist(), state["attempt"].to_pylist())) == {
        (1, 1),
        (2, 1),
        (10, 2),
    }


def test_micro_batch_routing_matches_single_pass(spark, sample_dir):
    assert_same_rows(
        streams.stream_route_flow(spark, sample_dir),
        expected_routing(sample_dir).daily(),
        atol=1e-10,
    )
