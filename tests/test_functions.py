from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverledger.functions import grading, names, quantiles, times
from riverledger.operators import status
from tests.comparing import assert_same_rows


def column(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_natural_sort_order(table):
    expected = [
        "",
        *f"2 10 Q Q0 Q01 Q1 Q1a Q2.nc Q10.nc Q{10**30 - 1} Q{10**30} Q.nc q1 é".split(),
    ]
    unsorted_df = table(
        "name string", [(name,) for name in sorted(expected, reverse=True)]
    )
    assert (
        column(unsorted_df.orderBy(names.natural_sort_key("name")), "name") == expected
    )


def test_converts_between_runoff_and_discharge_file_names(table):
    files_df = table("name string", [("era5_era5_1.nc",), ("Q_Q_1.nc",), ("q_1.nc",)])
    assert column(files_df, names.to_discharge_file_name("name")) == [
        "Q_era5_1.nc",
        "Q_Q_1.nc",
        "q_1.nc",
    ]
    assert column(files_df, names.to_runoff_file_name("name")) == [
        None,
        "era5_Q_1.nc",
        None,
    ]


def test_parses_only_valid_time_tokens(table):
    # The second timestamp does not exist in the session time zone (DST gap).
    valid = {
        "202401312300": datetime(2024, 1, 31, 23),
        "202003080230": datetime(2020, 3, 8, 2, 30),
    }
    out_of_range = ["202302290000", "202401312400", "202401312360"]
    invalid = [
        *out_of_range,
        "20240131230",
        "202401312300\n",
        " 02401312300",
        "٢٠٢٤٠١٣١٢٣٠٠",
        "",
    ]
    tokens_df = table("token string", [(token,) for token in [*valid, *invalid]])
    assert column(tokens_df, times.parse_time_token("token")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert column(tokens_df, times.to_time_token(times.parse_time_token("token")))[
        :2
    ] == list(valid)


@pytest.mark.parametrize("percent", [0, 10, 25, 50, 90, 100])
def test_quantile_interpolation_matches_numpy(table, percent):
    samples = [
        sorted(np.random.default_rng(size).normal(size=size).tolist())
        for size in range(1, 40)
    ]
    samples_df = table("sample array<double>", [(sample,) for sample in [*samples, []]])
    expected = [pytest.approx(np.percentile(sample, percent)) for sample in samples]
    assert column(samples_df, quantiles.interpolate_quantile("sample", percent)) == [
        *expected,
        None,
    ]


def test_classify_flow_assigns_ties_to_higher_class_and_missing_values_to_driest(table):
    flows_df = table(
        "q double",
        [(9.0,), (10.0,), (20.0,), (30.0,), (40.0,), (None,), (float("nan"),)],
    )
    threshold_cols = {
        name: F.lit(10.0 * n) for n, name in enumerate(grading.THRESHOLD_PERCENTILES, 1)
    }
    assert column(flows_df.withColumns(threshold_cols), grading.status_class()) == [
        1,
        2,
        3,
        4,
        5,
        1,
        1,
    ]


def test_threshold_repair(table):
    # With 21 values, the four percentiles fall exactly on the 3rd, 6th, 16th and 19th.
    flows_by_basin = {
        1: [0.0] * 21,
        2: [1.0] * 3 + [1.0005] * 3 + [2.0] * 10 + [3.0] * 5,
        3: [1e17] * 21,
    }
    rows = [
        (basin, datetime(1990 + n, 1, 1).date(), q)
        for basin, flows in flows_by_basin.items()
        for n, q in enumerate(flows)
    ]
    thresholds_df = status.thresholds(
        table("basin_id bigint, month_start date, q double", rows)
    )
    assert_same_rows(
        thresholds_df,
        [
            (1, 1, 0, 0.001, 0.002, 0.003, 21),
            (2, 1, 1, 1.0005, 2, 3, 21),
            (3, 1, *[1e17] * 4, 21),
        ],
    )
    assert column(status.find_non_increasing_thresholds(thresholds_df), "basin_id") == [
        3
    ]
