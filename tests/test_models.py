"""Evaluate the trained models on held-out years and compare the sketches with exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverledger.functions.times import DAILY, HOURLY
from riverledger.operators import basins, models, sketches, strips
from riverledger.plans import checks, flows
from riverledger.plans.catalog import read_reference_sql
from riverledger.sources.inputs import InputTables
from tests import archives
from tests.comparing import assert_same_rows, run_sql

FORECAST_ROWS_SQL = f"""
    WITH usable AS (SELECT *, month(month_start) AS season FROM ({read_reference_sql("monthly_values")}) WHERE q >= 0)
    SELECT river_id, month_start, q, normal_q
    FROM usable
    JOIN (SELECT river_id, season, avg(q) AS normal_q FROM usable WHERE year(month_start) < 2015 GROUP BY ALL)
        USING (river_id, season)
    SEMI JOIN (SELECT river_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM usable)
        USING (river_id, month_start)
    WHERE year(month_start) >= 2015"""

OUTLOOK_ROWS_SQL = f"""
    WITH flows AS (SELECT *, month(month_start) AS season FROM ({read_reference_sql("basin_monthly_flow")}))
    SELECT basin_id, month_start, q < dry_limit AS is_dry
    FROM flows
    JOIN (
        SELECT basin_id, season, quantile_cont(q, 0.25) AS dry_limit
        FROM flows WHERE year(month_start) BETWEEN 1990 AND 2014 GROUP BY ALL
    ) USING (basin_id, season)
    SEMI JOIN (SELECT basin_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM flows)
        USING (basin_id, month_start)
    WHERE year(month_start) >= 2015"""

SEASONAL_MEANS_SQL = f"""
    SELECT river_id, list(q ORDER BY season) AS means
    FROM (
        SELECT river_id, month(month_start) AS season, avg(q) AS q
        FROM ({read_reference_sql("monthly_values")}) WHERE in_baseline AND q >= 0 GROUP BY ALL
    )
    GROUP BY river_id HAVING count(*) = 12 AND sum(q) > 0 ORDER BY river_id"""


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "untidy"])
def archive(request, data_root, untidy_dir):
    """Return an archive directory and whether its flows contain a learnable signal."""
    return (
        (untidy_dir, False)
        if request.param == "untidy"
        else (str(data_root / request.param), True)
    )


def test_forecasts_outperform_seasonal_baseline(spark, archive):
    data_dir, has_signal = archive
    forecasts = flows.forecast_monthly_flow(spark, data_dir).toArrow()
    assert_same_rows(
        forecasts.drop_columns("predicted_q"), run_sql(FORECAST_ROWS_SQL, data_dir)
    )
    actual, baseline, predicted = (
        np.log1p(forecasts[name].to_numpy())
        for name in ("q", "normal_q", "predicted_q")
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    if has_signal:
        assert (
            np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()
        )


def test_dry_month_outlook_outperforms_constant_baseline(spark, archive):
    data_dir, has_signal = archive
    outlook = flows.dry_month_outlook(spark, data_dir).toArrow()
    assert_same_rows(
        outlook.drop_columns("dry_probability"), run_sql(OUTLOOK_ROWS_SQL, data_dir)
    )
    labels = outlook["is_dry"].to_numpy()
    probability = outlook["dry_probability"].to_numpy()
    assert ((0 <= probability) & (probability <= 1)).all()
    if has_signal:
        assert np.mean((probability - labels) ** 2) <= 0.95 * np.mean(
            (0.25 - labels) ** 2
        )


def test_predictions_have_no_leakage_from_target_or_future_months(spark, untidy_dir):
    inputs = InputTables(spark, untidy_dir)
    split_date = date(2015, 1, 1)
    original_df = inputs["monthly_discharge"]
    perturbed_df = original_df.withColumn(
        "q", F.expr("if(year(step_time) >= 2017, q * 7, q)")
    )
    cutoff_filter = "month_start <= '2017-01-01'"

    assert_same_rows(
        *(
            models.forecast_flows(df, split_date).filter(cutoff_filter).drop("q")
            for df in (original_df, perturbed_df)
        )
    )
    basin_flow_dfs = [
        basins.compute_monthly_flows(df, inputs["basin_rivers"])
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(
        *(
            models.forecast_dry_probability(df, split_date)
            .filter(cutoff_filter)
            .drop("is_dry")
            for df in basin_flow_dfs
        )
    )


def test_flow_regime_clusters_are_compact(spark, archive):
    data_dir, has_signal = archive
    rivers = flows.cluster_flow_regimes(spark, data_dir).toArrow().sort_by("river_id")
    expected = run_sql(SEASONAL_MEANS_SQL, data_dir)
    means = np.array(expected["means"].to_pylist())
    profiles = np.array(rivers["monthly_shares"].to_pylist())
    assert rivers["river_id"].equals(expected["river_id"])
    np.testing.assert_allclose(profiles, means / means.sum(axis=1, keepdims=True))

    regimes, labels = np.unique(rivers["regime_id"].to_numpy(), return_inverse=True)
    centroids = np.array(
        [profiles[labels == n].mean(axis=0) for n in range(len(regimes))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(regimes) <= set(range(5))
    np.testing.assert_allclose(
        rivers["centre_distance"].to_numpy(), assigned_distances, atol=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    if has_signal:
        assert np.sum(assigned_distances**2) <= 0.4 * np.sum(
            (profiles - profiles.mean(axis=0)) ** 2
        )


@pytest.mark.parametrize("rivers", [0, 1, 3])
def test_clustering_handles_fewer_rivers_than_clusters(table, rivers):
    monthly_df = table(
        "monthly_discharge",
        [
            (river, time, 1.0)
            for river in range(rivers)
            for time in archives.month_starts(2000, 2000)
        ],
    )
    assert_same_rows(
        models.cluster_seasonal_profiles(monthly_df).select("centre_distance"),
        [(0.0,)] * rivers,
    )


def assert_rank_error_within(estimates, values, percents, max_error):
    assert estimates["value_count"] == len(values)
    quantiles = [estimates[f"p{percent}"] for percent in percents]
    assert [values.min(), *quantiles, values.max()] == sorted(
        [values.min(), *quantiles, values.max()]
    )
    for percent, quantile in zip(percents, quantiles):
        assert (
            np.sum(values <= quantile) >= (percent / 100 - max_error) * len(values) - 1
        )
        assert (
            np.sum(values < quantile) <= (percent / 100 + max_error) * len(values) + 1
        )


@pytest.mark.parametrize("folder", ["sample_dir", "untidy_dir"])
@pytest.mark.parametrize(
    ("query", "source", "key", "time", "value", "percents", "error"),
    [
        (
            checks.approx_region_flow_quantiles,
            "effective_staged",
            "vpu",
            "step_time",
            "q",
            (10, 25, 75, 90),
            0.01,
        ),
        (
            checks.approx_runoff_quantiles,
            "runoff_values",
            "file_name",
            "valid_time",
            "ro",
            (50, 90, 99),
            0.002,
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    spark, request, folder, query, source, key, time, value, percents, error
):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT {key}, {time}::DATE, list({value})
        FROM ({read_reference_sql(source)}) WHERE {value} IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        (name, day): np.array(values)
        for name, day, values in map(
            dict.values, run_sql(exact_sql, data_dir).to_pylist()
        )
    }
    estimates = {
        (row[key], row["flow_date"]): row
        for row in query(spark, data_dir).toArrow().to_pylist()
    }
    assert estimates.keys() == values_by_group.keys()
    for group, values in values_by_group.items():
        assert_rank_error_within(estimates[group], values, percents, error)
        assert estimates[group].get("max_ro", values.max()) == values.max()


def test_quantile_sketches_merge_across_partitions(spark):
    hourly_df = spark.range(0, 480_000, numPartitions=16).selectExpr(
        "1 AS vpu",
        "id div 24 AS river_id",
        "make_timestamp_ntz(2020, 1, 1, id % 24, 0, 0) AS step_time",
        "double(hash(id)) AS q",
    )
    packed_df = strips.pack(hourly_df, ["vpu", "river_id"], HOURLY).repartition(16)
    (estimates,) = sketches.approx_daily_quantiles(
        packed_df, "vpu", (50, 90, 99), 0.0005
    ).collect()
    assert_rank_error_within(
        estimates, hourly_df.toArrow()["q"].to_numpy(), (50, 90, 99), 0.0005
    )


@pytest.mark.parametrize("folder", ["sample_dir", "untidy_dir"])
def test_approx_river_counts_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = f"""
        SELECT store_name, year(step_time)::INT AS flow_year, count(*) AS row_count,
            count(DISTINCT river_id) AS river_count,
            count(DISTINCT river_id) FILTER (q IS NULL) AS missing_rivers,
            count(DISTINCT river_id) FILTER (q <= 0) AS dry_rivers
        FROM ({read_reference_sql("store_rows")}) GROUP BY ALL"""
    assert_same_rows(
        checks.approx_store_river_counts(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_high_cardinality_river_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    unique_df = spark.range(600_000).selectExpr(
        "id AS river_id",
        "TIMESTAMP_NTZ '2020-01-01' AS step_time",
        "if(id % 3 = 0, null, 1D) AS q",
    )
    duplicated_df = unique_df.union(unique_df.filter("river_id % 5 = 0")).repartition(7)
    counts, counts_with_duplicates = (
        sketches.approx_yearly_river_counts({DAILY: df}).drop("row_count").first()
        for df in (unique_df, duplicated_df)
    )
    assert counts == counts_with_duplicates
    assert (
        counts.river_count,
        counts.missing_rivers,
        counts.dry_rivers,
    ) == pytest.approx((600_000, 200_000, 0), rel=0.05)


def test_forecasts_span_year_boundaries_skip_gaps_and_sort_once(table, capsys):
    steps = [
        step
        for step in archives.month_starts(2008, 2018)
        if step.year not in (2011, 2017) and step.month != 3
    ]
    flow_by_step = dict(
        zip(
            steps,
            np.random.default_rng(1).integers(0, 800, len(steps)) / 8,
            strict=True,
        )
    )
    split_date = date(2015, 7, 1)
    train_by_month = {
        month: np.log1p(
            [
                q
                for step, q in flow_by_step.items()
                if step.month == month and step.date() < split_date
            ]
        )
        for month in {step.month for step in steps}
    }
    anomalies = {
        step: np.clip(
            (np.log1p(q) - train_by_month[step.month].mean())
            / train_by_month[step.month].std(),
            -3,
            3,
        )
        for step, q in flow_by_step.items()
    }
    lagged_anomalies = {
        step: anomalies[prev_step]
        for prev_step, step in zip(steps, steps[1:])
        if (step - prev_step).days <= 31
    }
    x_train, y_train = np.transpose(
        [
            (lagged_anomalies[step], anomalies[step])
            for step in lagged_anomalies
            if step.date() < split_date
        ]
    )
    persistence = (x_train @ y_train + 6) / (x_train @ x_train + 12)
    expected = [
        (
            step.date(),
            max(
                0,
                np.expm1(
                    train_by_month[step.month].mean()
                    + train_by_month[step.month].std() * persistence * anomaly
                ),
            ),
        )
        for step, anomaly in lagged_anomalies.items()
        if step.date() >= split_date
    ]

    forecasts_df = models.forecast_flows(
        table("monthly_discharge", [(1, *item) for item in flow_by_step.items()]),
        split_date,
    )

    forecasts_df.explain()
    assert capsys.readouterr().out.count("- Sort ") == 1
    assert_same_rows(forecasts_df.select("month_start", "predicted_q"), expected)
