"""Inflow, flow statistics and fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riverledger.archive import Archive
from riverledger.operators import (
    basins,
    flow_statistics,
    inflow,
    models,
    network,
    runoff,
    series,
    staged,
)
from riverledger.sources.inputs import InputTables

# Train/forecast split: models are trained on earlier months and predict from this month onward.
FIRST_FORECAST = date(2015, 1, 1)


def catchment_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each river's hourly inflow in m3/s from runoff depth times catchment area, summed over its cells.

    Overlapping files are deduplicated by keeping the greatest file name. `skipped_weights` counts the weight
    rows with no depth or area in that hour.
    """
    inputs = InputTables(spark, data_dir)
    return inflow.compute_hourly_inflow(
        runoff.build_deduplicated_strips(inputs["runoff_grid"]), inputs["grid_weights"]
    )


def basin_daily_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's daily runoff volume and mean depth over its rivers' catchments, before routing."""
    inputs = InputTables(spark, data_dir)
    cell_strips = runoff.build_deduplicated_strips(inputs["runoff_grid"])
    return inflow.compute_basin_runoff(
        cell_strips,
        inputs["grid_weights"],
        basins.count_listings(inputs["basin_rivers"]),
    )


def staged_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means per routed file and river, with counts of the hours that have a row and a value."""
    strips = staged.file_strips(InputTables(spark, data_dir)["staged_discharge"])
    return series.compute_daily_means(strips, ["file_name", "river_id"])


def largest_flood_peaks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    per_region: int = 10,
) -> DataFrame:
    """Return each region's top flood peaks in the staged discharge, ranked by ratio to the river's baseline mean.

    Overlapping files are deduplicated by keeping the smallest file name. Only rivers with a positive mean are ranked.
    """
    archive = Archive(spark, data_dir, work_dir)
    strips = staged.effective_strips(archive["staged_discharge"])
    return flow_statistics.find_top_flood_peaks(
        strips, archive["monthly_discharge"], per_region
    )


def monthly_flow_anomalies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Express each monthly flow as a percentage of normal and as a z-score for its calendar month.

    Normal is the river's mean over 1990 through 2019. The z-score is null if the baseline has zero variance.
    """
    return flow_statistics.compute_anomalies(
        Archive(spark, data_dir, work_dir)["monthly_discharge"]
    )


def annual_flow_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the volume, mean flow weighted by month length, and peak month per river and year.

    Only months with a value are included; `month_count` is the number of such months.
    """
    return flow_statistics.compute_annual_summary(
        Archive(spark, data_dir, work_dir)["monthly_discharge"]
    )


def outlet_monthly_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the monthly flow and volume through each region's outlets.

    `silent_outlets` counts the outlets with no value that month, whose flow is missing from the total.
    """
    archive = Archive(spark, data_dir, work_dir)
    return flow_statistics.compute_outlet_volumes(
        archive["monthly_discharge"], network.find_outlets(archive["river_network"])
    )


def flow_duration_curves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each river's daily flow at exceedance probabilities of 5, 10, 25, 50, 75, 90 and 95 percent."""
    return flow_statistics.compute_duration_curves(
        Archive(spark, data_dir, work_dir)["daily_discharge"]
    )


def seven_day_low_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the minimum seven-day rolling mean flow per river and year.

    A window needs a value on all seven consecutive days and is assigned to the year in which it ends.
    """
    return flow_statistics.compute_low_flows(
        Archive(spark, data_dir, work_dir)["daily_discharge"]
    )


def fit_flow_trends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Test each river's annual mean flow for a trend using Sen's slope and the Mann-Kendall statistic.

    Only years with all twelve months are used, and a river needs at least ten such years.
    """
    return flow_statistics.compute_trends(
        Archive(spark, data_dir, work_dir)["monthly_discharge"]
    )


def fit_return_levels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each river's monthly flow for return periods of 2, 5, 10, 25, 50 and 100 years.

    A Gumbel distribution is fitted to the annual maxima of years with all twelve months. A river needs at
    least ten such years.
    """
    return flow_statistics.compute_return_levels(
        Archive(spark, data_dir, work_dir)["monthly_discharge"]
    )


def forecast_monthly_flow(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_forecast: date = FIRST_FORECAST,
) -> DataFrame:
    """Forecast each river's monthly flow from the previous month, alongside the seasonal normal and actual flow.

    The model is trained on the months before `first_forecast`. Negative flows are excluded.
    """
    return models.forecast_flows(
        Archive(spark, data_dir, work_dir)["monthly_discharge"], first_forecast
    )


def dry_month_outlook(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_forecast: date = FIRST_FORECAST,
) -> DataFrame:
    """Forecast the probability that a basin's next month is in its driest quartile, alongside the actual outcome.

    The model is trained on the months before `first_forecast`.
    """
    archive = Archive(spark, data_dir, work_dir)
    return models.forecast_dry_probability(
        basins.compute_monthly_flows(
            archive["monthly_discharge"], archive["basin_rivers"]
        ),
        first_forecast,
    )


def cluster_flow_regimes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster rivers into five flow regimes by their seasonal profile.

    The features are each calendar month's share of the baseline flow, so clusters are independent of river size.
    """
    return models.cluster_seasonal_profiles(
        Archive(spark, data_dir, work_dir)["monthly_discharge"]
    )
