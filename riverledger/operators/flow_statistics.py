"""Standard hydrological statistics for individual rivers and regions.

Arrays and window partitions here hold a single river's values, at most one per day or month.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.functions.quantiles import interpolate_quantile, collect_sorted_values
from riverledger.functions.times import (
    BASELINE_END,
    BASELINE_START,
    DAILY,
    SECONDS_PER_DAY,
    HOURLY,
    MONTHLY,
    days_in_month,
)
from riverledger.operators import series, strips

EXCEEDANCE_PERCENTS = (5, 10, 25, 50, 75, 90, 95)
LOW_FLOW_DAYS = 7
LOSS_TOLERANCE = 0.05
RETURN_YEARS = (2, 5, 10, 25, 50, 100)
MIN_FULL_YEARS = 10
EULER_GAMMA = 0.5772156649


def _peak_slot() -> Column:
    """Return the zero-based index of the first slot holding a strip's maximum value."""
    return F.expr("int(array_position(slots, array_max(slots))) - 1")


def compute_anomalies(monthly: DataFrame) -> DataFrame:
    """Compare each monthly flow with the river's calendar-month baseline, as a percentage and a z-score."""
    with_baseline = series.with_seasonal_aggregates(
        monthly,
        BASELINE_START,
        BASELINE_END,
        normal_q="avg({q})",
        spread="stddev_samp({q})",
    )
    return with_baseline.selectExpr(
        "river_id",
        "month_start",
        "q",
        "normal_q",
        "try_divide(100 * q, normal_q) AS percent_of_normal",
        "try_divide(q - normal_q, spread) AS z_score",
    )


def compute_annual_summary(monthly: DataFrame) -> DataFrame:
    """Compute the volume, time-weighted mean flow and peak month per river and year, ignoring null months."""
    yearly_strips = series.pack_river_strips(
        monthly.filter("q IS NOT NULL"), MONTHLY
    ).withColumn("peak_month", F.add_months("period", _peak_slot()))
    return (
        strips.unpack(yearly_strips, MONTHLY)
        .withColumn(
            "seconds",
            days_in_month(F.add_months("period", F.col("slot"))) * SECONDS_PER_DAY,
        )
        .groupBy("river_id", "period", "peak_month")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.expr("sum(q * seconds) AS volume_m3"),
            F.expr("sum(q * seconds) / sum(seconds) AS mean_q"),
            F.max("q").alias("peak_q"),
        )
        .selectExpr(
            "river_id",
            "year(period) AS flow_year",
            "month_count",
            "volume_m3",
            "mean_q",
            "peak_q",
            "peak_month",
        )
    )


def compute_duration_curves(daily: DataFrame) -> DataFrame:
    """Compute each river's flow duration curve: the daily flow exceeded on each of `EXCEEDANCE_PERCENTS` of days."""
    return (
        series.partition_strips_by_river(daily, DAILY)
        .groupBy("river_id")
        .agg(F.expr("sort_array(flatten(collect_list(array_compact(slots)))) AS flows"))
        .withColumn("exceedance_pct", F.explode(F.lit(list(EXCEEDANCE_PERCENTS))))
        .select(
            "river_id",
            "exceedance_pct",
            interpolate_quantile("flows", "100 - exceedance_pct").alias("q"),
            F.size("flows").cast("long").alias("day_count"),
        )
    )


def compute_low_flows(daily: DataFrame, window_days: int = LOW_FLOW_DAYS) -> DataFrame:
    """Compute the minimum `window_days`-day rolling mean per river and year, excluding windows with missing days."""
    river_window = Window.partitionBy("river_id").orderBy("end_date")
    return (
        strips.unpack(series.partition_strips_by_river(daily, DAILY), DAILY)
        .selectExpr("river_id", "date_add(period, slot) AS end_date", "q")
        .withColumns(
            {
                "low_q": F.avg("q").over(river_window.rowsBetween(1 - window_days, 0)),
                "start_date": F.lag("end_date", window_days - 1).over(river_window),
            }
        )
        .filter(F.datediff("end_date", "start_date") == window_days - 1)
        .groupBy("river_id", F.year("end_date").alias("flow_year"))
        .agg(
            F.count("*").cast("int").alias("window_count"),
            F.expr("min(struct(low_q, end_date)) AS lowest"),
        )
        .select("river_id", "flow_year", "window_count", "lowest.*")
    )


def compute_baseline_means(monthly: DataFrame) -> DataFrame:
    """Compute each river's `normal_q`, the mean of its monthly flows over the baseline period."""
    return (
        series.pack_river_strips(series.slice_days(monthly), MONTHLY)
        .groupBy("river_id")
        .agg(
            F.try_divide(
                F.sum(strips.total(MONTHLY)), F.sum(F.bit_count("valid"))
            ).alias("normal_q")
        )
    )


def find_losing_rivers(baseline_means: DataFrame, links: DataFrame) -> DataFrame:
    """Find rivers whose baseline mean flow is below their tributaries' total by more than `LOSS_TOLERANCE`."""
    rivers = links.join(baseline_means.filter("normal_q IS NOT NULL"), "river_id")
    tributary_totals = rivers.groupBy(F.col("next_id").alias("river_id")).agg(
        F.count("*").alias("tributary_count"), F.sum("normal_q").alias("tributary_q")
    )
    return (
        rivers.join(tributary_totals, "river_id")
        .selectExpr(
            "river_id",
            "vpu",
            "tributary_count",
            "tributary_q",
            "normal_q",
            "1 - try_divide(normal_q, tributary_q) AS lost_share",
        )
        .filter(f"tributary_q > 0 AND lost_share > {LOSS_TOLERANCE}")
    )


def find_top_flood_peaks(
    hourly_strips: DataFrame, monthly: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` rivers per region, ranked by the ratio of peak hourly flow to baseline mean."""
    peaks = (
        hourly_strips.filter("valid != 0")
        .withColumns(
            {
                "peak_q": F.array_max("slots"),
                "peak_time": strips.slot_time(_peak_slot(), HOURLY),
            }
        )
        .groupBy("vpu", "river_id")
        .agg(
            F.expr("min(struct(-peak_q, peak_time)).peak_time AS peak_time"),
            F.max("peak_q").alias("peak_q"),
        )
    )
    baseline_means = compute_baseline_means(monthly).filter("normal_q > 0")
    # Spark also applies the rank limit before the shuffle, so a large region shuffles only its top rows.
    rank_window = Window.partitionBy("vpu").orderBy(F.desc("peak_ratio"), "river_id")
    return (
        peaks.join(baseline_means, "river_id")
        .withColumn("peak_ratio", F.expr("peak_q / normal_q"))
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
        .select(
            "vpu",
            "peak_rank",
            "river_id",
            "peak_time",
            "peak_q",
            "normal_q",
            "peak_ratio",
        )
    )


def compute_outlet_volumes(monthly: DataFrame, outlets: DataFrame) -> DataFrame:
    """Sum outlet flow and volume per region and month, and count the outlets with missing values."""
    yearly_strips = series.select_river_strips(
        monthly.filter("q IS NOT NULL"), MONTHLY, outlets
    ).join(outlets, "river_id")
    return (
        strips.unpack(yearly_strips, MONTHLY)
        .groupBy("vpu", F.add_months("period", F.col("slot")).alias("month_start"))
        .agg(F.count("*").alias("outlet_count"), F.sum("q").alias("q"))
        .join(outlets.groupBy("vpu").agg(F.count("*").alias("all_outlets")), "vpu")
        .select(
            "vpu",
            "month_start",
            "outlet_count",
            F.expr("all_outlets - outlet_count AS silent_outlets"),
            "q",
            (F.col("q") * (days_in_month("month_start") * SECONDS_PER_DAY)).alias(
                "volume_m3"
            ),
        )
    )


def _select_complete_years(monthly: DataFrame) -> DataFrame:
    """Return the yearly strips that have a value for every month."""
    return series.pack_river_strips(monthly, MONTHLY).filter(
        F.bit_count("valid") == MONTHLY.width
    )


def compute_trends(monthly: DataFrame) -> DataFrame:
    """Compute Sen's slope and the Mann-Kendall statistic of each river's annual mean flow.

    Both are defined over all pairs of a river's years. The pairs are built within a single array
    expression, and their count depends only on the record length: under 5,000 for a century.
    """
    pairwise_slopes_sql = """sort_array(flatten(transform(years, (later, i) ->
                    transform(slice(years, 1, i), earlier -> (later.q - earlier.q) / (later.year - earlier.year)))))"""
    return (
        _select_complete_years(monthly)
        .groupBy("river_id")
        .agg(
            collect_sorted_values(
                F.struct(
                    F.year("period").alias("year"), strips.mean(MONTHLY).alias("q")
                )
            ).alias("years")
        )
        .filter(F.size("years") >= MIN_FULL_YEARS)
        .withColumn("slopes", F.expr(pairwise_slopes_sql))
        .select(
            "river_id",
            F.size("years").alias("year_count"),
            interpolate_quantile("slopes", 50).alias("slope_per_year"),
            F.expr(
                "int(aggregate(slopes, 0D, (total, slope) -> total + sign(slope))) AS kendall_s"
            ),
        )
    )


def compute_return_levels(monthly: DataFrame) -> DataFrame:
    """Estimate monthly flow return levels for `RETURN_YEARS` with a method-of-moments Gumbel fit to annual maxima."""

    def build_return_level(return_years: int) -> Column:
        frequency_factor = (
            -math.sqrt(6)
            / math.pi
            * (EULER_GAMMA + math.log(-math.log(1 - 1 / return_years)))
        )
        flow = F.col("mean_peak") + frequency_factor * F.col("spread")
        return F.struct(
            F.lit(return_years).alias("return_years"), "year_count", flow.alias("q")
        )

    return (
        _select_complete_years(monthly)
        .select("river_id", F.array_max("slots").alias("peak"))
        .groupBy("river_id")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.avg("peak").alias("mean_peak"),
            F.stddev_samp("peak").alias("spread"),
        )
        .filter(F.col("year_count") >= MIN_FULL_YEARS)
        .select("river_id", F.inline(F.array(*map(build_return_level, RETURN_YEARS))))
    )
