"""Detect high-flow spells: runs of consecutive hours in which a river exceeds its highest flow threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverledger.functions.grading import THRESHOLD_PERCENTILES
from riverledger.functions.quantiles import interpolate_quantile
from riverledger.functions.times import HOURLY
from riverledger.operators import series, strips


def compute_high_flow_thresholds(monthly: DataFrame) -> DataFrame:
    """Compute each river's baseline 90th percentile per calendar month, as `limit_q`."""
    threshold = interpolate_quantile("baseline", THRESHOLD_PERCENTILES["p90"]).alias(
        "limit_q"
    )
    return series.collect_baseline_values(monthly).select(
        "river_id", "month_of_year", threshold
    )


def find_high_flow_hours(hour_strips: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the hours strictly above their month's threshold, each as a one-hour spell."""
    high_flow_strips = (
        hour_strips.withColumn("month_of_year", F.month("period"))
        .join(thresholds, ["river_id", "month_of_year"])
        .filter("array_max(slots) > limit_q")
    )
    return (
        strips.unpack(high_flow_strips, HOURLY)
        .filter("q > limit_q")
        .selectExpr(
            "river_id",
            "step_time AS first_time",
            "step_time AS last_time",
            "q AS peak_q",
        )
    )


def merge_spells_by_day(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments into spells, returning a snapshot of each spell for every day on which a segment ends.

    `first_time` and `peak_q` are cumulative from the start of the spell, so a row that ends at 23:00 holds
    all the state needed to continue it on later days. `is_final` marks each spell's last row.
    """
    river_window = Window.partitionBy("river_id").orderBy("last_time")
    spell_window = Window.partitionBy("river_id", "first_time").orderBy("flow_date")
    is_continuation = (
        HOURLY.number("first_time")
        - HOURLY.number(F.lag("last_time").over(river_window))
        == 1
    )
    return (
        segments.withColumn(
            "start", F.when(is_continuation, None).otherwise(F.col("first_time"))
        )
        .withColumn(
            "first_time",
            F.max("start").over(river_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("river_id", "first_time", F.to_date("last_time").alias("flow_date"))
        .agg(F.max("last_time").alias("last_time"), F.max("peak_q").alias("peak_q"))
        .withColumns(
            {
                "hour_count": (
                    HOURLY.number("last_time") - HOURLY.number("first_time") + 1
                ).cast("int"),
                "peak_q": F.max("peak_q").over(spell_window),
                "is_final": F.lead("flow_date").over(spell_window).isNull(),
            }
        )
    )
