"""Operators that classify flows against their historical baseline.

`flows` has one row per basin and `month_start`, with the flow in `q`. A basin therefore has one value per
year for each calendar month, regardless of its river count, so these values fit in an array.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.functions.grading import (
    BELOW_NORMAL,
    SEVERELY_DRY,
    THRESHOLD_PERCENTILES,
    ensure_greater_than,
    status_class,
)
from riverledger.functions.quantiles import interpolate_quantile, collect_sorted_values
from riverledger.functions.times import BASELINE_END, BASELINE_START, MONTHLY
from riverledger.operators import series

ADJACENT_THRESHOLDS = list(pairwise(THRESHOLD_PERCENTILES))


def _with_thresholds(baselines: DataFrame) -> DataFrame:
    """Add the `raw_` quantiles of each sorted `baseline` and the repaired thresholds, dropping empty baselines."""
    thresholds_df = (
        baselines.filter("size(baseline) > 0")
        .withColumns(
            {
                f"raw_{name}": interpolate_quantile("baseline", percentile)
                for name, percentile in THRESHOLD_PERCENTILES.items()
            }
        )
        .withColumn("p10", F.col("raw_p10"))
    )
    for lower, upper in ADJACENT_THRESHOLDS:
        thresholds_df = thresholds_df.withColumn(
            upper, ensure_greater_than(f"raw_{upper}", lower)
        )
    return thresholds_df


def _compute_climatology(flows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the baseline flows, thresholds and `extra_aggs` per basin and calendar month."""
    in_baseline = F.col("month_start").between(BASELINE_START, BASELINE_END)
    grouped_flows = flows.groupBy(
        "basin_id", F.month("month_start").alias("month_of_year")
    )
    return _with_thresholds(
        grouped_flows.agg(
            collect_sorted_values(F.when(in_baseline, F.col("q"))).alias("baseline"),
            *extra_aggs,
        )
    )


def thresholds(flows: DataFrame) -> DataFrame:
    """Compute four strictly increasing thresholds per basin and calendar month, with the sample size as `baseline_years`."""
    return _compute_climatology(flows).selectExpr(
        "basin_id",
        "month_of_year",
        *THRESHOLD_PERCENTILES,
        "size(baseline) AS baseline_years",
    )


def compute_river_thresholds(monthly: DataFrame) -> DataFrame:
    """Compute the thresholds per river and calendar month from the monthly store."""
    return _with_thresholds(series.collect_baseline_values(monthly)).select(
        "river_id", "month_of_year", *THRESHOLD_PERCENTILES
    )


def find_repaired_thresholds(flows: DataFrame) -> DataFrame:
    """Find the basins and calendar months whose quantiles were not strictly increasing, with raw and repaired values."""
    repair_count_sql = " + ".join(
        f"int(raw_{upper} <= {lower})" for lower, upper in ADJACENT_THRESHOLDS
    )
    return (
        _compute_climatology(flows)
        .selectExpr(
            "basin_id",
            "month_of_year",
            "size(baseline) AS year_count",
            *(f"raw_{name}" for name in THRESHOLD_PERCENTILES),
            *(upper for _, upper in ADJACENT_THRESHOLDS),
            f"{repair_count_sql} AS repaired_count",
        )
        .filter("repaired_count > 0")
    )


def find_non_increasing_thresholds(thresholds_df: DataFrame) -> DataFrame:
    """Find thresholds that are not strictly increasing.

    After repair, this only happens for flows so large that the increment is lost to floating-point rounding.
    """
    return thresholds_df.filter(
        " OR ".join(f"{upper} <= {lower}" for lower, upper in ADJACENT_THRESHOLDS)
    )


def classify_flows(
    flows: DataFrame,
    thresholds_df: DataFrame,
    key: str = "basin_id",
    details: Sequence[str] = (),
) -> DataFrame:
    """Classify each flow that has thresholds for its calendar month, including their `details` columns."""
    return (
        flows.withColumn("month_of_year", F.month("month_start"))
        .join(thresholds_df, [key, "month_of_year"])
        .select(key, "month_start", "q", status_class().alias("status_class"), *details)
    )


def classify_history(flows: DataFrame) -> DataFrame:
    """Classify every basin flow against thresholds computed from the same flows.

    A single aggregation produces both flows and thresholds. This scans the store once and avoids summing
    again in a different order, where floating-point rounding could break a tie between a flow and a threshold.
    """
    flow_history = F.collect_list(F.struct("month_start", "q")).alias("years")
    return (
        _compute_climatology(flows, flow_history)
        .select("basin_id", *THRESHOLD_PERCENTILES, F.inline("years"))
        .select("basin_id", "month_start", "q", status_class().alias("status_class"))
    )


def pivot_classes_by_month(
    classified_flows: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Pivot to one row per classified basin, with a `class_YYYY_MM` column for each of `months`."""
    pivot_values = [f"class_{month:%Y_%m}" for month in months]
    labeled_flows = classified_flows.withColumn(
        "heading", F.date_format("month_start", "'class_'yyyy_MM")
    )
    return (
        labeled_flows.groupBy("basin_id")
        .pivot("heading", pivot_values)
        .agg(F.max("status_class"))
    )


def find_dry_spells(classified_flows: DataFrame) -> DataFrame:
    """Find each basin's runs of consecutive months classified as below normal or drier."""
    row_number = F.row_number().over(
        Window.partitionBy("basin_id").orderBy("month_start")
    )
    return (
        classified_flows.filter(F.col("status_class") <= BELOW_NORMAL)
        .withColumn("spell", MONTHLY.number("month_start") - row_number)
        .groupBy("basin_id", "spell")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.count_if(F.col("status_class") == SEVERELY_DRY)
            .cast("int")
            .alias("severe_months"),
            F.min("q").alias("min_q"),
        )
        .drop("spell")
    )


def previous_month_value(value_col: str, key: str) -> Column:
    """Return `value_col` for the same key in the previous calendar month, or null if that month has no row."""
    window = Window.partitionBy(key).orderBy("month_start")
    return F.when(
        F.lag("month_start").over(window) == F.add_months("month_start", -1),
        F.lag(value_col).over(window),
    )


def count_transitions(classified_flows: DataFrame) -> DataFrame:
    """Count basins per month and class transition, with each transition's share of its source class."""
    from_class_window = Window.partitionBy("month_start", "from_class")
    return (
        classified_flows.withColumn(
            "from_class", previous_month_value("status_class", "basin_id")
        )
        .filter("from_class IS NOT NULL")
        .groupBy("month_start", "from_class", F.col("status_class").alias("to_class"))
        .agg(F.count("*").alias("basin_count"))
        .withColumn(
            "from_share",
            F.col("basin_count") / F.sum("basin_count").over(from_class_window),
        )
    )
