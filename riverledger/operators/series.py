"""Selecting from and averaging discharge series, which have `river_id`, `step_time` and `q`.

Once copies are dropped, a river has at most one row per step and a time axis one row per step. The
calendar bounds both (a century has under a million hours), whatever the size of the archive, so
windows over one river or over an axis stay small.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger import execution
from riverledger.functions.quantiles import collect_sorted_values
from riverledger.functions.times import (
    BASELINE_END,
    BASELINE_START,
    DAILY,
    HOURLY,
    MONTHLY,
    Cadence,
    days_in_month,
    start_of_day,
    month_of,
    is_within_days,
)
from riverledger.operators import strips
from riverledger.operators.running import rank_distinct

# The rivers per chunk of the by-river monthly layout.
CHUNK_RIVERS = 250


def last_step(series: DataFrame) -> datetime | None:
    """The high-water mark: the latest stored step, or None for an empty store."""
    return series.agg(F.max("step_time")).first()[0]


def get_time_axis(series: DataFrame) -> DataFrame:
    """The distinct steps over all rivers."""
    return series.select("step_time").distinct()


def get_river_axis(series: DataFrame) -> DataFrame:
    """The distinct rivers over all steps."""
    return series.select("river_id").distinct()


def slice_days(
    series: DataFrame, first: date = BASELINE_START, last: date = BASELINE_END
) -> DataFrame:
    """The rows from day `first` through day `last`; by default the thirty baseline years."""
    return series.filter(is_within_days("step_time", first, last))


def select_months(series: DataFrame, months: Sequence[date]) -> DataFrame:
    """The rows in the given months. The enclosing range is stated too, because a scan can use it."""
    if not months:
        return series.limit(0)
    enclosed = slice_days(
        series, min(months), max(months) + timedelta(days=DAILY.width - 1)
    )
    return enclosed.filter(month_of("step_time").isin(list(months)))


def slice_steps(
    series: DataFrame, cadence: Cadence, start: int, stop: int
) -> DataFrame:
    """The rows at positions `start` to `stop` (excluded) of the time axis; negative bounds count from the end."""
    ordered = Window.orderBy("step_time")
    length = F.count("*").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    position = F.row_number().over(ordered).cast("long") - 1
    first, end = (
        F.col("length") + bound if bound < 0 else F.lit(bound)
        for bound in (start, stop)
    )
    kept = (
        get_time_axis(series)
        .withColumns({"step_position": position, "length": length})
        .filter((F.col("step_position") >= first) & (F.col("step_position") < end))
    )
    sliced = deduplicate_series(series, cadence).join(
        execution.LookupTable(kept).for_join(), "step_time"
    )
    return sliced.select("river_id", "step_time", "step_position", "q")


def pack_river_strips(series: DataFrame, cadence: Cadence) -> DataFrame:
    """A series packed into one strip per river and period."""
    return strips.pack(series, ["river_id"], cadence)


def deduplicate_series(series: DataFrame, cadence: Cadence) -> DataFrame:
    """One row per river and step."""
    return strips.unpack(pack_river_strips(series, cadence), cadence).select(
        "river_id", "step_time", "q"
    )


def partition_strips_by_river(series: DataFrame, cadence: Cadence) -> DataFrame:
    """The strips of the steps that have a value, partitioned by river.

    The rows are moved while still packed. Groups and windows within a river need no further shuffle.
    """
    return pack_river_strips(series.filter("q IS NOT NULL"), cadence).repartition(
        "river_id"
    )


def build_seasonal_strips(
    monthly: DataFrame, first: date, last: date, **aggregates: str
) -> DataFrame:
    """Each river's yearly strips in time order, with an array of each aggregate by calendar month.

    An aggregate is SQL over `{q}`, and sees the months from `first` through `last`, whose values are `sampled`.
    """
    sampled = f"if(add_months(period, {{i}}) BETWEEN DATE '{first}' AND DATE '{last}', slots[{{i}}], null)"
    years = partition_strips_by_river(monthly, MONTHLY).sortWithinPartitions(
        "river_id", "period"
    )
    years = years.withColumn("sampled", strips.build_slot_array(sampled, MONTHLY))
    by_slot = {
        name: strips.build_slot_array(
            aggregate.format(q="sampled[{i}]") + " OVER (PARTITION BY river_id)",
            MONTHLY,
        )
        for name, aggregate in aggregates.items()
    }
    return years.withColumns(by_slot)


def with_seasonal_aggregates(
    monthly: DataFrame, first: date, last: date, **aggregates: str
) -> DataFrame:
    """Each river's monthly values as `month_start` and `q`, next to aggregates of the same calendar month.

    These are taken on the `seasonal_strips`, which are a twelfth as many rows.
    """
    return strips.unpack(
        build_seasonal_strips(monthly, first, last, **aggregates), MONTHLY
    ).selectExpr(
        "river_id",
        "add_months(period, slot) AS month_start",
        "q",
        *(f"{name}[slot] AS {name}" for name in aggregates),
    )


def collect_baseline_values(monthly: DataFrame) -> DataFrame:
    """Per river and `month_of_year`, the values of the baseline years as the ascending array `baseline`."""
    return (
        partition_strips_by_river(slice_days(monthly), MONTHLY)
        .groupBy("river_id")
        .agg(
            strips.build_slot_array(
                "sort_array(collect_list(slots[{i}]))", MONTHLY
            ).alias("records")
        )
        .select("river_id", F.posexplode_outer("records").alias("slot", "baseline"))
        .selectExpr("river_id", "slot + 1 AS month_of_year", "baseline")
    )


def select_river_strips(
    series: DataFrame, cadence: Cadence, rivers: DataFrame
) -> DataFrame:
    """The strips of the rivers that `rivers` lists.

    A list that is counted and found short filters the scan, so that other rivers are never shuffled.
    A longer one is joined to the packed rows instead.
    """
    if rivers.count() <= execution.BROADCAST_ROWS:
        return pack_river_strips(
            series.join(
                F.broadcast(rivers.select("river_id")), "river_id", "left_semi"
            ),
            cadence,
        )
    return pack_river_strips(series, cadence).join(get_river_axis(rivers), "river_id")


def select_rivers(series: DataFrame, cadence: Cadence, rivers: DataFrame) -> DataFrame:
    """One row per step of each listed river, however often it is listed."""
    return strips.unpack(select_river_strips(series, cadence, rivers), cadence).select(
        "river_id", "step_time", "q"
    )


def unknown_rivers(series: DataFrame, rivers: DataFrame) -> DataFrame:
    """The distinct rows of `rivers` whose river has no row in the series."""
    return rivers.distinct().join(get_river_axis(series), "river_id", "left_anti")


def compute_daily_means(
    hour_strips: DataFrame, keys: Sequence[str] = ("river_id",)
) -> DataFrame:
    """The mean `q` of each hourly strip, with the counts of hours that have a row and a value."""
    return hour_strips.select(
        *keys,
        F.col("period").alias("flow_date"),
        strips.mean(HOURLY).alias("q"),
        F.bit_count("present").alias("hour_count"),
        F.bit_count("valid").alias("valid_hours"),
    )


def compute_complete_day_means(hour_strips: DataFrame) -> DataFrame:
    """`daily_means` of the river-days that have a row at all 24 hours."""
    return compute_daily_means(
        hour_strips.filter(F.col("present") == strips.FULL_DAY_MASK)
    ).drop("hour_count")


def compute_monthly_means(day_strips: DataFrame) -> DataFrame:
    """The mean `q` of each river's daily means per month, with the count of days used."""
    return day_strips.select(
        "river_id",
        F.col("period").alias("month_start"),
        strips.mean(DAILY).alias("q"),
        F.bit_count("valid").alias("valid_days"),
    )


def compute_means_for_months(daily: DataFrame, months: Sequence[date]) -> DataFrame:
    """Each river's mean `q` in the given months of the daily store."""
    return compute_monthly_means(
        pack_river_strips(select_months(daily, months), DAILY)
    ).drop("valid_days")


def means_to_series(means: DataFrame, day: str) -> DataFrame:
    """Daily or monthly means as rows of a store, stamped 00:00 on `day`."""
    return means.select("river_id", start_of_day(day).alias("step_time"), "q")


def get_stored_months(monthly: DataFrame) -> DataFrame:
    """The distinct `month_start` dates of a store."""
    return get_time_axis(monthly).select(month_of("step_time").alias("month_start"))


def classify_months(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """Each month of the daily store with its `verdict`: `stored`, `open` or `due` for averaging.

    Only the latest month can be open; it closes when its last calendar day has a row.
    """
    days = get_time_axis(daily)
    months = (
        days.groupBy(month_of("step_time").alias("month_start"))
        .agg(F.count("*").cast("int").alias("day_count"))
        .withColumn(
            "is_open",
            F.last_day("month_start")
            > days.agg(F.to_date(F.max("step_time"))).scalar(),
        )
    )
    return months.join(
        stored.withColumn("is_stored", F.lit(True)), "month_start", "left"
    ).select(
        "month_start",
        "day_count",
        days_in_month("month_start").alias("days_in_month"),
        F.expr(
            "CASE WHEN is_stored THEN 'stored' WHEN is_open THEN 'open' ELSE 'due' END AS verdict"
        ),
    )


def due_months(daily: DataFrame, stored: DataFrame) -> list[date]:
    """The complete months of the daily store that are not among the `stored` months, ascending."""
    return collect_distinct_values(
        classify_months(daily, stored).filter("verdict = 'due'"), "month_start"
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """The days, months or file names in a column, ascending. As literals they let scans skip whole folders.

    Only for columns that the calendar bounds.
    """
    return sorted(rows.agg(F.collect_set(column)).first()[0])


def build_month_readiness_report(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """`month_calendar` as a report, with the number of rivers in each month."""
    rivers = daily.groupBy(month_of("step_time").alias("month_start")).agg(
        F.count_distinct("river_id").alias("river_count")
    )
    return (
        classify_months(daily, get_stored_months(monthly))
        .join(rivers, "month_start")
        .selectExpr(
            "string(month_start) AS month_key",
            "day_count",
            "days_in_month",
            "river_count",
            "verdict",
        )
    )


def build_river_histories(monthly: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per river, with all its `month_starts` and `q_values` in time order.

    With `in_order`, each partition holds a range of consecutive rivers.
    """

    def present(name: str) -> Column:
        # Lambdas are interpreted, so a whole year goes past this one.
        some = f"filter({name}, (entry, slot) -> getbit(present, slot) = 1)"
        return F.expr(
            f"if(bit_count(present) = {MONTHLY.width}, {name}, {some}) AS {name}"
        )

    years = pack_river_strips(monthly, MONTHLY)
    return (
        (
            years.repartitionByRange("river_id")
            if in_order
            else years.repartition("river_id")
        )
        .withColumn(
            "starts", strips.build_slot_array("add_months(period, {i})", MONTHLY)
        )
        .groupBy("river_id")
        .agg(
            collect_sorted_values(
                F.struct("period", present("starts"), present("slots"))
            ).alias("years")
        )
        .selectExpr(
            "river_id",
            "flatten(years.starts) AS month_starts",
            "flatten(years.slots) AS q_values",
        )
    )


def river_histories(monthly: DataFrame, chunk_rivers: int = CHUNK_RIVERS) -> DataFrame:
    """`month_lists` with their length, and the chunk that each river falls in."""
    return (
        build_river_histories(monthly)
        .join(rank_distinct(monthly, "river_id", "position"), "river_id")
        .selectExpr(
            "river_id",
            f"position div {chunk_rivers} AS river_chunk",
            "size(month_starts) AS month_count",
            "month_starts",
            "q_values",
        )
    )
