"""Build runoff download requests, profile the landed files and validate them for routing.

Window functions here run over one row per file or distinct hour, so their size depends on the time span, not the grid.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import union_all
from riverledger.functions.names import runoff_file_name
from riverledger.functions.times import (
    HOURLY,
    timestamp_ntz_lit,
    start_of_day,
    month_of,
)
from riverledger.operators import admission, series, strips

# Number of days by which the latest available runoff lags the current date.
LAG_DAYS = 5

# Fields shared by all download requests.
REQUEST_FIELDS = {
    "product_type": ["reanalysis"],
    "download_format": "unarchived",
    "data_format": "netcdf",
    "variable": ["runoff"],
}


def compute_update_window(
    hourly: DataFrame, as_of: datetime, lag_days: int
) -> DataFrame:
    """Return one row with the last stored hour, the range to fetch next and, if nothing is due, the reason."""
    available_until = as_of - timedelta(days=lag_days)
    return (
        hourly.agg(F.max("step_time").alias("last_stored"))
        .withColumns(
            {
                "due_from": HOURLY.shift("last_stored", 1),
                "due_until": timestamp_ntz_lit(available_until.date()),
            }
        )
        .withColumn(
            "obstacle",
            F.when(F.isnull("last_stored"), "empty_store")
            .when(
                F.col("last_stored") > timestamp_ntz_lit(available_until), "within_lag"
            )
            .when(F.expr("due_from > due_until"), "nothing_due"),
        )
    )


def build_monthly_requests(
    update_window: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Build one download request per calendar month of `update_window`, flagging files that have already landed."""
    months = (
        update_window.filter("obstacle IS NULL")
        .selectExpr(
            "explode(sequence(0, int((due_until - due_from) div INTERVAL 1 DAY))) AS day_number",
            "due_from",
        )
        .selectExpr("date_add(due_from, day_number) AS due_day")
        .groupBy(month_of("due_day"))
        .agg(
            F.min("due_day").alias("first_day"),
            F.max("due_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
        )
        .withColumn("file_name", runoff_file_name("first_day", "last_day"))
    )
    request = F.struct(
        *(F.lit(value).alias(name) for name, value in REQUEST_FIELDS.items()),
        F.year("first_day").alias("year"),
        F.date_format("first_day", "MM").alias("month"),
        F.expr(
            "transform(sequence(day(first_day), day(last_day)), d -> format_string('%02d', d))"
        ).alias("day"),
        F.expr("transform(sequence(0, 23), h -> format_string('%02d:00', h))").alias(
            "time"
        ),
    )
    return months.join(landed_files, "file_name", "left").select(
        "file_name",
        "first_day",
        "last_day",
        "day_count",
        F.isnotnull("landed_at").alias("landed"),
        F.to_json(request).alias("request"),
    )


def _cutoff_time(last_time: Column) -> Column:
    """Return a file's exclusive cutoff: the next midnight if `last_time` is 23:00, else the start of that day."""
    return F.to_date(HOURLY.shift(last_time, 1)).cast("timestamp_ntz")


def get_file_steps(runoff: DataFrame) -> DataFrame:
    """Return each file's distinct steps, with `kept` set to false on an incomplete last day."""
    last_time = F.max("valid_time").over(Window.partitionBy("file_name"))
    steps = runoff.select("file_name", "valid_time").distinct()
    return steps.withColumn("kept", F.col("valid_time") < _cutoff_time(last_time))


def pack_file_strips(runoff: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack runoff into one strip per file, cell and day, preserving the cell attributes in `extra_cols`."""
    return strips.pack(
        runoff, ["file_name", "cell_id", *extra_cols], HOURLY, "valid_time", "ro"
    )


def unpack_runoff_strips(strips_with_coords: DataFrame) -> DataFrame:
    """Unpack strips that include cell coordinates into rows with the landed runoff schema."""
    unpacked = strips.unpack(strips_with_coords, HOURLY, "valid_time", "ro")
    return unpacked.select(
        "cell_id", "valid_time", "latitude", "longitude", "ro", "file_name"
    )


def deduplicate_by_latest_file(file_strips: DataFrame) -> DataFrame:
    """Deduplicate cell-hours across overlapping files, keeping the one whose file name sorts last."""
    return strips.resolve_overlaps(file_strips, "cell_id", F.desc("file_name"))


def build_deduplicated_strips(runoff: DataFrame) -> DataFrame:
    """Pack runoff into strips in which each cell-hour occurs once."""
    return deduplicate_by_latest_file(pack_file_strips(runoff))


def build_file_report(runoff: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Report each file's time range before and after trimming, its duplicates and whether it arrived out of order."""
    step_stats = (
        get_file_steps(runoff)
        .groupBy("file_name")
        .agg(
            *admission.step_extent("valid_time"),
            F.count_if("kept").alias("kept_steps"),
            F.expr("max(valid_time) FILTER (WHERE kept) AS kept_until"),
        )
    )
    duplicate_counts = (
        strips.with_slots(runoff, HOURLY, "valid_time")
        .groupBy("file_name", "cell_id", "period")
        .agg(
            (F.count("*") - F.bit_count(strips.aggregate_slot_mask())).alias("repeated")
        )
        .groupBy("file_name")
        .agg(F.sum("repeated").alias("repeated_rows"))
    )
    later_files_window = Window.orderBy(F.desc("file_name")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    arrivals = landed_files.withColumn(
        "landed_late", F.min("landed_at").over(later_files_window) < F.col("landed_at")
    )
    return (
        step_stats.join(duplicate_counts, "file_name")
        .join(arrivals, "file_name", "full")
        .fillna(
            {"step_count": 0, "kept_steps": 0, "repeated_rows": 0, "landed_late": False}
        )
        .selectExpr(
            "file_name",
            "step_count",
            "first_time",
            "last_time",
            "kept_steps",
            "kept_until",
            """CASE WHEN step_count = 0 THEN 'empty' WHEN kept_steps = 0 THEN 'dropped'
                    WHEN kept_steps < step_count THEN 'trimmed' ELSE 'whole' END AS verdict""",
            "repeated_rows",
            "landed_late",
        )
    )


def build_combined_timeline(runoff: DataFrame, hourly: DataFrame) -> DataFrame:
    """Combine stored and landed steps into one timeline, with `ok` set to false at every gap and overlap."""
    all_steps = union_all(
        [
            series.get_time_axis(hourly).withColumn("in_store", F.lit(True)),
            get_file_steps(runoff)
            .filter("kept")
            .selectExpr("valid_time AS step_time", "false AS in_store"),
        ]
    )
    elapsed = F.col("step_time") - F.lag("step_time").over(Window.orderBy("step_time"))
    return (
        all_steps.groupBy("step_time")
        .agg(
            F.count("*").alias("source_count"), F.bool_or("in_store").alias("in_store")
        )
        .withColumn("gap_s", elapsed.cast("long"))
        .withColumn("ok", F.expr("source_count = 1 AND coalesce(gap_s = 3600, true)"))
    )


def check_watermark_continuity(
    runoff: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return one row with the last stored hour and whether the files extending past it start exactly an hour later.

    If they start earlier, `overlap_hours` counts the stored hours from their `first_hour` onward.
    """
    last_stored = timestamp_ntz_lit(watermark)
    first_hour = F.min("first_time")
    file_extents = runoff.groupBy("file_name").agg(*admission.step_extent("valid_time"))
    return file_extents.filter(F.col("last_time") > last_stored).select(
        last_stored.alias("last_stored"),
        first_hour.alias("first_hour"),
        F.greatest(
            HOURLY.number(last_stored) - HOURLY.number(first_hour) + 1, F.lit(0)
        ).alias("overlap_hours"),
        F.coalesce(first_hour == HOURLY.shift(last_stored, 1), F.lit(False)).alias(
            "continues"
        ),
    )


def count_invalid_cells(raw_runoff: DataFrame) -> DataFrame:
    """Count the absent, null, NaN and negative cells per file and step."""
    conditions = {
        "cell_count": "true",
        "null_count": "ro IS NULL",
        "nan_count": "isnan(ro)",
        "negative_count": "ro < 0",
    }
    cell_day_masks = (
        strips.with_slots(raw_runoff, HOURLY, "valid_time")
        .groupBy("file_name", "cell_id", "period")
        .agg(
            *(
                strips.aggregate_slot_mask(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    counts_per_step = (
        cell_day_masks.selectExpr("*", "explode(sequence(0, 23)) AS slot")
        .groupBy("file_name", "period", "slot")
        .agg(*(F.expr(f"sum(getbit({name}, slot)) AS {name}") for name in conditions))
        .filter("cell_count > 0")
    )
    cells_per_file = raw_runoff.groupBy("file_name").agg(
        F.count_distinct("cell_id").alias("file_cells")
    )
    return counts_per_step.join(cells_per_file, "file_name").select(
        "file_name",
        strips.slot_time(F.col("slot"), HOURLY).alias("valid_time"),
        "cell_count",
        F.expr("file_cells - cell_count AS absent_cells"),
        "null_count",
        "nan_count",
        "negative_count",
        F.expr("cell_count = file_cells AND null_count + nan_count = 0 AS ok"),
    )


def get_trimmed_extents(runoff: DataFrame) -> DataFrame:
    """Return each file's step extent after trimming an incomplete last day, with null bounds if no steps remain."""
    steps = get_file_steps(runoff).selectExpr(
        "file_name", "if(kept, valid_time, null) AS kept_time"
    )
    return steps.groupBy("file_name").agg(*admission.step_extent("kept_time"))


def trim_incomplete_days(file_strips: DataFrame, extents: DataFrame) -> DataFrame:
    """Filter strips to the days within their file's extent from `get_trimmed_extents`."""
    last_days = extents.selectExpr("file_name", "to_date(last_time) AS last_kept_day")
    return (
        file_strips.join(last_days, "file_name")
        .filter("period <= last_kept_day")
        .drop("last_kept_day")
    )


def with_validation_errors(trimmed_strips: DataFrame, extents: DataFrame) -> DataFrame:
    """Add a `flaw` column to `extents`, set for files missing a runoff depth for any of their cells at any step."""
    file_counts = trimmed_strips.groupBy("file_name").agg(
        F.count_distinct("cell_id").alias("cell_count"),
        F.sum(F.bit_count("valid")).alias("value_count"),
    )
    return extents.join(file_counts, "file_name", "left").withColumn(
        "flaw",
        F.expr("if(value_count < cell_count * step_count, 'missing_values', null)"),
    )


def validate_days(file_strips: DataFrame, watermark: datetime | None) -> DataFrame:
    """Assign a `verdict` to each day of each file independently, for runoff that is still arriving."""
    daily_stats = file_strips.groupBy(
        "file_name", F.col("period").alias("flow_date")
    ).agg(
        F.bit_count(F.bit_or("present")).alias("hour_count"),
        F.count_distinct("cell_id").alias("cell_count"),
        F.sum(F.bit_count("valid")).alias("value_count"),
        F.sum(strips.total(HOURLY)).alias("ro_sum"),
    )
    return daily_stats.withColumn(
        "verdict",
        F.when(start_of_day("flow_date") <= timestamp_ntz_lit(watermark), "stored")
        .when(F.expr("hour_count < 24"), "unfinished")
        .when(F.expr("value_count < 24 * cell_count"), "missing_values")
        .otherwise("admitted"),
    )
