"""Operators for routed discharge staged for appending. A file is all rows with the same `file_name` across regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import checkpoint, estimate_num_partitions, union_all
from riverledger.functions.names import natural_sort_key, to_runoff_file_name
from riverledger.functions.times import HOURLY
from riverledger.operators import admission, series, strips
from riverledger.operators.running import with_row_index

# Number of hash buckets used to find the rivers or regions missing from a file.
NUM_BUCKETS = 256


def file_strips(staged: DataFrame, *details: str) -> DataFrame:
    """Pack discharge into one strip per file, river and day, keeping the `details` columns."""
    return strips.pack(staged, ["file_name", "river_id", *details], HOURLY)


def compute_file_stats(staged: DataFrame) -> DataFrame:
    """Compute the slot masks and source partition (`task`) per file, river and day.

    Unlike `file_strips`, this omits the hourly values, which validation does not need. A day is `in_order` if one
    task read its hours consecutively and without duplicates. Only then does `q` equal the strip's mean.
    """
    return (
        strips.with_slots(staged, HOURLY)
        .withColumns(
            {
                "task": F.spark_partition_id(),
                "start": F.monotonically_increasing_id() - F.col("slot"),
            }
        )
        .groupBy("file_name", "river_id", "period")
        .agg(
            strips.aggregate_slot_mask().alias("present"),
            strips.aggregate_slot_mask("q IS NOT NULL").alias("valid"),
            F.min("task").alias("task"),
            F.expr("min(start) = max(start) AS in_order"),
            F.avg("q").alias("q"),
        )
    )


def can_write_without_shuffle(file_stats: DataFrame) -> bool:
    """Return whether all rows are in order and were read with more than half the target parallelism."""
    in_order, task_count, row_count = file_stats.agg(
        F.bool_and("in_order"), F.count_distinct("task"), F.sum(F.bit_count("present"))
    ).first()
    spark = file_stats.sparkSession
    return bool(in_order) and 2 * task_count > min(
        estimate_num_partitions(spark, row_count),
        max(spark.sparkContext.defaultParallelism, 2),
    )


def deduplicate_by_first_file(packed: DataFrame) -> DataFrame:
    """Deduplicate river-hours across overlapping files, keeping the file whose name sorts first."""
    return strips.resolve_overlaps(packed, "river_id", F.asc("file_name"))


def effective_strips(staged: DataFrame) -> DataFrame:
    """Pack discharge into strips that include the region and are deduplicated by river and hour."""
    return deduplicate_by_first_file(file_strips(staged, "vpu"))


def _get_file_steps(staged: DataFrame) -> DataFrame:
    return staged.select("file_name", "step_time").distinct()


def _hash_bucket(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(NUM_BUCKETS)).alias("bucket")


def _replicate_across_buckets(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "bucket", F.expr(f"explode(sequence(0, {NUM_BUCKETS - 1}))")
    )


def check_region_coverage(staged: DataFrame, network: DataFrame) -> DataFrame:
    """Report completeness per file and region, and the delay from the file's first write to the region's last."""
    daily_stats = checkpoint(
        strips.with_slots(staged, HOURLY)
        .groupBy("file_name", "vpu", "river_id", "period")
        .agg(
            strips.aggregate_slot_mask().alias("hours"),
            F.min("written_at").alias("first"),
            F.max("written_at").alias("last"),
        )
        .groupBy("file_name", "vpu", "period")
        .agg(
            F.bit_or("hours").alias("hours"),
            F.sum(F.bit_count("hours")).alias("value_count"),
            F.min("first").alias("begun_at"),
            F.max("last").alias("finished_at"),
        )
    )
    delivery_stats = daily_stats.groupBy("file_name", "vpu").agg(
        F.sum("value_count").alias("value_count"),
        F.max("finished_at").alias("finished_at"),
    )
    files = (
        daily_stats.groupBy("file_name", "period")
        .agg(
            F.bit_count(F.bit_or("hours")).alias("step_count"),
            F.min("begun_at").alias("begun_at"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("step_count").alias("step_count"), F.min("begun_at").alias("begun_at")
        )
    )
    regions = (
        union_all([network.select("vpu", "river_id"), daily_stats.select("vpu")])
        .groupBy("vpu")
        .agg(F.count("river_id").alias("river_count"), _hash_bucket("vpu"))
    )
    return (
        _replicate_across_buckets(files)
        .join(regions, "bucket")
        .join(delivery_stats, ["file_name", "vpu"], "left")
        .selectExpr(
            "file_name",
            "vpu",
            "coalesce(value_count, 0) AS value_count",
            "river_count * step_count AS expected_count",
            """CASE WHEN value_count IS NULL THEN 'absent'
                    WHEN value_count = river_count * step_count THEN 'complete' ELSE 'uneven' END AS verdict""",
            "bigint(finished_at - begun_at) AS delay_s",
        )
    )


def count_file_overlaps(staged: DataFrame, hourly: DataFrame) -> DataFrame:
    """Count each file's time steps that are already stored and those that also appear in another file."""
    stored_steps = series.get_time_axis(hourly).withColumn("is_stored", F.lit(True))
    return (
        _get_file_steps(staged)
        .withColumn("is_shared", F.count("*").over(Window.partitionBy("step_time")) > 1)
        .join(stored_steps, "step_time", "left")
        .groupBy("file_name")
        .agg(
            *admission.step_extent("step_time"),
            F.count("is_stored").alias("stored_steps"),
            F.count_if("is_shared").alias("shared_steps"),
        )
        .withColumn("ok", F.expr("stored_steps = 0 AND shared_steps = 0"))
    )


def find_river_mismatches(staged: DataFrame, hourly: DataFrame) -> DataFrame:
    """Find the stored rivers absent from each file (`missing`) and the file's rivers that are not stored (`unknown`).

    The anti join for missing rivers only covers hash buckets in which the file has fewer rivers than the store.
    """
    stored_rivers = checkpoint(
        series.get_river_axis(hourly).select("river_id", _hash_bucket("river_id"))
    )
    file_rivers = checkpoint(
        staged.select("file_name", "river_id")
        .distinct()
        .join(stored_rivers, "river_id", "left")
    )
    incomplete_buckets = (
        _replicate_across_buckets(file_rivers.select("file_name").distinct())
        .join(stored_rivers.groupBy("bucket").count(), "bucket")
        .join(
            file_rivers.groupBy("file_name", "bucket").count(),
            ["file_name", "bucket", "count"],
            "left_anti",
        )
    )
    missing_rivers = incomplete_buckets.join(stored_rivers, "bucket").join(
        file_rivers, ["file_name", "river_id"], "left_anti"
    )
    return union_all(
        df.select("file_name", "river_id", F.lit(problem).alias("problem"))
        for problem, df in (
            ("missing", missing_rivers),
            ("unknown", file_rivers.filter("bucket IS NULL")),
        )
    )


def assign_processing_order(staged: DataFrame) -> DataFrame:
    """List each region's files with their time range, numbered from 1 in natural name order and then by region."""
    files = staged.groupBy("vpu", "file_name").agg(
        F.min("step_time").alias("first_time"), F.max("step_time").alias("last_time")
    )
    return with_row_index(
        files, "position", natural_sort_key("file_name"), ["vpu"]
    ).select(
        "vpu",
        "file_name",
        F.expr("concat('vpu=', vpu, '/', file_name) AS file_path"),
        to_runoff_file_name("file_name").alias("runoff_name"),
        "first_time",
        "last_time",
        F.expr("position + 1 AS sort_position"),
    )


def get_file_extents(staged: DataFrame) -> DataFrame:
    """Return the time range and step count of each file."""
    return (
        _get_file_steps(staged)
        .groupBy("file_name")
        .agg(*admission.step_extent("step_time"))
    )


def with_validation_errors(
    packed: DataFrame, extents: DataFrame, rivers: DataFrame
) -> DataFrame:
    """Add a `flaw` column with each file's first validation error, or null if the file is valid.

    A valid file ends at 23:00 and has values for exactly the stored `rivers` at every time step.
    """
    stored_rivers = series.get_river_axis(rivers)
    file_stats = (
        packed.groupBy("file_name", "river_id")
        .agg(
            F.sum(F.bit_count("present")).alias("row_count"),
            F.expr("bool_or(valid != present) AS has_missing"),
        )
        .join(stored_rivers.withColumn("is_stored", F.lit(True)), "river_id", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("river_count"),
            F.count("is_stored").alias("known_rivers"),
            F.sum("row_count").alias("row_count"),
            F.bool_or("has_missing").alias("has_missing"),
        )
        .withColumn("stored_rivers", stored_rivers.agg(F.count("*")).scalar())
    )
    validation_error = F.expr("""CASE WHEN hour(last_time) != 23 THEN 'unfinished_day'
                WHEN known_rivers < river_count THEN 'unknown_rivers'
                WHEN known_rivers < stored_rivers THEN 'absent_rivers'
                WHEN row_count < river_count * step_count THEN 'absent_rows'
                WHEN has_missing THEN 'missing_values' END""")
    return extents.join(file_stats, "file_name", "left").withColumn(
        "flaw", validation_error
    )
