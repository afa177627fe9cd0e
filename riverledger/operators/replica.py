"""Unpack the published replica, compare it with the working stores and build the upserts that sync it.

Each published row holds one river's timestamps and values for one time chunk of one store, as two arrays.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, union_all
from riverledger.functions.quantiles import collect_sorted_values
from riverledger.functions.times import (
    CADENCES,
    Cadence,
    timestamp_ntz_lit,
    start_of_day,
    month_of,
)
from riverledger.kernels import lists
from riverledger.operators import series, strips
from riverledger.operators.store_checks import Stores, for_each_store

# The chunk holding the oldest steps. It is immutable and is not copied to the working stores.
ARCHIVED_CHUNK = 0

# Maximum number of steps that a newly published chunk may span.
CHUNK_STEPS = 1024

# A store's last chunk accepts appends while it has fewer than this many steps, which bounds how much a run rewrites.
# This many steps past the replica's last day start a new chunk instead.
OPEN_STEPS = 128

ROW_KEY = ["store_name", "time_chunk", "river_id"]
STORE_NAMES = tuple(cadence.name for cadence in CADENCES)


def unpack_chunks(published: DataFrame) -> DataFrame:
    """Explode chunks into one row per step, with its array index `entry` and its raw `q`.

    `q` is null where the values array is null or too short.
    """
    return published.select(
        *ROW_KEY, "q_values", F.posexplode("step_times").alias("entry", "step_time")
    ).select(
        *ROW_KEY, "entry", "step_time", F.expr("double(get(q_values, entry)) AS q")
    )


def unpack_published_values(published: DataFrame) -> DataFrame:
    """Return one row per published step, with NaN normalized to null."""
    return unpack_chunks(published).selectExpr(
        "store_name", "river_id", "time_chunk", "step_time", "nanvl(q, null) AS q"
    )


def select_archived_chunk(published: DataFrame, cadence: Cadence) -> DataFrame:
    """Return the rows of a store's archived chunk, which holds its oldest steps."""
    return published.filter(
        (F.col("store_name") == cadence.name) & (F.col("time_chunk") == ARCHIVED_CHUNK)
    )


def find_months_without_values(published: DataFrame) -> list[date]:
    """Return the months that have a step in any row whose values array is null."""
    steps = (
        published.filter("q_values IS NULL")
        .select("step_times")
        .distinct()
        .selectExpr("explode(step_times) AS step")
    )
    return series.collect_distinct_values(
        steps.select(month_of("step").alias("month_start")), "month_start"
    )


def build_axes(steps: DataFrame, rivers: DataFrame) -> DataFrame:
    """Union a store's distinct steps and rivers, tagged with an `axis` of `time` or `river`."""
    axes = {"time": series.get_time_axis(steps), "river": series.get_river_axis(rivers)}
    return union_all(df.withColumn("axis", F.lit(axis)) for axis, df in axes.items())


def compare_axes(
    local: DataFrame, published: DataFrame, stores: Sequence[str] = STORE_NAMES
) -> DataFrame:
    """Count set differences per store and axis, given `build_axes` output with a `store_name` for each side."""
    members = union_all(
        df.select(
            "store_name",
            "axis",
            "step_time",
            "river_id",
            F.lit(df is local).alias("is_local"),
        )
        for df in (local, published)
    )
    counts = (
        members.groupBy("store_name", "axis", "step_time", "river_id")
        .agg(
            F.expr("bool_or(is_local) AS here"),
            F.expr("bool_or(NOT is_local) AS there"),
        )
        .groupBy("store_name", "axis")
        .agg(
            F.expr("count_if(here) AS local_count"),
            F.expr("count_if(there) AS published_count"),
            F.expr("count_if(NOT there) AS only_local"),
            F.expr("count_if(NOT here) AS only_published"),
        )
    )
    values_sql = ", ".join(
        f"('{store}', '{axis}')" for store in stores for axis in ("time", "river")
    )
    expected = published.sparkSession.sql(
        f"VALUES {values_sql} AS axes(store_name, axis)"
    )
    comparison = expected.join(counts, ["store_name", "axis"], "left").fillna(0)
    return comparison.withColumn("ok", F.expr("only_local = 0 AND only_published = 0"))


def exclude_archived_steps(
    stores: Stores, published: DataFrame, rivers: DataFrame, steps: DataFrame
) -> tuple[Stores, DataFrame]:
    """Drop archived steps from both sides of a comparison, for rivers whose archive is complete in the replica.

    These steps make up most of a long history and are never synced. `rivers` holds each store's rivers, and `steps`
    the distinct steps of each published chunk. If too many rivers are incomplete to broadcast, nothing is dropped.
    """
    is_archived = F.col("time_chunk") == ARCHIVED_CHUNK
    river_key = ["store_name", "river_id"]
    steps, archived = steps.filter(is_archived), published.filter(is_archived)
    step_counts = archived.select(
        *river_key, F.size(F.array_distinct("step_times")).alias("count")
    )
    complete = step_counts.join(
        F.broadcast(steps.groupBy("store_name").count()), ["store_name", "count"]
    )
    incomplete = LookupTable(
        rivers.select(river_key).distinct().join(complete, river_key, "left_anti")
    )
    if not incomplete.is_small:
        return stores, published

    def drop_archived(df: DataFrame, cadence: Cadence) -> DataFrame:
        store_filter = F.col("store_name") == cadence.name
        step_flags = steps.filter(store_filter).selectExpr(
            "step_time", "true AS is_old"
        )
        river_flags = incomplete.rows.filter(store_filter).selectExpr(
            "river_id", "true AS is_lacking"
        )
        flagged = df.join(F.broadcast(step_flags), "step_time", "left").join(
            F.broadcast(river_flags), "river_id", "left"
        )
        return flagged.filter("is_old IS NULL OR is_lacking").select(df.columns)

    filtered = published.filter(~is_archived).unionByName(
        archived.join(incomplete.for_join(), river_key, "left_semi")
    )
    return {
        cadence: drop_archived(df, cadence) for cadence, df in stores.items()
    }, filtered


def find_changed_strips(stores: Stores, published: DataFrame) -> DataFrame:
    """Return the working stores' strips that have new or changed values, with the published values as `old_slots`.

    The `present` bitmask excludes archived steps, and the `held` bitmask marks the steps already in the replica.
    """

    def diff_store(df: DataFrame, cadence: Cadence) -> DataFrame:
        published_values = unpack_published_values(
            published.filter(F.col("store_name") == cadence.name)
        )
        published_strips = (
            strips.with_slots(published_values, cadence)
            .groupBy("river_id", "period")
            .agg(
                strips.aggregate_slot_mask().alias("held"),
                strips.aggregate_slot_mask(f"time_chunk = {ARCHIVED_CHUNK}").alias(
                    "archived"
                ),
                strips.build_slot_array(
                    "max(q) FILTER (WHERE slot = {i})", cadence
                ).alias("old_slots"),
            )
        )
        return (
            series.pack_river_strips(df, cadence)
            .join(published_strips, ["river_id", "period"], "left")
            .fillna(0, ["held", "archived"])
            .selectExpr(
                "river_id",
                "period",
                "present & ~archived AS present",
                "held",
                "slots",
                "old_slots",
            )
            .filter("present != 0 AND (present & ~held != 0 OR slots != old_slots)")
        )

    return for_each_store(stores, diff_store)


def _split_by_store(changed_strips: DataFrame) -> Stores:
    return {
        c: changed_strips.filter(F.col("store_name") == c.name).drop("store_name")
        for c in CADENCES
    }


def unpack_changed_values(changed_strips: DataFrame) -> DataFrame:
    """Unpack `find_changed_strips` output into one row per new (`insert`) or changed (`update`) value."""

    def unpack_store(store_strips: DataFrame, cadence: Cadence) -> DataFrame:
        return strips.unpack(store_strips, cadence).selectExpr(
            "river_id",
            "step_time",
            "if(getbit(held, slot) = 1, 'update', 'insert') AS change_type",
            "q",
            "old_slots[slot] AS old_q",
        )

    return for_each_store(_split_by_store(changed_strips), unpack_store).filter(
        "change_type = 'insert' OR q IS DISTINCT FROM old_q"
    )


def _apply_chunk_updates(published: DataFrame, changed_strips: DataFrame) -> DataFrame:
    """Return the published rows that contain a changed value, with the updates applied."""
    updates = unpack_changed_values(
        changed_strips.withColumn("present", F.expr("present & held")).filter(
            "present != 0"
        )
    )
    earliest_updates = updates.groupBy("store_name", "river_id").agg(
        F.min("step_time").alias("earliest")
    )
    candidates = (
        published.filter(F.col("time_chunk") != ARCHIVED_CHUNK)
        .join(earliest_updates, ["store_name", "river_id"])
        .filter("array_max(step_times) >= earliest")
    )
    new_values = updates.selectExpr(
        "store_name", "river_id", "step_time", "q AS new_q", "true AS changed"
    )
    return (
        unpack_chunks(candidates)
        .join(new_values, ["store_name", "river_id", "step_time"], "left")
        .groupBy(ROW_KEY)
        .agg(
            collect_sorted_values(
                F.expr("struct(entry, step_time, if(changed, new_q, q) AS q)")
            ).alias("entries"),
            F.bool_or("changed").alias("changed"),
        )
        .filter("changed")
        .selectExpr(
            *ROW_KEY, "entries.step_time AS step_times", "entries.q AS q_values"
        )
    )


class OpenChunk(NamedTuple):
    """The chunk that a store's next steps are appended to, and its current step count."""

    time_chunk: int
    steps: int


def get_open_chunks(chunk_sizes: Mapping[tuple[str, int], int]) -> dict[str, OpenChunk]:
    """Return each store's `OpenChunk`, given the step count per store and chunk."""
    open_chunks = {}
    for cadence in CADENCES:
        last_chunk = max(
            [
                ARCHIVED_CHUNK,
                *(chunk for name, chunk in chunk_sizes if name == cadence.name),
            ]
        )
        is_open = (
            last_chunk != ARCHIVED_CHUNK
            and chunk_sizes[cadence.name, last_chunk] < OPEN_STEPS
        )
        open_chunks[cadence.name] = (
            OpenChunk(last_chunk, chunk_sizes[cadence.name, last_chunk])
            if is_open
            else OpenChunk(last_chunk + 1, 0)
        )
    return open_chunks


def _build_insert_rows(
    changed_strips: DataFrame, open_chunks: Mapping[str, OpenChunk]
) -> DataFrame:
    """Build rows for the steps missing from the replica, numbering chunks from each store's open chunk."""

    def build_insert_arrays(store_strips: DataFrame, cadence: Cadence) -> DataFrame:
        missing_slots = F.expr(
            f"filter(sequence(0, {cadence.width - 1}), i -> getbit(present & ~held, i) = 1)"
        )
        return store_strips.withColumn("lacking", missing_slots).select(
            "river_id",
            cadence.number(start_of_day("period")).alias("step"),
            # Periods are never split across chunks, so leave room for the last period that starts in a chunk.
            F.lit(CHUNK_STEPS - cadence.width + 1).alias("chunk_stride"),
            F.lit(open_chunks[cadence.name].time_chunk).alias("first_chunk"),
            F.lit(open_chunks[cadence.name].steps).alias("taken"),
            F.transform("lacking", lambda slot: strips.slot_time(slot, cadence)).alias(
                "step_times"
            ),
            F.expr("transform(lacking, slot -> slots[slot]) AS q_values"),
        )

    inserts = for_each_store(
        _split_by_store(changed_strips.filter("present & ~held != 0")),
        build_insert_arrays,
    )
    first_step_per_store = inserts.groupBy("store_name").agg(
        F.min("step").alias("first_step")
    )
    return (
        inserts.join(F.broadcast(first_step_per_store), "store_name")
        .withColumn(
            "time_chunk",
            F.expr("int(first_chunk + (taken + step - first_step) div chunk_stride)"),
        )
        .select(*ROW_KEY, F.struct("step", "step_times", "q_values").alias("added"))
    )


def build_chunk_upserts(
    published: DataFrame,
    changed_strips: DataFrame,
    open_chunks: Mapping[str, OpenChunk],
) -> DataFrame:
    """Build the replica rows to upsert, with changed values updated in place and new steps appended."""

    def build_existing_struct(is_corrected: bool) -> Column:
        values_sql = (
            "transform(step_times, (step, entry) -> double(get(q_values, entry)))"
        )
        return F.expr(
            f"struct({is_corrected} AS is_corrected, step_times, {values_sql} AS q_values) AS held"
        )

    inserts = _build_insert_rows(changed_strips, open_chunks)
    open_chunk_keys = [
        f"{name} {chunk.time_chunk}"
        for name, chunk in open_chunks.items()
        if chunk.steps
    ]
    open_rows = published.filter(
        F.concat_ws(" ", "store_name", "time_chunk").isin(open_chunk_keys)
    )
    updated_rows = _apply_chunk_updates(published, changed_strips)
    return (
        union_all(
            [
                inserts,
                open_rows.select(*ROW_KEY, build_existing_struct(False)),
                updated_rows.select(*ROW_KEY, build_existing_struct(True)),
            ]
        )
        .groupBy(ROW_KEY)
        .agg(
            F.expr("max_by(held, held.is_corrected) AS held"),
            collect_sorted_values(F.col("added")).alias("added"),
        )
        .filter("held.is_corrected OR size(added) > 0")
        .selectExpr(
            *ROW_KEY,
            *(
                f"coalesce(held.{name}, array()) || flatten(added.{name}) AS {name}"
                for name in ("step_times", "q_values")
            ),
        )
    )


def build_partial_chunks(
    df: DataFrame, cadence: Cadence, first_day: date, first_chunk: int
) -> DataFrame:
    """Collect a store's rows from `first_day` onward into arrays, in chunks numbered from `first_chunk`.

    There is no shuffle, so a river can have several partial rows per chunk, and these may overlap.
    """
    step_offset = cadence.number("step_time") - cadence.number(
        timestamp_ntz_lit(first_day)
    )
    time_chunk = (
        (first_chunk + F.floor(step_offset / CHUNK_STEPS))
        .cast("int")
        .alias("time_chunk")
    )
    return (
        df.filter(F.col("step_time") >= timestamp_ntz_lit(first_day))
        .select(time_chunk, "river_id", "step_time", "q")
        .mapInArrow(
            partial(lists.gather, keys=["time_chunk", "river_id"]),
            "time_chunk int, river_id bigint, step_times array<timestamp_ntz>, q_values array<double>",
        )
        .withColumn("store_name", F.lit(cadence.name))
    )


def merge_partial_chunks(partial_chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Merge `build_partial_chunks` output into published rows, preserving `extra_cols`.

    Non-overlapping partial chunks are concatenated. Steps are sorted and deduplicated only when there is an overlap.
    """
    overlap_sql = "size(filter(own, (piece, n) -> array_max(piece.step_times) >= get(own, n + 1).step_times[0])) > 0"
    deduplicate_sql = "filter(entries, (entry, n) -> NOT entry.step_times <=> get(entries, n + 1).step_times)"
    array_cols = ("step_times", "q_values")
    return (
        partial_chunks.groupBy(*ROW_KEY, *extra_cols)
        .agg(collect_sorted_values(F.struct(*array_cols)).alias("own"))
        .withColumns({name: F.flatten(f"own.{name}") for name in array_cols})
        .withColumn(
            "entries",
            F.when(F.expr(overlap_sql), F.sort_array(F.arrays_zip(*array_cols))),
        )
        .withColumn("entries", F.expr(deduplicate_sql))
        .selectExpr(
            *ROW_KEY,
            *extra_cols,
            *(f"coalesce(entries.{name}, {name}) AS {name}" for name in array_cols),
        )
    )


def find_stale_partitions(
    source: DataFrame, target: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the partitions of `source` that are missing from `target` or differ in row count or checksum."""

    def compute_checksums(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).cast(
            "decimal(20, 0)"
        )
        return df.groupBy(*partition_cols).agg(
            F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
        )

    source_checksums = compute_checksums(source)
    return source_checksums.join(
        compute_checksums(target), source_checksums.columns, "left_anti"
    ).drop("checksum")
