"""Operators for strips. A strip packs one key's values for one calendar period into a single row.

The time series have one row per key and time step, and any row may be duplicated. Deduplicating with
`distinct` would shuffle every row. Packing a day of hours, a month of days or a year of months into a
fixed-width row also deduplicates, but does so map-side, so the shuffle moves 12 to 31 times fewer rows
regardless of how often a row is duplicated.

In addition to its keys, a strip has these columns:

- `period`: the start date of the day, month or year;
- `slots`: the values indexed by step, null where the value or its row is missing;
- `present`: a bitmask of the steps that have a row;
- `valid`: a bitmask of the steps that have a non-null value.

Per-slot expressions are unrolled instead of using higher-order functions, so they stay eligible for codegen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger import execution
from riverledger.functions.times import HOURLY, Cadence, start_of_day

FULL_DAY_MASK = 2**HOURLY.width - 1


def build_slot_array(template: str, cadence: Cadence) -> Column:
    """Build an array column by formatting the SQL expression `template` with each slot index `{i}`."""
    return F.expr(
        f"array({', '.join(template.format(i=i) for i in range(cadence.width))})"
    )


def aggregate_slot_mask(condition: str = "true") -> Column:
    """Aggregate the `slot` indexes of the rows that match `condition` into a bitmask."""
    return F.expr(f"bit_or(if({condition}, shiftleft(1, slot), 0))")


def with_slots(rows: DataFrame, cadence: Cadence, time: str = "step_time") -> DataFrame:
    """Add each row's `period` and its `slot` index within that period."""
    return rows.withColumns(
        {"period": cadence.period(time), "slot": cadence.slot(time)}
    )


def pack(
    rows: DataFrame,
    keys: Sequence[str],
    cadence: Cadence,
    time: str = "step_time",
    value: str = "q",
) -> DataFrame:
    """Pack rows into one strip per key and period. Rows with the same key and step must be exact duplicates."""
    return (
        with_slots(rows, cadence, time)
        .groupBy(*keys, "period")
        .agg(
            aggregate_slot_mask().alias("present"),
            aggregate_slot_mask(f"{value} IS NOT NULL").alias("valid"),
            build_slot_array(
                f"max({value}) FILTER (WHERE slot = {{i}})", cadence
            ).alias("slots"),
        )
    )


def unpack(
    strips: DataFrame, cadence: Cadence, time: str = "step_time", value: str = "q"
) -> DataFrame:
    """Explode strips into one row per present step, with its `slot`, time, value and the strip's other columns."""
    return (
        strips.select("*", F.posexplode_outer("slots").alias("slot", value))
        .drop("slots")
        .filter("getbit(present, slot) = 1")
        .withColumn(time, slot_time(F.col("slot"), cadence))
    )


def in_shares(strips: DataFrame, *order: str) -> DataFrame:
    """Range-partition strips by `order`, choosing the partition count from the unpacked row count.

    A partitioned write sorts all rows in each task first, so the unpacked rows per task must be bounded.
    The input is evaluated more than once.
    """
    step_count = strips.agg(F.sum(F.bit_count("present"))).first()[0] or 0
    return strips.repartitionByRange(
        execution.estimate_num_partitions(strips.sparkSession, step_count), *order
    )


def split_skewed_tasks(strips: DataFrame, *order: str) -> DataFrame:
    """Repartition with `in_shares` only the tasks that have more than twice `ROWS_PER_TASK` steps.

    The strips must already be partitioned by `task`.
    """
    step_counts = strips.groupBy("task").agg(
        F.sum(F.bit_count("present")).alias("steps")
    )
    skewed_tasks = [
        row.task
        for row in step_counts.filter(
            F.col("steps") > 2 * execution.ROWS_PER_TASK
        ).collect()
    ]
    if not skewed_tasks:
        return strips
    is_skewed = F.col("task").isin(skewed_tasks)
    return strips.filter(~is_skewed).unionByName(
        in_shares(strips.filter(is_skewed), *order)
    )


def merge(strips: DataFrame, keys: Sequence[str], cadence: Cadence) -> DataFrame:
    """Merge the strips for each key and period. Overlapping steps must have the same value."""
    return strips.groupBy(*keys, "period").agg(
        F.bit_or("present").alias("present"),
        F.bit_or("valid").alias("valid"),
        build_slot_array("max(slots[{i}])", cadence).alias("slots"),
    )


def unclaimed_steps_mask(keys: Sequence[str], precedence: Column) -> Column:
    """Return the bits of `present` not set by any strip earlier in `precedence` for the same key and period."""
    preceding_window = (
        Window.partitionBy(*keys, "period")
        .orderBy(precedence)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_mask = F.coalesce(F.bit_or("present").over(preceding_window), F.lit(0))
    return F.col("present").bitwiseAND(F.bitwise_not(preceding_mask))


def resolve_overlaps(strips: DataFrame, key: str, precedence: Column) -> DataFrame:
    """Deduplicate by key and hour, keeping the first strip in `precedence` that has a row, even if its value is null."""
    masked_slots = build_slot_array(
        "if(getbit(won, {i}) = 1, slots[{i}], null)", HOURLY
    )
    return (
        strips.withColumn("won", unclaimed_steps_mask([key], precedence))
        .filter("won != 0")
        .withColumns(
            {
                "slots": F.when(F.expr("won = present"), F.col("slots")).otherwise(
                    masked_slots
                ),
                "valid": F.expr("valid & won"),
                "present": F.col("won"),
            }
        )
        .drop("won")
    )


def slot_time(slot: Column, cadence: Cadence) -> Column:
    """Return the timestamp of `slot` within the strip's period."""
    return cadence.shift(start_of_day("period"), slot)


def total(cadence: Cadence) -> Column:
    """Return the sum of a strip's values, or 0 if it has none. Summing in time order keeps the result deterministic."""
    return F.expr(" + ".join(f"coalesce(slots[{i}], 0D)" for i in range(cadence.width)))


def mean(cadence: Cadence) -> Column:
    """Return the mean of a strip's values, or null if it has none."""
    return F.try_divide(total(cadence), F.bit_count("valid"))
