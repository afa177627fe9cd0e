"""Exact quantiles of short sorted arrays, such as one calendar month over thirty years."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_values(value: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted in ascending order.

    Only use this for groups whose size is bounded by the calendar: one value per time step, after deduplication.
    """
    return F.sort_array(F.collect_list(value))


def interpolate_quantile(sorted_array: str, percent: int | str) -> Column:
    """Return the linearly interpolated quantile of `sorted_array`, or null if the array is empty.

    `percent` is an integer, given as a number or a SQL expression. The index is computed with integer arithmetic,
    so a quantile that falls on a sample equals that sample exactly. This matters because rounding error could
    change the class of a flow that ties with a threshold.
    """
    scaled_index = f"(array_size({sorted_array}) - 1) * ({percent})"
    lower, upper = (
        f"get({sorted_array}, int({scaled_index} div 100) + {offset})"
        for offset in (0, 1)
    )
    remainder = f"({scaled_index} % 100)"
    return F.expr(
        f"if({remainder} = 0, {lower}, {lower} + ({upper} - {lower}) * {remainder} / 100)"
    )
