"""Running totals and ranks over groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import checkpoint


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col` with `agg_func` of `value` over the group's preceding rows, or null if there are none.

    Rows within a group are ordered by `bucket` and then by `order`. A plain window would sort the
    whole group in one task. Instead, each bucket is its own window partition, prefixed with one extra
    row holding the aggregate of all preceding buckets. `agg_func` must be associative, like sum or max.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumns({"_bucket": bucket, "_value": value, "_own": F.lit(True)})
    cross_bucket_window = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*preceding_frame)
    )
    prefix_aggregates = (
        df.groupBy(*keys, "_bucket")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(cross_bucket_window),
                "_own": F.lit(False),
            }
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_own", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(bucket_window))
        .filter("_own")
        .drop("_bucket", "_value", "_own")
    )


def with_row_index(
    df: DataFrame, output_col: str, bucket: Column, order: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index, ordered by `bucket` and then by `order`."""
    indexed = with_running_aggregate(
        df, output_col, F.sum, F.lit(1), keys=(), bucket=bucket, order=order
    )
    return indexed.fillna(0, output_col)


def rank_distinct(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the distinct values of `column` with their zero-based rank in ascending order.

    Range partitioning balances the buckets for any value distribution. Its bounds are sampled,
    so a checkpoint fixes the bucket assignment before the buckets are counted.
    """
    partitioned = (
        df.select(column)
        .distinct()
        .repartitionByRange(column)
        .withColumn("_range", F.spark_partition_id())
    )
    return with_row_index(
        checkpoint(partitioned), output_col, F.col("_range"), [column]
    ).drop("_range")
