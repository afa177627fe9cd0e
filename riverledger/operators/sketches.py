"""Approximate aggregates using mergeable sketches, for groups too large to sort or count exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.functions.times import HOURLY
from riverledger.operators import strips
from riverledger.operators.store_checks import Stores, for_each_store

# A theta sketch with 2**14 entries is exact up to that many distinct rivers, with about 0.8% error beyond that.
SKETCH_BITS = 14


def approx_daily_quantiles(
    hour_strips: DataFrame, key: str, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute exact `value_count` and `maximum` per key and day, and each `p<percentile>` to within `rank_error`."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return (
        strips.unpack(hour_strips, HOURLY, value="value")
        .filter("value IS NOT NULL")
        .groupBy(key, F.col("period").alias("flow_date"))
        .agg(
            F.count("*").alias("value_count"),
            F.max("value").alias("maximum"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {
                f"p{percentile}": F.col("estimates")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def approx_yearly_river_counts(stores: Stores) -> DataFrame:
    """Count rows exactly and estimate distinct rivers (all, with a null `q`, with `q <= 0`) per store and year."""

    def build_river_count_sql(condition: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(if({condition}, river_id, null), {SKETCH_BITS}))"

    aggregates = [
        F.count("*").alias("row_count"),
        F.expr(f"{build_river_count_sql('true')} AS river_count"),
        F.expr(f"{build_river_count_sql('q IS NULL')} AS missing_rivers"),
        F.expr(f"{build_river_count_sql('q <= 0')} AS dry_rivers"),
    ]
    return for_each_store(
        stores,
        lambda df, _: df.groupBy(F.year("step_time").alias("flow_year")).agg(
            *aggregates
        ),
    )
