"""Salted joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable

# Target number of rows per salt bucket of a skewed key.
ROWS_PER_SALT = 10_000


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str | list[str],
    how: str = "inner",
    spread: str = "river_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `other` on a possibly skewed `key`, salting by `spread`, a column that varies within a key.

    Adaptive query execution only splits partitions whose input is large. Here a few bytes per river can
    each join to a month of runoff, so skewed keys are counted and salted up front: their rows are hashed
    into salt buckets, and the matching rows of `other` are replicated to each. `how` is `inner` or `left`.
    Pass `counts` to reuse a precomputed `count` of rows per key.
    """
    join_keys = [key] if isinstance(key, str) else key
    counts = rows.groupBy(*join_keys).count() if counts is None else counts
    skewed_keys = LookupTable(
        counts.select(
            *join_keys, F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
        ).filter("_salts > 1")
    )
    if not skewed_keys.size:
        return rows.join(other, join_keys, how)
    salted, replicated = (
        df.join(skewed_keys.for_join(), join_keys, "left").fillna(1, "_salts")
        for df in (rows, other)
    )
    salted = salted.withColumn("_salt", F.pmod(F.xxhash64(spread), "_salts"))
    replicated = replicated.withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    table: LookupTable,
    key: str | list[str],
    how: str = "inner",
    spread: str = "river_id",
) -> DataFrame:
    """Join `rows` to a lookup table, using a broadcast join if it is small and `salted_join` otherwise."""
    if table.is_small:
        return rows.join(table.for_join(), key, how)
    return salted_join(rows, table.rows, key, how, spread)
