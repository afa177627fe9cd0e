"""Range partitioning by river ID, so that updating some rivers does not rewrite the files of other ranges."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.sources.notes import VersionedJson

# Target number of rivers per range. Ranges grow beyond it if there would otherwise be more than MAX_RANGES.
RANGE_RIVERS = 50_000
MAX_RANGES = 1024


@dataclass(frozen=True)
class RiverRanges:
    """Sorted, inclusive upper bounds of all ranges but the last. Every ID, including unseen ones, maps to a range."""

    bounds: tuple[int, ...]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, rivers: Callable[[], DataFrame]
    ) -> "RiverRanges":
        """Load the ranges at `path`. If none exist, compute evenly sized ones from `rivers` and save them permanently."""
        bounds_json = VersionedJson(spark, path)
        if bounds_json.read() is None:
            probabilities = F.expr(
                f"array({', '.join(f'{i / MAX_RANGES}D' for i in range(MAX_RANGES))})"
            )
            river_ids_df = rivers().select("river_id").distinct()
            num_rivers, quantiles = river_ids_df.agg(
                F.count("*"), F.percentile_approx("river_id", probabilities)
            ).first()
            num_ranges = min(math.ceil(num_rivers / RANGE_RIVERS), MAX_RANGES)
            bounds_json.write(
                sorted(
                    {
                        quantiles[i * MAX_RANGES // num_ranges]
                        for i in range(1, num_ranges)
                    }
                )
            )
        return cls.recorded(spark, path)

    @classmethod
    def recorded(cls, spark: SparkSession, path: str) -> "RiverRanges":
        """Load the ranges at `path`, defaulting to a single range if none are stored."""
        return cls(tuple(VersionedJson(spark, path).read([])))

    def number(self, river_id: int) -> int:
        """Return the zero-based index of the range that contains `river_id`."""
        return bisect_left(self.bounds, river_id)

    def overlapping(self, other: "RiverRanges", indices: Iterable[int]) -> set[int]:
        """Return the indices of the ranges that overlap the given ranges of `other`."""
        edges = [-math.inf, *other.bounds, math.inf]
        return {
            index
            for i in indices
            for index in range(self.number(edges[i] + 1), self.number(edges[i + 1]) + 1)
        }

    def place(self, rows: DataFrame) -> DataFrame:
        """Add a `river_range` column, computed by binary search over the bounds."""

        def build_search_expr(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            return f"if(river_id <= {self.bounds[mid]}L, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

        return rows.withColumn(
            "river_range", F.expr(build_search_expr(0, len(self.bounds)))
        )
