"""Compute the exact intersection area of each basin with each cell of the runoff grid.

By Green's theorem, each boundary segment within a grid row adds or subtracts the area to its east, depending
on whether it runs north or south. In the cells that the segment crosses, that area is a trapezoid. Cells
further east receive the segment's full height, propagated by a cumulative sum along the row. This avoids
polygon clipping, and no task holds more than one grid row of one basin in memory.

Coordinates are in cell units: cell (row, col) spans `row` to `row + 1` southward and `col` to `col + 1` eastward.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.functions.grid import EARTH_RADIUS_KM
from riverledger.operators.shapes import ring_edges

# Cells are centred on multiples of a quarter degree, so the poles and the antimeridian split their cells in half.
CELLS_PER_DEGREE = 4
GRID_COLS = 360 * CELLS_PER_DEGREE

# Coverage fractions below this threshold are treated as rounding errors.
MIN_SHARE = 1e-9

_MAX_CELL_INDEX = 180 * CELLS_PER_DEGREE
_NORTH = 0.5
_SOUTH = _MAX_CELL_INDEX + 0.5
_WEST = 0.5 - _MAX_CELL_INDEX
_EAST = _MAX_CELL_INDEX + 0.5
_CELL_AREA_M2 = (1000 * EARTH_RADIUS_KM * math.radians(1 / CELLS_PER_DEGREE)) ** 2


def _clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def _explode_cell_range(from_col: str, to_col: str, low: float, high: float) -> Column:
    bounds = (
        F.floor(_clamp(bound, low, high))
        for bound in (F.least(from_col, to_col), F.greatest(from_col, to_col))
    )
    return F.explode(F.sequence(*bounds))


def _split_edges_by_row(decoded_shapes: DataFrame) -> DataFrame:
    """Split each edge into one segment per `cell_row`, with its `west` and `east` bounds and signed `height`.

    The height is positive where an eastward scan enters the basin.
    """
    ring_keys = ["basin_id", "polygon", "ring"]
    edges = ring_edges(decoded_shapes)
    orientations = edges.groupBy(ring_keys).agg(
        F.expr("sign(sum(signed_area)) * if(ring = 0, 1, -1) AS turn")
    )
    grid_coords = {
        **{
            x: F.col(lon) * CELLS_PER_DEGREE + 0.5
            for x, lon in (("x0", "lon"), ("x1", "next_lon"))
        },
        **{
            y: (90 - F.col(lat)) * CELLS_PER_DEGREE + 0.5
            for y, lat in (("y0", "lat"), ("y1", "next_lat"))
        },
    }
    top = F.greatest("cell_row", F.lit(_NORTH))
    bottom = F.least(F.col("cell_row") + 1, F.lit(_SOUTH))
    x_in_sql, x_out_sql = (
        f"x0 + (x1 - x0) * try_divide({y} - y0, y1 - y0)" for y in ("y_in", "y_out")
    )
    return (
        edges.join(orientations, ring_keys)
        .withColumns(grid_coords)
        .withColumn("cell_row", _explode_cell_range("y0", "y1", _NORTH, _SOUTH))
        .withColumns(
            {"y_in": _clamp("y0", top, bottom), "y_out": _clamp("y1", top, bottom)}
        )
        .filter("y_in != y_out")
        .selectExpr(
            "basin_id",
            "cell_row",
            f"least({x_in_sql}, {x_out_sql}) AS west",
            f"greatest({x_in_sql}, {x_out_sql}) AS east",
            "turn * (y_in - y_out) AS height",
        )
    )


def _compute_boundary_cells(segments: DataFrame) -> DataFrame:
    """Compute each boundary cell's `width`, the signed `area` its segments add, and the `height` carried eastward.

    Coordinates beyond the antimeridian are clamped to it.
    """

    def fraction_west_of(x: str) -> Column:
        return _clamp(
            F.expr(
                f"coalesce(try_divide({x} - west, east - west), double(west < {x}))"
            ),
            0.0,
            1.0,
        )

    return (
        segments.withColumn("col", _explode_cell_range("west", "east", _WEST, _EAST))
        .withColumns(
            {
                "start": F.greatest("col", F.lit(_WEST)),
                "stop": F.least(F.col("col") + 1, F.lit(_EAST)),
            }
        )
        .withColumn("within", fraction_west_of("stop") - fraction_west_of("start"))
        .withColumn(
            "beyond",
            F.when(F.col("start") == _WEST, fraction_west_of("start")).otherwise(0),
        )
        .withColumn("middle", F.expr("(greatest(west, start) + least(east, stop)) / 2"))
        .groupBy("basin_id", "cell_row", "col", F.expr("stop - start AS width"))
        .agg(
            F.expr(
                "sum(height * (within * (stop - middle) + beyond * (stop - start))) AS area"
            ),
            F.expr("sum(height * (within + beyond)) AS height"),
        )
    )


def compute_cell_shares(decoded_shapes: DataFrame) -> DataFrame:
    """Compute the covered fraction (`cell_share`) per basin, `cell_row` and `cell_col`, excluding polygon holes."""
    row_window = Window.partitionBy("basin_id", "cell_row").orderBy("col")
    fill_end_sql = f"if(abs(handed_on) > {MIN_SHARE}, coalesce(next_col - 1, col), col)"
    # One boundary cell can explode into a thousand interior cells, so the partition count must not depend on input size.
    num_partitions = decoded_shapes.sparkSession.sparkContext.defaultParallelism
    return (
        _compute_boundary_cells(_split_edges_by_row(decoded_shapes))
        .repartition(num_partitions, "basin_id", "cell_row")
        .withColumns(
            {
                "handed_on": F.sum("height").over(row_window),
                "next_col": F.lead("col").over(row_window),
            }
        )
        .withColumn("cell", F.expr(f"explode(sequence(col, {fill_end_sql}))"))
        .groupBy("basin_id", "cell_row", F.expr(f"pmod(cell, {GRID_COLS}) AS cell_col"))
        .agg(
            F.expr(
                "sum(if(cell = col, area + width * (handed_on - height), handed_on)) AS cell_share"
            )
        )
        .filter(F.col("cell_share") > MIN_SHARE)
    )


def with_cell_id_and_area(cell_shares: DataFrame, runoff: DataFrame) -> DataFrame:
    """Add the covered `area_m2` and the minimum `cell_id` in `runoff` whose coordinates exactly match the cell centre."""
    longitude = F.expr("pmod(longitude, 360) AS longitude")
    cell_ids = runoff.groupBy("latitude", longitude).agg(
        F.min("cell_id").alias("cell_id")
    )
    centre_coords = {
        "latitude": 90 - F.col("cell_row") / CELLS_PER_DEGREE,
        "longitude": F.col("cell_col") / CELLS_PER_DEGREE,
    }
    return (
        cell_shares.withColumns(centre_coords)
        .join(cell_ids, list(centre_coords), "left")
        .withColumn(
            "area_m2",
            F.col("cell_share") * _CELL_AREA_M2 * F.cos(F.radians("latitude")),
        )
        .drop(*centre_coords)
    )
