import math
import random
import re
import struct
from collections import Counter, defaultdict
from datetime import date

import pytest
from riverledger.plans import maps as plans
from riverledger.plans.catalog import read_reference_sql
from riverledger.plans.status import track_drought_events
from tests import archives, brute_force
from tests.archives import box_ring, polygon_wkb
from tests.comparing import assert_same_rows, run_sql

COLOURS = {
    1: (205, 35, 63),
    2: (255, 168, 133),
    3: (231, 226, 188),
    4: (142, 206, 238),
    5: (44, 125, 205),
}
SQUARE = polygon_wkb(box_ring(0, 0, 1, 1))


def polygon_from_pixels(*rings):
    """Build a WKB polygon from pixel coordinates relative to the map's north-west corner."""
    return polygon_wkb(
        *([(x / 20 - 180, 90 - y / 20) for x, y in ring] for ring in rings)
    )


@pytest.fixture(scope="module", params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored_shapes(data_dir):
    return archives.read(data_dir, "basin_shapes")["basin_shapes"]


@pytest.fixture(scope="module")
def canvas(data_dir, stored_shapes):
    return brute_force.rasterize_basins(
        stored_shapes,
        run_sql(read_reference_sql("grade_new_months"), data_dir).to_pylist(),
    )


def test_decode_basin_shapes(spark, data_dir, stored_shapes, tmp_path):
    expected = []
    for basin, _, wkb in stored_shapes:
        polygons = brute_force.parse_wkb_polygons(wkb)
        if not polygons:
            expected.append(
                (
                    basin,
                    (
                        "absent"
                        if wkb is None
                        else "unreadable" if polygons is None else "empty"
                    ),
                    *[None] * 8,
                )
            )
            continue
        lons, lats = zip(
            *(point for polygon in polygons for ring in polygon for point in ring)
        )
        area = sum(
            brute_force.ring_area(outer) - sum(map(brute_force.ring_area, holes))
            for outer, *holes in polygons
        )
        counts = len(polygons), sum(len(polygon) - 1 for polygon in polygons), len(lons)
        expected.append(
            (
                basin,
                "ok",
                *counts,
                min(lons),
                max(lons),
                min(lats),
                max(lats),
                float(area),
            )
        )

    assert_same_rows(
        plans.decode_basin_shapes(spark, data_dir, str(tmp_path)), expected
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/reports/unreadable_shapes").select(
        "basin_id"
    )
    assert_same_rows(
        quarantined_df, [row[:1] for row in expected if row[1] == "unreadable"]
    )


def test_pixel_cover(spark, data_dir, stored_shapes):
    layers_by_pixel = defaultdict(list)
    for basin, draw_order, wkb in stored_shapes:
        for pixel in brute_force.rasterize_shape(wkb):
            layers_by_pixel[pixel].append((draw_order, basin))
    expected = [
        (layer[1], *pixel, layer == max(layers))
        for pixel, layers in layers_by_pixel.items()
        for layer in layers
    ]
    assert_same_rows(plans.basin_pixel_cover(spark, data_dir), expected)


def test_rendered_pixels_round_trip_through_tiles(spark, data_dir, canvas):
    expected = [
        (*pixel_key, *COLOURS[status]) for pixel_key, (_, status) in canvas.items()
    ]
    assert_same_rows(plans.paint_status_maps(spark, data_dir), expected)


@pytest.mark.parametrize("query", [plans.status_map_tiles, plans.publish_status_maps])
def test_tile_inventory(spark, data_dir, canvas, query):
    colours_by_tile = defaultdict(list)
    for (month, row, col), (_, status) in canvas.items():
        colours_by_tile[f"{month:%Y-%m}", row // 512, col // 512].append(
            COLOURS[status]
        )
    expected = []
    for (name, row, col), colours in colours_by_tile.items():
        in_bounds_count = (16 if row == 7 else 512) * (32 if col == 14 else 512)
        expected.append(
            (
                name,
                row,
                col,
                len(colours),
                in_bounds_count - len(colours),
                *map(sum, zip(*colours)),
            )
        )
    assert_same_rows(query(spark, data_dir), expected)


def test_overviews(spark, data_dir, canvas):
    counts_by_block = defaultdict(Counter)
    for (month, row, col), (_, status) in canvas.items():
        for zoom in (2, 4, 8):
            counts_by_block[month, zoom, row // zoom, col // zoom][status] += 1
    expected = [
        (*block, max(sorted(counts), key=counts.get), counts.total())
        for block, counts in counts_by_block.items()
    ]
    assert_same_rows(plans.status_map_overviews(spark, data_dir), expected)


def test_area_shares(spark, data_dir, canvas):
    pixels_by_class = defaultdict(list)
    area_by_month = Counter()
    for (month, row, _), (basin, status) in canvas.items():
        sin_north, sin_south = (
            math.sin(math.radians(90 - edge / 20)) for edge in (row, row + 1)
        )
        area = 6371**2 * math.radians(0.05) * (sin_north - sin_south)
        pixels_by_class[month, status].append((basin, area))
        area_by_month[month] += area
    expected = []
    for (month, status), pixels in pixels_by_class.items():
        basins, areas = zip(*pixels)
        expected.append(
            (
                month,
                status,
                len(pixels),
                len(set(basins)),
                sum(areas),
                sum(areas) / area_by_month[month],
            )
        )
    assert_same_rows(plans.status_area_shares(spark, data_dir), expected)


def test_drought_events(spark, data_dir, stored_shapes):
    status_rows = run_sql(
        read_reference_sql("basin_status_history"), data_dir
    ).to_pylist()
    assert_same_rows(
        track_drought_events(spark, data_dir),
        brute_force.find_drought_events(stored_shapes, status_rows),
    )
