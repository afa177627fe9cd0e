"""Brute-force reference implementations of the computations that cannot be expressed in SQL."""

import math
import struct
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter

from tests.archives import HOUR, Tables

ROUTING_TABLES = (
    "runoff_grid",
    "river_network",
    "grid_weights",
    "channel_states",
    "hourly_discharge",
)

Point = tuple[float, float]


def is_missing(value: float | None) -> bool:
    return value is None or math.isnan(value)


def build_downstream_map(network: list[tuple]) -> dict[int, int | None]:
    vpu_by_river = {river: vpu for river, vpu, *_ in network}
    return {
        river: downstream if vpu_by_river.get(downstream) == vpu else None
        for river, vpu, _, downstream, *_ in network
    }


def build_upstream_map(network: list[tuple]) -> dict[int, list[int]]:
    upstream = {river: [] for river, *_ in network}
    for river, downstream in build_downstream_map(network).items():
        if downstream is not None:
            upstream[downstream].append(river)
    return upstream


def stream_orders(network: list[tuple]) -> list[tuple]:
    upstream = build_upstream_map(network)
    vpu_by_river = {river: vpu for river, vpu, *_ in network}
    bfs_order = [
        river
        for river, downstream in build_downstream_map(network).items()
        if downstream is None
    ]
    for river in bfs_order:
        bfs_order.extend(upstream[river])
    metrics_by_river = {}
    for river in reversed(bfs_order):
        if upstream[river]:
            levels, orders, headwater_counts = zip(
                *(metrics_by_river[tributary] for tributary in upstream[river])
            )
            metrics_by_river[river] = (
                max(levels) + 1,
                max(orders) + (orders.count(max(orders)) > 1),
                sum(headwater_counts),
            )
        else:
            metrics_by_river[river] = 0, 1, 1
    return [
        (river, vpu_by_river[river], *metrics)
        for river, metrics in metrics_by_river.items()
    ]


class ReferenceRouting:
    """Muskingum routing, one river and hour at a time. Exposes hourly `flows` and daily water `balances` per region."""

    def __init__(self, tables: Tables):
        self.high_water = max(time for _, time, _ in tables["hourly_discharge"])
        self.depths = defaultdict(dict)
        for cell, time, _, _, ro, _ in sorted(
            tables["runoff_grid"], key=lambda row: row[-1]
        ):
            self.depths[time][cell] = ro
        self.hours = self._whole_days()
        self.pieces = defaultdict(list)
        for river, vpu, cell, area in tables["grid_weights"]:
            self.pieces[vpu, river].append((cell, 0 if is_missing(area) else area))
        snapshots = defaultdict(dict)
        for vpu, site, token, ordinal, q in tables["channel_states"]:
            if token == f"{self.high_water:%Y%m%d%H%M}":
                snapshots[vpu, site][ordinal] = q
        self.flows, self.balances = [], []
        for vpu in {row[1] for row in tables["river_network"]} & {
            vpu for vpu, _ in self.pieces
        }:
            rivers = [row for row in tables["river_network"] if row[1] == vpu]
            self._route_region(
                vpu, rivers, snapshots[vpu, "published"] or snapshots[vpu, "local"]
            )

    def _whole_days(self) -> list[datetime]:
        hours, time = [], self.high_water + HOUR
        while self.depths[time] and not any(
            map(is_missing, self.depths[time].values())
        ):
            hours.append(time)
            time += HOUR
        return [hour for hour in hours if hour.date() < time.date()]

    def _route_region(
        self, vpu: int, rivers: list[tuple], snapshot: dict[int, float]
    ) -> None:
        upstream = build_upstream_map(rivers)
        q = {river: snapshot.get(ordinal) for river, _, ordinal, *_ in rivers}
        parameters = {river: (k, x) for river, *_, k, x in rivers}
        if any(
            is_missing(value) for river in q for value in (q[river], *parameters[river])
        ):
            return
        try:
            topological_order = list(TopologicalSorter(upstream).static_order())
        except CycleError:
            return
        outlets = [
            river
            for river, downstream in build_downstream_map(rivers).items()
            if downstream is None
        ]

        def compute_storage(flows: dict[int, float]) -> float:
            return sum(
                k
                * (x * sum(flows[r] for r in upstream[river]) + (1 - x) * flows[river])
                for river, (k, x) in parameters.items()
            )

        daily_balances = {}
        for time in self.hours:
            prev_q, q = q, {}
            balance = daily_balances.setdefault(
                time.date(), {"in": 0.0, "out": 0.0, "start": compute_storage(prev_q)}
            )
            for river in topological_order:
                k, x = parameters[river]
                d = 2 * k * (1 - x) + 3600
                cell_areas = self.pieces.get((vpu, river), ())
                lateral = (
                    sum(
                        self.depths[time].get(cell, 0) * area
                        for cell, area in cell_areas
                    )
                    / 3600
                )
                inflow, prev_inflow = (
                    sum(flows[r] for r in upstream[river]) + lateral
                    for flows in (q, prev_q)
                )
                q[river] = (
                    (3600 - 2 * k * x) * inflow
                    + (3600 + 2 * k * x) * prev_inflow
                    + (d - 7200) * prev_q[river]
                ) / d
                self.flows.append((river, time, vpu, q[river]))
                balance["in"] += 3600 * lateral
            balance["out"] += sum(
                1800 * (prev_q[river] + q[river]) for river in outlets
            )
            balance["end"] = compute_storage(q)
        self.balances += [
            (vpu, date, *balance.values()) for date, balance in daily_balances.items()
        ]

    def daily(self) -> list[tuple]:
        """Return the mean and last flow per river and day."""
        flows_by_day = defaultdict(list)
        for river, time, vpu, q in self.flows:
            flows_by_day[river, time.date(), vpu].append(q)
        return [
            (*key, sum(flows) / len(flows), flows[-1])
            for key, flows in flows_by_day.items()
        ]


def parse_wkb_polygons(wkb: bytes | None) -> list[list[list[Point]]] | None:
    """Return the non-empty polygons of a WKB geometry, or None if it cannot be parsed."""
    buffer = bytearray(wkb or b"")

    def read_values(fmt: str) -> tuple:
        values = struct.unpack_from(fmt, buffer)
        del buffer[: struct.calcsize(fmt)]
        return values

    def read_geometry() -> list:
        byte_order = "><"[read_values("B")[0]]
        geometry_type, count = read_values(f"{byte_order}II")
        if geometry_type == 6:
            return [polygon for _ in range(count) for polygon in read_geometry()]
        return [
            [
                [
                    read_values(f"{byte_order}dd")
                    for _ in range(*read_values(f"{byte_order}I"))
                ]
                for _ in range(count)
            ]
        ]

    try:
        return [polygon for polygon in read_geometry() if any(polygon)]
    except struct.error:
        return None


def ring_area(ring: list) -> Fraction:
    points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return abs(
        sum(
            x0 * y1 - x1 * y0
            for (x0, y0), (x1, y1) in zip(points, points[1:] + points[:1])
        )
    ) / Fraction(2)


def _clip_ring(ring: list, axis: int, lower_bound: int) -> list:
    """Clip a ring to the band between two adjacent grid lines (Sutherland-Hodgman)."""
    for line, side in ((lower_bound, 1), (lower_bound + 1, -1)):
        clipped = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            dist_a = side * (a[axis] - line)
            dist_b = side * (b[axis] - line)
            if dist_a >= 0:
                clipped.append(a)
            if dist_a * dist_b < 0:
                t = dist_a / (dist_a - dist_b)
                clipped.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        ring = clipped
    return ring


def rasterize_shape(wkb: bytes | None) -> set[tuple[int, int]]:
    """Return the pixels a geometry overlaps with non-zero area, clipping it to each in exact decimal arithmetic."""
    pixels = set()
    for polygon in parse_wkb_polygons(wkb) or []:
        rings = [
            [
                ((90 - Fraction(f"{y:.12f}")) * 20, (Fraction(f"{x:.12f}") + 180) * 20)
                for x, y in ring
            ]
            for ring in polygon
        ]
        for row in _grid_index_range(rings[0], 0, 3600):
            bands = [_clip_ring(ring, 0, row) for ring in rings]
            for col in _grid_index_range(bands[0], 1, 7200):
                exterior_area, *hole_areas = (
                    ring_area(_clip_ring(band, 1, col)) for band in bands
                )
                if exterior_area > sum(hole_areas):
                    pixels.add((row, col))
    return pixels


def _grid_index_range(ring: list, axis: int, size: int) -> range:
    coords = [point[axis] for point in ring] or [0]
    return range(max(0, math.floor(min(coords))), min(size, math.ceil(max(coords))))


def rasterize_basins(
    shapes: list[tuple], status_rows: list[dict]
) -> dict[tuple, tuple[int, int]]:
    """Return the basin and status class per month and pixel. Later basins in draw order overwrite earlier ones."""
    raster = {}
    for basin, _, wkb in sorted(shapes, key=lambda shape: (shape[1], shape[0])):
        pixels = rasterize_shape(wkb)
        for status in status_rows:
            if status["basin_id"] == basin:
                raster.update(
                    {
                        (status["month_start"], *pixel): (basin, status["status_class"])
                        for pixel in pixels
                    }
                )
    return raster


def compute_cell_fractions(wkb: bytes | None) -> dict[tuple[int, int], float]:
    """Return the fraction of each runoff cell a geometry covers, clipping it to each quadrant in exact arithmetic."""
    cell_fractions = defaultdict(Fraction)
    for polygon in parse_wkb_polygons(wkb) or []:
        for ring_index, points in enumerate(polygon):
            ring = [
                ((90 - Fraction(y)) * 8, (Fraction(x) + 180) * 8) for x, y in points
            ]
            for row in _grid_index_range(ring, 0, 1440):
                band = _clip_ring(ring, 0, row)
                for col in _grid_index_range(band, 1, 2880):
                    cell = (row + 1) // 2, (col + 1441) // 2 % 1440
                    cell_fractions[cell] += ring_area(_clip_ring(band, 1, col)) / (
                        -4 if ring_index else 4
                    )
    return {
        cell: float(fraction)
        for cell, fraction in cell_fractions.items()
        if fraction > 1e-9
    }


def find_drought_events(shapes: list[tuple], status_rows: list[dict]) -> list[tuple]:
    """Return drought events as the connected components of basin-months in the driest status class.

    Each component is found by breadth-first search from the earliest unvisited basin-month.
    """
    basin_pixels = defaultdict(
        set, {basin: rasterize_shape(wkb) for basin, _, wkb in shapes}
    )
    unvisited = {
        (row["month_start"], row["basin_id"])
        for row in status_rows
        if row["status_class"] == 1
    }
    events = []

    def are_adjacent(a: tuple, b: tuple) -> bool:
        gap_days = abs(a[0] - b[0]).days
        return (
            gap_days <= 31
            if a[1] == b[1]
            else not gap_days and not basin_pixels[a[1]].isdisjoint(basin_pixels[b[1]])
        )

    while unvisited:
        members, extents = [min(unvisited)], defaultdict(set)
        for member in members:
            unvisited.difference_update(members)
            members += [
                candidate for candidate in unvisited if are_adjacent(member, candidate)
            ]
            extents[member[0]] |= basin_pixels[member[1]]
        peak_month = max(sorted(extents), key=lambda month: len(extents[month]))
        events.append(
            (
                *members[0],
                max(extents),
                len({basin for _, basin in members}),
                len(members),
                peak_month,
                len(extents[peak_month]),
            )
        )
    return events
