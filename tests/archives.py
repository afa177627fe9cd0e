"""Builders for small test archives. All rows, file names and corrupt geometries are synthetic."""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riverledger.sources.inputs import SCHEMAS, clean_measures

NAN = math.nan
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Tables = dict[str, list[tuple]]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table. `schema` is an input table name or a DDL string."""
    fields = []
    for column in SCHEMAS.get(schema, schema).split(", "):
        name, dtype = column.split()
        fields.append(
            (
                name,
                (
                    pa.list_(_TYPES[dtype[6:-1]])
                    if dtype.startswith("array")
                    else _TYPES[dtype]
                ),
            )
        )
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return clean_measures(
        spark.createDataFrame(to_arrow_table(schema, rows), SCHEMAS.get(schema, schema))
    )


def write(tables: Tables, folder: Path) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_runoff_files(rows: list[tuple], folder: Path) -> str:
    """Write runoff rows to one Parquet file per `file_name`, dropping that column."""
    folder.mkdir(exist_ok=True)
    for name in {row[-1] for row in rows}:
        table = to_arrow_table(
            "runoff_grid", [row for row in rows if row[-1] == name]
        ).drop_columns("file_name")
        pq.write_table(table, folder / f"{quote(name, safe=' +[]')}.parquet")
    return str(folder)


def write_thresholds(rows: list[tuple], path: Path) -> str:
    pq.write_table(
        to_arrow_table(
            "month bigint, basin_id bigint, 0.1 double, 0.25 double, 0.75 double, 0.9 double",
            rows,
        ),
        path,
    )
    return str(path)


def write_outlines(rows: list[tuple], path: Path, **column_metadata: object) -> str:
    """Write basin IDs and geometries as GeoParquet, adding `column_metadata` to the geometry column's metadata."""
    geo = {
        "primary_column": "the.outline",
        "columns": {"the.outline": {"encoding": "WKB"} | column_metadata},
    }
    outlines = to_arrow_table("basin_id bigint, the.outline binary", rows)
    pq.write_table(outlines.replace_schema_metadata({"geo": json.dumps(geo)}), path)
    return str(path)


def read(folder: str | Path, *names: str) -> Tables:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        ]
        for name in names
    }


def hours(start: datetime, count: int) -> list[datetime]:
    return [start + n * HOUR for n in range(count)]


def month_starts(first_year: int, last_year: int) -> list[datetime]:
    return [
        datetime(year, month, 1)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]


def polygon_wkb(*rings: list[tuple[float, float]], order: str = "<") -> bytes:
    """Encode open rings as a WKB Polygon, closing each ring."""
    wkb = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    for ring in rings:
        closed = [*ring, *ring[:1]]
        wkb += struct.pack(
            f"{order}I{2 * len(closed)}d",
            len(closed),
            *(coord for point in closed for coord in point),
        )
    return wkb


def multipolygon_wkb(*polygons: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def box_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def random_star_ring(
    rng: random.Random, lon: float, lat: float, min_radius: float, max_radius: float
) -> list[tuple[float, float]]:
    """Generate a random star-shaped ring around a centre point, with no self-intersections."""
    num_vertices = rng.randint(8, 14)
    radii = [rng.uniform(min_radius, max_radius) for _ in range(num_vertices)]
    angles = [math.tau * n / num_vertices for n in range(num_vertices)]
    return [
        (lon + r * math.cos(a), lat + r * math.sin(a)) for r, a in zip(radii, angles)
    ][:: rng.choice((1, -1))]


def random_river_network(
    rng: random.Random, vpu: int, size: int, reach: int, outlets: float = 0.03
) -> list[tuple]:
    """Generate the network rows of one region.

    Each non-outlet river drains into one of the previous `reach` rivers, so a small `reach` gives a deep network.
    """
    ids = rng.sample(range(vpu * 100_000, (vpu + 1) * 100_000), size)
    rows = []
    for n, (river, ordinal) in enumerate(zip(ids, rng.sample(range(size), size))):
        downstream = (
            rng.choice(ids[max(0, n - reach) : n])
            if n and rng.random() > outlets
            else rng.choice((None, -1, 7))
        )
        rows.append(
            (
                river,
                vpu,
                ordinal,
                downstream,
                rng.uniform(600, 30_000),
                rng.choice((0.0, 0.1, 0.25, 0.5)),
            )
        )
    return rows


def generate_dirty_archive(
    seed: int, high_water: datetime = datetime(2020, 3, 28, 23)
) -> Tables:
    """Generate a full archive with every kind of data quality issue.

    Runoff is complete through the end of March 2020 and incomplete after that.
    """
    rng = random.Random(seed)

    def random_value(scale: float, dirty_rate: float = 0.04) -> float | None:
        # Multiples of 1/8 sum exactly in floating point, so flows can tie with each other and with thresholds.
        if rng.random() < dirty_rate:
            return rng.choice((None, NAN, 0.0, -0.125))
        return rng.randint(0, 40) * scale / 8

    def add_duplicates(rows: list[tuple], drop_rate: float = 0.0) -> list[tuple]:
        rows = [row for row in rows if rng.random() >= drop_rate]
        rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
        return rows

    network = (
        random_river_network(rng, 1, 12, reach=2)
        + random_river_network(rng, 2, 4, reach=4)
        + random_river_network(rng, 10, 1, reach=1)
    )
    vpu_by_river = {river: vpu for river, vpu, *_ in network}
    rivers = list(vpu_by_river)
    network += [
        (31, 3, 0, 32, 900.0, 0.2),
        (32, 3, 1, 31, 900.0, 0.2),
        (33, 3, 2, 31, 900.0, 0.2),
        (34, 3, 3, rivers[0], 900.0, 0.2),
        (35, 3, 4, 35, 900.0, 0.2),
        (41, 4, 0, None, NAN, 0.2),
        (42, 4, 1, 41, 900.0, None),
        (51, 5, 0, None, 900.0, 0.2),
        (2**40, 6, 0, None, 900.0, 0.2),
        (-62, 6, 1, 2**40, 900.0, 0.2),
        (81, 8, 0, None, 900.0, 0.2),
    ]
    cells = list(range(500, 506))
    weights = [
        (
            river,
            vpu,
            rng.choice([*cells, 999]),
            rng.choice((None, NAN)) if rng.random() < 0.1 else rng.uniform(1e5, 1e8),
        )
        for river, vpu, *_ in network
        for _ in range(rng.randint(1, 3))
        if vpu != 5 and river != rivers[3]
    ] + [(777, 1, 500, 1e6), (rivers[0], 2, 501, 1e6), (778, 77, 502, 0.0)]

    token = f"{high_water:%Y%m%d%H%M}"
    sites_by_vpu = {1: ("local", "published"), 2: ("local",), 8: ("Local",)}
    states = [(99, "local", token, 0, 1.0)]
    for _, vpu, ordinal, *_ in network:
        for site in sites_by_vpu.get(vpu, ("published",)):
            states.append(
                (
                    vpu,
                    site,
                    token,
                    ordinal,
                    NAN if (vpu, ordinal) == (6, 1) else rng.randint(-8, 80) / 8,
                )
            )
        for other_token in (
            f"{high_water - 7 * DAY:%Y%m%d%H%M}",
            "202003080230",
            "202002300000",
            f"{token}_old",
            "",
            "a/b",
        ):
            for site in rng.sample(
                ("local", "published"), rng.randint(0, 2) if vpu < 3 else 0
            ):
                states.append(
                    (vpu, site, other_token, ordinal, random_value(1, dirty_rate=0.3))
                )

    start = high_water + HOUR
    days = [
        datetime.combine(start.date(), datetime.min.time()) + n * DAY for n in range(9)
    ]
    file_spans = {
        "old.nc": (days[0] - DAY, 24),
        "part2.nc": (start, 48 - start.hour + 7),
        "part3.nc": (days[2], 5),
        "part9.nc": (days[2], 48),
        "part10.nc": (days[4], 24),
        "part11.nc": (days[5], 24),
        "part12.nc": (days[5], 48),
    }
    dirty_rates = {"part3.nc": 0.2, "part11.nc": 0.2, "part12.nc": 0.05}
    runoff = [
        (
            cell,
            time,
            10 + cell % 3 / 4,
            359.5 + cell % 2 / 4,
            random_value(2**-14, dirty_rates.get(name, 0)),
            f"era5_{name}",
        )
        for name, (first_hour, num_hours) in file_spans.items()
        for time in hours(first_hour, num_hours)
        for cell in cells
        if rng.random() >= dirty_rates.get(name, 0)
    ]
    file_spans["part2.nc"] = (start, 48 - start.hour)
    file_spans["part3.nc"] = (days[0] - 5 * HOUR, 5)
    staged = [
        (
            vpu_by_river[river],
            f"Q_{name}",
            river,
            time,
            random_value(1.25, dirty_rates.get(name, 0)),
            days[8] + (vpu_by_river[river] + num_hours) * HOUR,
        )
        for name, (first_hour, num_hours) in file_spans.items()
        for time in hours(first_hour, num_hours)
        for river in rivers
        if rng.random() >= dirty_rates.get(name, 0) / 4
    ] + [(55, "redo 01.nc", 555, time, 1.0, days[8]) for time in hours(days[1], 24)]

    scales = {river: rng.choice((0, 1, 1, 1, 16, 2**-12)) for river in rivers}
    last_day = datetime.combine(high_water.date(), datetime.min.time())
    time_axes = {
        "hourly": hours(high_water - 59 * HOUR, 60),
        "daily": [last_day - n * DAY for n in range(125, -1, -1) if n != 40],
        "monthly": [
            *month_starts(1989, 1990),
            *month_starts(2001, 2019)[:-2],
            datetime(2020, 1, 1),
        ],
    }
    discharge_tables = {
        name: [
            (river, time, random_value(scales[river], 0.02))
            for river in rivers
            for time in axis[river % 3 * 5 :]
        ]
        for name, axis in time_axes.items()
    }
    published = [
        (12345, "hourly", 1, [], []),
        (rivers[0], "Daily ", 1, [last_day], [1.0]),
    ]
    for name, rows in discharge_tables.items():
        for river in rivers[1:]:
            steps = [
                (time, q if rng.random() > 0.03 else random_value(1, 0.3))
                for r, time, q in rows
                if r == river
            ][:-1]
            for chunk_index, chunk in enumerate(
                (steps[:-30], steps[-30:-10], steps[-10:][::-1])
            ):
                values = [q for _, q in chunk]
                values = rng.choice(
                    (values, values, values, values[:4], None, [*values, 9.0])
                )
                published.append(
                    (river, name, chunk_index, [time for time, _ in chunk], values)
                )

    basin_rivers = [
        (basin, river)
        for basin in range(1, 8)
        for river in rng.choices([*rivers, 31, 41, 42, 404], k=basin)
    ]
    shapes = [
        (
            basin,
            basin % 3,
            polygon_wkb(
                random_star_ring(rng, 25.5 + basin / 10, 13.2, 0.15, 0.3),
                order=rng.choice("<>"),
            ),
        )
        for basin in (1, 2, 3, 4, 9)
    ] + [
        (
            5,
            1,
            multipolygon_wkb(
                polygon_wkb(random_star_ring(rng, 180, -89.9, 0.1, 0.3)),
                polygon_wkb(random_star_ring(rng, -180, 0, 0.1, 0.3)),
            ),
        ),
        (6, 1, polygon_wkb(box_ring(0, 0, 1, 1))[:-3]),
        (10, 1, None),
    ]
    runoff_files = [
        (f"era5_{name}", days[8] + rng.randint(0, 3) * DAY)
        for name in [*list(file_spans)[1:], "empty.nc"]
    ]
    return {
        "runoff_files": runoff_files,
        "runoff_grid": add_duplicates(runoff),
        "river_network": network,
        "grid_weights": add_duplicates(weights),
        "channel_states": states,
        "staged_discharge": add_duplicates(staged),
        **{
            f"{name}_discharge": add_duplicates(rows, drop_rate=0.01)
            for name, rows in discharge_tables.items()
        },
        "published_series": published,
        "basin_rivers": [*basin_rivers, (8, 404)],
        "basin_shapes": shapes,
    }
