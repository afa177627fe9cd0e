"""A synthetic archive small enough to verify by hand, and a test harness for running jobs against it.

Two rivers have flows of 1 to 30 for each calendar month across the baseline years, so a single-river basin has
the thresholds 3.9, 8.25, 22.75 and 27.1. In 2020 their flows are constant at 4 and 32, and the runoff input
maintains that steady state.
"""

from datetime import date, datetime
from pathlib import Path

from riverledger.archive import Archive
from riverledger.plans import update
from tests import archives
from tests.archives import DAY, box_ring, hours, month_starts, polygon_wkb

FLOWS = {1: 4.0, 2: 32.0}
START = datetime(2020, 3, 31)
JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in range(1, 4))
GRADES = [
    (basin, month, q, grade)
    for month in (JANUARY, FEBRUARY, MARCH)
    for basin, q, grade in ((1, 4, 2), (2, 32, 5))
]
STORES = ("hourly_discharge", "daily_discharge", "monthly_discharge")


def make_runoff_rows(day_offset: int, n_days: int) -> list[tuple]:
    return [
        (5, time, 0.0, 0.0, 0.5, f"era5_{day_offset}.nc")
        for time in hours(START + day_offset * DAY, 24 * n_days)
    ]


def make_clean_archive(include_archived_values: bool = False) -> archives.Tables:
    time_axes = {
        "hourly": (hours(START - 2 * DAY, 48), 24),
        "daily": ([START - n * DAY for n in range(90, 0, -1)], 40),
        "monthly": (month_starts(1990, 2019), 348),
    }
    tables = {"published_series": []}
    for resolution, (steps, n_archived) in time_axes.items():
        flows = {
            river: [
                step.year - 1989.0 if resolution == "monthly" else q for step in steps
            ]
            for river, q in FLOWS.items()
        }
        tables[f"{resolution}_discharge"] = [
            (river, *point) for river in flows for point in zip(steps, flows[river])
        ]
        for river, values in flows.items():
            tables["published_series"] += [
                (
                    river,
                    resolution,
                    0,
                    steps[:n_archived],
                    values[:n_archived] if include_archived_values else None,
                ),
                (river, resolution, 1, steps[n_archived:], values[n_archived:]),
            ]
    return tables | {
        "runoff_files": [("era5_0.nc", START)],
        "runoff_grid": make_runoff_rows(0, 2),
        "river_network": [(river, river, 0, None, 3600.0, 0.25) for river in FLOWS],
        "grid_weights": [(river, river, 5, 7200 * q) for river, q in FLOWS.items()],
        "channel_states": [
            (river, "local", "202003302300", 0, q) for river, q in FLOWS.items()
        ],
        "basin_rivers": [(river, river) for river in FLOWS],
        "basin_shapes": [
            (river, 0, polygon_wkb(box_ring(river, 0, river + 0.05, 0.05)))
            for river in FLOWS
        ],
    }


class Site:
    """Test harness with an input data directory and a workspace for running jobs."""

    def __init__(self, spark, root_dir: Path):
        self.spark = spark
        self.data = root_dir / "data"
        self.work_dir = str(root_dir / "work")

    def land(self, **tables):
        archives.write(tables, self.data)

    def run(self, query=update.weekly_update_run, **options):
        return query(self.spark, str(self.data), self.work_dir, **options)

    @property
    def archive(self):
        return Archive(self.spark, str(self.data), self.work_dir)

    def findings(self, name):
        return self.archive.work.findings(name)
