"""Thresholds, classification and colours for the five-class status scale, from 1 (driest) to 5 (wettest)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percentiles that define the class boundaries, keyed by column name.
THRESHOLD_PERCENTILES = {"p10": 10, "p25": 25, "p75": 75, "p90": 90}

# Increment, in m3/s, used to keep consecutive thresholds strictly increasing.
THRESHOLD_REPAIR_STEP = 0.001

# Map colour for each status class.
STATUS_COLOURS = {1: "#cd233f", 2: "#ffa885", 3: "#e7e2bc", 4: "#8eceee", 5: "#2c7dcd"}
RGB_BANDS = ("red", "green", "blue")

SEVERELY_DRY = 1
BELOW_NORMAL = 2


def ensure_greater_than(threshold_col: str, previous_col: str) -> Column:
    """Return `threshold_col` if it exceeds `previous_col`, otherwise a value just above `previous_col`."""
    lower_bound = F.col(previous_col)
    return F.when(F.col(threshold_col) > lower_bound, F.col(threshold_col)).otherwise(
        lower_bound + THRESHOLD_REPAIR_STEP
    )


def status_class(flow_col: str = "q") -> Column:
    """Return the status class: 1 plus the number of thresholds the flow meets or exceeds. A null flow is class 1."""
    return F.expr(
        " + ".join(
            [
                "1",
                *(f"if({flow_col} >= {name}, 1, 0)" for name in THRESHOLD_PERCENTILES),
            ]
        )
    )
