"""Naming conventions and processing order for runoff and discharge files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The names of a runoff file and its routed discharge file differ only in these prefixes.
RUNOFF_PREFIX = "era5_"
DISCHARGE_PREFIX = "Q_"


def runoff_file_name(first_day: Column | str, last_day: Column | str) -> Column:
    """Build the file name `era5_YYYYMMDD-YYYYMMDD.nc` for a date range."""
    days = (F.date_format(day, "yyyyMMdd") for day in (first_day, last_day))
    return F.format_string(f"{RUNOFF_PREFIX}%s-%s.nc", *days)


def to_discharge_file_name(runoff_file: str) -> Column:
    """Convert a runoff file name to the name of its routed discharge file."""
    return F.regexp_replace(runoff_file, f"^{RUNOFF_PREFIX}", DISCHARGE_PREFIX)


def to_runoff_file_name(discharge_file: str) -> Column:
    """Convert a discharge file name to its source runoff file name, or null if it lacks the discharge prefix."""
    renamed = F.regexp_replace(discharge_file, f"^{DISCHARGE_PREFIX}", RUNOFF_PREFIX)
    return F.when(F.col(discharge_file).startswith(DISCHARGE_PREFIX), renamed)


def url_decode_name(name: Column) -> Column:
    """Decode percent escapes in a file or directory name. Malformed names are returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def natural_sort_key(name_col: str) -> Column:
    """Build a sort key that compares digit sequences numerically, so that `redo2` precedes `redo10`.

    Numbers are compared by their count of significant digits and then as text, so they can be of any
    length. Names that differ only in leading zeros fall back to code point order.
    """

    def segment_key(segment: Column) -> Column:
        number = F.regexp_extract(segment, r"0*([0-9]+)", 1)
        return F.struct(
            F.regexp_extract(segment, "[^0-9]*", 0), F.length(number), number
        )

    segments = F.regexp_extract_all(name_col, F.lit("[^0-9]*[0-9]+|[^0-9]+"), 0)
    return F.struct(F.transform(segments, segment_key), F.col(name_col))
