"""Calendar arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)
TIME_TOKEN_FORMAT = "%Y%m%d%H%M"

# The 30-year climatological baseline period. Both dates are inclusive.
BASELINE_START = date(1990, 1, 1)
BASELINE_END = date(2019, 12, 31)


def timestamp_ntz_lit(value: date | datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would interpret a datetime in the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def start_of_day(date_col: str) -> Column:
    """Convert a date column to a timestamp at 00:00."""
    return F.col(date_col).cast("timestamp_ntz")


def month_of(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time, "month")


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in the month that contains `day`."""
    return F.dayofmonth(F.last_day(day))


def is_within_days(time: str, first_day: date, last_day: date) -> Column:
    """Check that `time` falls from `first_day` to `last_day` inclusive, as a range that allows predicate pushdown."""
    return (F.col(time) >= timestamp_ntz_lit(first_day)) & (
        F.col(time) < timestamp_ntz_lit(last_day + ONE_DAY)
    )


def format_time_token(timestamp: datetime) -> str:
    """Format a Python datetime in the same way as `to_time_token`."""
    return timestamp.strftime(TIME_TOKEN_FORMAT)


def to_time_token(time: Column | str) -> Column:
    """Format a timestamp as `yyyyMMddHHmm`, the token that identifies a routing snapshot."""
    hhmm = (F.hour(time) * 100 + F.minute(time)).cast("string")
    return F.concat(F.date_format(F.to_date(time), "yyyyMMdd"), F.lpad(hhmm, 4, "0"))


def parse_time_token(token_col: str) -> Column:
    """Parse a snapshot token into a timestamp. Returns null unless it is twelve ASCII digits and a valid time."""
    field_spans = (1, 4), (5, 2), (7, 2), (9, 2), (11, 2)
    fields = [
        F.substring(token_col, start, length).try_cast("int")
        for start, length in field_spans
    ]
    return F.when(
        F.col(token_col).rlike(r"\A(?!0000)[0-9]{12}\z"),
        F.try_make_timestamp_ntz(*fields, F.lit(0)),
    )


@dataclass(frozen=True)
class Cadence:
    """The time resolution of a store, and how its time steps group into the next coarser calendar period."""

    name: str
    unit: str
    width: int
    """Maximum number of time steps per period."""
    period: Callable[[Column | str], Column]
    """Maps a timestamp to the first day of its period."""
    slot: Callable[[Column | str], Column]
    """Maps a timestamp to its zero-based index within its period."""
    number: Callable[[Column | str], Column]
    """Maps a timestamp to a sequence number that increases by one per time step."""

    def shift(self, time: Column | str, steps: Column | int) -> Column:
        """Shift `time` forward by `steps` time steps."""
        return F.timestamp_add(self.unit, F.lit(steps), time)


def _epoch_day(time: Column | str) -> Column:
    return F.unix_date(F.to_date(time)).cast("long")


HOURLY = Cadence(
    name="hourly",
    unit="HOUR",
    width=24,
    period=F.to_date,
    slot=F.hour,
    number=lambda time: _epoch_day(time) * 24 + F.hour(time),
)
DAILY = Cadence(
    name="daily",
    unit="DAY",
    width=31,
    period=month_of,
    slot=lambda time: F.dayofmonth(time) - 1,
    number=_epoch_day,
)
MONTHLY = Cadence(
    name="monthly",
    unit="MONTH",
    width=12,
    period=lambda time: F.trunc(time, "year"),
    slot=lambda time: F.month(time) - 1,
    number=lambda time: F.year(time).cast("long") * 12 + F.month(time),
)
CADENCES = (HOURLY, DAILY, MONTHLY)
