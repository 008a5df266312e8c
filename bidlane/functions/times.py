"""Arithmetic on `timestamp_ntz` columns, independent of the session time zone and daylight saving time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    weekday,
    weekofyear,
)

EPOCH = datetime(1970, 1, 1)

DATE_PARTS = ("month", "day", "weekday", "week")
CLOCK_PARTS = ("weekday", "month", "hour")

_EXTRACTORS = {
    "month": month,
    "day": dayofmonth,
    "weekday": weekday,
    "week": weekofyear,
    "hour": hour,
}


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, rounded down, so that -30 minutes gives -1."""
    return floor((end - start).cast("long") / 3600)


def epoch_seconds(time: Column) -> Column:
    return (time - timestamp_ntz_literal(EPOCH)).cast("long")


def period_number(time: Column, period_days: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_date(time.cast("date")) / period_days)


def time_parts(time: Column, prefix: str, parts: Sequence[str]) -> dict[str, Column]:
    """Build `<prefix>_<part>` columns for any of month, day of month, weekday (Monday is 0), ISO week and hour."""
    return {f"{prefix}_{part}": _EXTRACTORS[part](time) for part in parts}


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate to the hour without `date_trunc`, which converts through the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would interpret the datetime in the system time zone."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def is_weekday(time: Column) -> Column:
    return weekday(time) < 5


def in_business_hours(time: Column, first_hour: int = 8, last_hour: int = 18) -> Column:
    """Check for Monday to Friday (even on holidays) from `first_hour` to the end of `last_hour`; false for null."""
    return (
        time.isNotNull() & is_weekday(time) & hour(time).between(first_hour, last_hour)
    )
