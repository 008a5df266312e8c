"""Holiday-aware working day and working hour calculations."""

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    floor,
    get,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from bidlane.functions.columns import (
    clamp,
    constant_array,
    null_as_false,
    without_codegen,
)
from bidlane.functions.times import EPOCH, epoch_seconds, is_weekday

NATIONAL = "US"
CALIFORNIA = "US-CA"

OPENING_SECOND = 8 * 3600
WORKING_SECONDS_PER_DAY = 10 * 3600

_SECONDS_PER_DAY = 24 * 3600
_REFERENCE_MONDAY = date(1970, 1, 5)


@dataclass(frozen=True)
class WorkCalendar:
    """Business calendar with working hours of 08:00 to 18:00, Monday to Friday, excluding `holidays`."""

    holidays: frozenset[date]

    @classmethod
    def from_table(cls, holidays_df: DataFrame, calendar_code: str) -> "WorkCalendar":
        """Load one calendar from the holiday table. Collects at most one entry per date, regardless of order volume."""
        dates_df = holidays_df.filter(col("calendar_code") == calendar_code).agg(
            collect_set("holiday_date")
        )
        return cls(frozenset(dates_df.first()[0]))

    def is_holiday(self, time: Column) -> Column:
        offsets = sorted(
            (holiday - _REFERENCE_MONDAY).days for holiday in self.holidays
        )
        return null_as_false(
            array_contains(constant_array(offsets, "int"), _day_number(time))
        )

    def is_working_day(self, time: Column) -> Column:
        return null_as_false(is_weekday(time)) & ~self.is_holiday(time)

    def working_hours_between(self, start: Column, end: Column) -> Column:
        """Return the whole working hours between two timestamps in either order, or null if either is null.

        Each timestamp is converted to cumulative working seconds, so the cost does not depend on the length
        of the interval.
        """
        hours = floor(
            F.abs(self._working_clock(end) - self._working_clock(start))
            / without_codegen(3600)
        )
        # This form lets Spark resolve null checks from the two timestamps instead of recomputing the hours.
        return when(start.isNotNull() & end.isNotNull(), zeroifnull(hours))

    def _working_clock(self, time: Column) -> Column:
        day = _day_number(time)
        weekday = pmod(day, 7)
        holidays_before = self._weekday_holidays_before(day)
        full_days = floor(day / 7) * 5 + least(weekday, lit(5)) - holidays_before
        is_workday = (weekday < 5) & (
            self._weekday_holidays_before(day + 1) == holidays_before
        )
        secs_today = clamp(
            pmod(epoch_seconds(time), _SECONDS_PER_DAY) - OPENING_SECOND,
            0,
            WORKING_SECONDS_PER_DAY,
        )
        return full_days * WORKING_SECONDS_PER_DAY + when(
            is_workday, secs_today
        ).otherwise(0)

    def _weekday_holidays_before(self, day: Column) -> Column:
        offsets = sorted(
            (holiday - _REFERENCE_MONDAY).days
            for holiday in self.holidays
            if holiday.weekday() < 5
        )
        if not offsets:
            return lit(0)
        cumulative_counts = [
            bisect_left(offsets, offset)
            for offset in range(offsets[0], offsets[-1] + 2)
        ]
        return get(
            constant_array(cumulative_counts, "int"),
            clamp(day - offsets[0], 0, len(cumulative_counts) - 1),
        )


def _day_number(time: Column) -> Column:
    """Return the number of days since `_REFERENCE_MONDAY`."""
    return (
        floor(epoch_seconds(time) / _SECONDS_PER_DAY).cast("int")
        - (_REFERENCE_MONDAY - EPOCH.date()).days
    )
