import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col

from bidlane.functions import geometry, parsing, times
from bidlane.functions.freight import feet_bin
from bidlane.functions.work_calendar import WorkCalendar
from bidlane.sources.scratch import create_small_dataframe


def apply(spark, function, data_type: str, *columns: list) -> list:
    """Apply a column function to input columns of the given type and collect the results."""
    df = create_small_dataframe(
        spark,
        zip(*columns),
        ", ".join(f"c{i} {data_type}" for i in range(len(columns))),
    )
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


def check(spark, function, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, function, data_type, list(cases)))) == cases


def test_parse_time_requires_exact_format_and_valid_timestamp(spark):
    invalid = [
        None,
        "",
        "2021-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2021-03-05 24:00:00",
        "2021-03-05",
    ]
    invalid += [
        "2021-3-5 10:00:00",
        " 2021-03-05 10:00:00",
        "2021-03-05 10:00:00\n",
        "2021-03-05 10:00:00.5",
    ]
    dst_gap_case = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    check(spark, parsing.parse_time, "string", dict.fromkeys(invalid) | dst_gap_case)


def test_parse_time_accepts_additional_formats(spark):
    cases = {
        "03/14/2021 02:30": datetime(2021, 3, 14, 2, 30),
        "2021-03-05 11:00:00": datetime(2021, 3, 5, 11),
    }
    cases |= {"02/30/2021 10:00": None, "soon": None}
    check(
        spark,
        lambda text: parsing.parse_time(text, ["MM/dd/yyyy HH:mm"]),
        "string",
        cases,
    )


def test_extracts_quoted_references(spark):
    cases = {
        '[\n  "a",\n  "a"\n]': ["a", "a"],
        "[]": [],
        '["", " b", "c': ["", " b"],
        "[null]": [],
        None: None,
    }
    check(spark, parsing.references, "string", cases)


def test_parses_numbers_and_flags(spark):
    numbers = {
        "12": 12.0,
        "-0.5": -0.5,
        "1e3": None,
        "$1,000": None,
        "1..2": None,
        " 1": None,
        "NaN": None,
    }
    check(spark, parsing.parse_number, "string", numbers)
    check(
        spark,
        parsing.parse_flag,
        "string",
        {"TRUE": True, "false": False, "t": None, "1": None, None: None},
    )
    assert apply(
        spark, parsing.finite, "double", [1.5, math.nan, math.inf, -math.inf, None]
    ) == [1.5, *[None] * 4]


def test_hours_are_floored_in_wall_clock_time(spark):
    start = datetime(2021, 3, 14, 1, 30)
    ends = [start + timedelta(minutes=minutes) for minutes in (-30, 0, 59, 60, 180)]
    assert apply(
        spark, times.hours_between, "timestamp_ntz", [start] * 6, [*ends, None]
    ) == [-1, 0, 0, 1, 3, None]
    check(
        spark,
        times.hour_start,
        "timestamp_ntz",
        {datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2)},
    )


def test_date_parts_use_iso_weeks_that_start_on_monday(spark):
    def extract_date_parts(timestamp):
        return array(*times.time_parts(timestamp, "any", times.DATE_PARTS).values())

    check(
        spark,
        extract_date_parts,
        "timestamp_ntz",
        {datetime(2021, 1, 3): [1, 3, 6, 53], datetime(2021, 1, 4): [1, 4, 0, 1]},
    )


def test_business_hours_include_all_of_hour_18(spark):
    friday = datetime(2021, 3, 5)
    cases = {
        friday + timedelta(hours=hours): expected
        for hours, expected in [(7.99, False), (8, True), (18.99, True)]
    }
    cases |= {
        friday + timedelta(hours=19): False,
        friday + timedelta(hours=36): False,
        None: False,
    }
    check(spark, times.in_business_hours, "timestamp_ntz", cases)


@pytest.mark.parametrize(
    "holidays",
    [[], [date(1969, 12, 25), date(1970, 1, 1), date(1970, 1, 2), date(1970, 1, 10)]],
)
def test_working_hours_match_brute_force(spark, holidays):
    def brute_force_hours(start: datetime, end: datetime) -> int:
        timestamps = (
            min(start, end) + interval * step
            for step in range(abs(end - start) // interval)
        )
        return (
            sum(
                ts.weekday() < 5 and ts.date() not in holidays and 8 <= ts.hour < 18
                for ts in timestamps
            )
            // 4
        )

    rng = random.Random(1)
    interval = timedelta(minutes=15)
    starts, ends = (
        [datetime(1969, 12, 10) + interval * rng.randrange(4500) for _ in range(300)]
        for _ in range(2)
    )
    working_hours = WorkCalendar(frozenset(holidays)).working_hours_between
    assert apply(spark, working_hours, "timestamp_ntz", starts, ends) == list(
        map(brute_force_hours, starts, ends)
    )
    assert apply(
        spark, working_hours, "timestamp_ntz", [None, starts[0]], [ends[0], None]
    ) == [None, None]


def test_working_time_is_summed_with_second_precision(spark):
    starts = [datetime(2021, 3, 5, 17, 30), datetime(2021, 3, 5, 17, 30, 1)]
    working_hours = WorkCalendar(frozenset()).working_hours_between
    assert apply(
        spark, working_hours, "timestamp_ntz", starts, [datetime(2021, 3, 8, 8, 30)] * 2
    ) == [1, 0]


def test_world_mercator(spark):
    assert apply(spark, geometry.mercator_y, "double", [0.0, 45.0]) == pytest.approx(
        [0, 5_591_295.92], abs=0.01
    )
    assert apply(spark, geometry.mercator_x, "double", [-180.0]) == pytest.approx(
        [-20_037_508.34], abs=0.01
    )


def test_postal_prefixes(spark):
    check(
        spark,
        geometry.zone_code,
        "string",
        {"21": "021", " 606 ": "606", "M1K": None, "6061": None, "": None},
    )
    check(
        spark,
        geometry.is_us_prefix,
        "string",
        {"21": True, " 606": False, "M1K": False, "": False},
    )


def test_coordinates_are_rounded_half_to_even(spark):
    check(
        spark, geometry.round_coordinate, "double", {0.25: 0.2, 0.75: 0.8, -1.26: -1.3}
    )


def test_lane_codes_stay_distinct_beyond_ten_regions(spark):
    assert apply(
        spark, lambda *regions: geometry.lane_code(*regions, 4), "int", [3], [2]
    ) == [32]
    assert apply(
        spark, lambda *regions: geometry.lane_code(*regions, 12), "int", [0, 1], [10, 0]
    ) == [10, 12]


def test_feet_bins(spark):
    lengths = create_small_dataframe(
        spark, zip([0.0, 4.5, 5.0, -0.5, None]), "feet double"
    )
    assert [row.feet_bin for row in lengths.select(feet_bin()).collect()] == [
        0,
        0,
        5,
        -5,
        None,
    ]
