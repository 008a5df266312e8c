"""Test timestamp parsing and format inference on synthetic strings."""

from datetime import datetime

from pyspark.sql.functions import col, lit

from bidlane.operators.time_formats import (
    parse_timestamp,
    time_formats,
    normalize_timestamps,
)
from bidlane.sources.scratch import create_small_dataframe

MARCH_7_TIMESTAMPS = {
    "14:05:09": [
        *(
            "2021-03-07 14:05:09",
            "2021-03-07T14:05:09.750-08:00",
            "2021-03-07T14:05:09,000000001Z",
        ),
        *(
            "2021/3/7 14:05:09 +0000",
            "03/07/2021 14:05:09",
            "3-7-2021 2:05:09 PM",
            "March 7, 2021 2:05:09pm UTC",
        ),
    ],
    "00:05:00": ["3.7.2021 12:05 AM", "7 Mar 2021 0:05", "07-MAR-2021 00:05"],
    "12:05:00": ["3/7/2021 12:05 PM"],
    "00:00:00": ["2021-03-07", "03/07/2021", "Mar 7 2021"],
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "TBD",
        "14:05:09",
        "2021-02-30",
        "13/07/2021",
        "03/07/21",
        "0000-03-07",
        "7 Mrz 2021",
        "2021-03-07 ",
    ),
    *(
        "2021-03-07 24:00:00",
        "2021-03-07 14:05:60",
        "3/7/2021 13:05 PM",
        "3/7/2021 0:05 AM",
        "2021-03-07\n14:05",
    ),
]


def test_supported_formats_parse_to_wall_clock_time(spark):
    expected = {
        text: f"2021-03-07 {time_of_day}"
        for time_of_day, texts in MARCH_7_TIMESTAMPS.items()
        for text in texts
    }
    # 02:30 on 14 March does not exist in time zones that start daylight saving time that day.
    expected |= dict.fromkeys(INVALID_TIMESTAMPS) | {
        "03/14/2021 02:30": "2021-03-14 02:30:00"
    }
    df = create_small_dataframe(spark, zip(expected), "text string")
    assert (
        dict(
            df.select(
                "text", parse_timestamp(col("text"), lit(False)).cast("string")
            ).collect()
        )
        == expected
    )


def test_format_is_inferred_by_majority_vote_per_file_and_column(spark):
    rows = [
        ("majority", "13/01/2021", "01/02/2021"),
        ("majority", "14/01/2021", "2021-05-05T10:00:00.5Z"),
        ("majority", "01/15/2021", None),
        ("majority", "01/02/2021", "TBD"),
        ("tie", "13/01/2021", None),
        ("tie", "01/13/2021", None),
        ("tie", "31/02/2021", None),
    ]
    raw_df = create_small_dataframe(spark, rows, "file_name string, a string, b string")
    formats_df = time_formats(raw_df, ["a", "b"])
    assert sorted(map(tuple, formats_df.collect())) == [
        (
            "majority",
            "a",
            2,
            1,
            "dmy",
            False,
            3,
            datetime(2021, 1, 13),
            datetime(2021, 2, 1),
            0,
            0,
            1,
        ),
        (
            "majority",
            "b",
            0,
            0,
            "mdy",
            True,
            2,
            datetime(2021, 1, 2),
            datetime(2021, 5, 5, 10),
            1,
            1,
            1,
        ),
        (
            "tie",
            "a",
            1,
            1,
            "mdy",
            True,
            1,
            datetime(2021, 1, 13),
            datetime(2021, 1, 13),
            0,
            0,
            2,
        ),
        ("tie", "b", 0, 0, None, False, 0, None, None, 0, 0, 0),
    ]
    normalized_df = normalize_timestamps(raw_df, formats_df, ["a", "b"]).filter(
        "file_name = 'majority'"
    )
    assert dict(normalized_df.select("a", "b").collect()) == {
        "2021-01-13 00:00:00": "2021-01-02 00:00:00",
        "2021-01-14 00:00:00": "2021-05-05 10:00:00",
        "01/15/2021": None,
        "2021-02-01 00:00:00": "TBD",
    }
