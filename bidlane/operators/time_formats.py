"""Infer undeclared timestamp formats by majority vote over each column of each file.

Dates with the year first or with an English month name are unambiguous. `03/07/2021`, also with dots or hyphens, can
be day-first or month-first. Values that are valid in only one order count as votes for it, and the majority order
applies to the whole column in that file. A tie defaults to month-first and flags the column as ambiguous.

The date may be followed by a 24-hour or 12-hour time, with or without seconds. Fractional seconds and UTC offsets are
dropped, so every timestamp keeps its local wall-clock time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    transform,
    translate,
    when,
    zeroifnull,
)

from bidlane.operators.joins import skew_safe_join

_MONTHS = "january february march april may june july august september october november december".split()

_YEAR_FIRST = r"\A(\d{4})[-/.](\d\d?)[-/.](\d\d?)\z"
_YEAR_LAST = r"\A(\d\d?)[-/.](\d\d?)[-/.](\d{4})\z"
_NAMED_MONTH = r"\A(?:\d\d?[ -][a-z]+[ -]|[a-z]+ \d\d?,? )\d{4}\z"
# Capture groups: date, hour, minute, second, fractional seconds, AM/PM marker and UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(.*?)(?:[t ](\d\d?):([0-5]\d)(?::([0-5]\d)([.,]\d+)?)?"
    r"(?: ?([ap])m)?( ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?))?)?\z"
)


def time_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the format per `file_name` and `column_name`, using one partial aggregation to handle files of any size.

    Each row has `day_votes`, `month_votes`, the `date_order` (`dmy` or `mdy`; null if no date needs one) and whether it
    is `ambiguous`. `time_count`, `first_at` and `last_at` summarize the timestamps parsed in that order. The last three
    columns count the values that have fractional seconds, have a UTC offset, or cannot be parsed.
    """
    unpivoted_df = df.unpivot("file_name", list(columns), "column_name", "text")
    text = col("text")
    dmy_ts = col("by_day")
    mdy_ts = col("by_month")
    parsed_df = unpivoted_df.withColumns(
        {
            "by_day": parse_timestamp(text, lit(True)),
            "by_month": parse_timestamp(text, lit(False)),
        }
    )
    day_votes = count_if(dmy_ts.isNotNull() & mdy_ts.isNull())
    month_votes = count_if(mdy_ts.isNotNull() & dmy_ts.isNull())
    is_day_first = day_votes > month_votes
    needs_order = count_if(_part(text, 1).rlike(_YEAR_LAST)) > 0

    def aggregate_inferred(agg_func) -> Column:
        return when(is_day_first, agg_func(dmy_ts)).otherwise(agg_func(mdy_ts))

    return parsed_df.groupBy("file_name", "column_name").agg(
        day_votes.alias("day_votes"),
        month_votes.alias("month_votes"),
        when(is_day_first, "dmy").when(needs_order, "mdy").alias("date_order"),
        (needs_order & (day_votes == month_votes)).alias("ambiguous"),
        aggregate_inferred(count).alias("time_count"),
        aggregate_inferred(F.min).alias("first_at"),
        aggregate_inferred(F.max).alias("last_at"),
        count_if(_part(text, 5) != "").alias("fraction_count"),
        count_if(_part(text, 7) != "").alias("offset_count"),
        (count(text) - aggregate_inferred(count)).alias("unreadable_count"),
    )


def normalize_timestamps(
    df: DataFrame, formats_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rewrite `columns` as `yyyy-MM-dd HH:mm:ss` using each file's `time_formats`, keeping unparseable values as is."""
    day_first_by_file = formats_df.filter(col("date_order") == "dmy").groupBy(
        "file_name"
    )
    joined_df = skew_safe_join(
        df,
        day_first_by_file.agg(collect_set("column_name").alias("_dmy")),
        ["file_name"],
        "left",
    )
    timestamps = {
        name: parse_timestamp(col(name), array_contains("_dmy", name))
        for name in columns
    }
    normalized_df = joined_df.withColumns(
        {name: coalesce(ts.cast("string"), name) for name, ts in timestamps.items()}
    )
    return normalized_df.select(df.columns)


def parse_timestamp(text: Column, is_day_first: Column) -> Column:
    """Parse a string in any supported format as a wall-clock timestamp; return null if unrecognized or invalid."""

    def build_timestamp(parts: Column) -> Column:
        hour, minute, second = (
            zeroifnull(parts[index].try_cast("int")) for index in (1, 2, 3)
        )
        hour_24 = when(
            hour.between(1, 12), hour % 12 + when(parts[4] == "p", 12).otherwise(0)
        )
        time_str = concat_ws(
            ":", coalesce(when(parts[4] == "", hour), hour_24, lit(24)), minute, second
        )
        timestamp_str = concat(
            _normalize_date(parts[0], is_day_first), lit(" "), time_str
        )
        return when(~parts[0].contains("0000"), timestamp_str.try_cast("timestamp_ntz"))

    # Passing the parts to a higher-order function extracts them only once, however often they are referenced.
    return transform(
        array(array(*(_part(text, index) for index in (1, 2, 3, 4, 6)))),
        build_timestamp,
    )[0]


def _part(text: Column, group_index: int) -> Column:
    return regexp_extract(lower(text), _TIMESTAMP_PATTERN, group_index)


def _normalize_date(date_str: Column, is_day_first: Column) -> Column:
    month_names = lit(_MONTHS + [name[:3] for name in _MONTHS])
    month = (
        array_position(month_names, regexp_extract(date_str, "[a-z]+", 0)) - 1
    ) % 12 + 1
    named_month_date = concat_ws(
        "-", right(date_str, lit(4)), month, regexp_extract(date_str, r"\d+", 0)
    )
    replacement = when(is_day_first, "$3-$2-$1").otherwise("$3-$1-$2")
    return (
        when(date_str.rlike(_YEAR_FIRST), translate(date_str, "/.", "--"))
        .when(
            date_str.rlike(_YEAR_LAST),
            regexp_replace(date_str, lit(_YEAR_LAST), replacement),
        )
        .when(date_str.rlike(_NAMED_MONTH), named_month_date)
    )
