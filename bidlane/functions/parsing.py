"""Parsers for raw strings and numbers. Invalid input yields null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    try_to_timestamp,
    unix_seconds,
    when,
)

from bidlane.functions.times import EPOCH, timestamp_ntz_literal

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"
_VOTES_PATTERN = r"\A\[(\d{1,9}), (\d{1,9})\]\z"

# Common timestamp formats, each with a strict regex because Spark's parser ignores case and padding.
TIMESTAMP_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "yyyy-MM-dd'T'HH:mm:ss": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d",
    "yyyy/MM/dd HH:mm:ss": r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d",
    "M/d/yyyy h:mm:ss a": r"[1-9]\d?/[1-9]\d?/\d{4} [1-9]\d?:\d\d:\d\d [AP]M",
    "d MMM yyyy HH:mm": r"[1-9]\d? [A-Z][a-z][a-z] \d{4} \d\d:\d\d",
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
}


def parse_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a `timestamp_ntz` from strict `yyyy-MM-dd HH:mm:ss`, falling back to `other_formats`."""
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return coalesce(parsed, *(_parse_with_format(text, fmt) for fmt in other_formats))


def parse_multi_format_timestamp(text: Column) -> tuple[Column, Column]:
    """Return the matching format's index in `TIMESTAMP_FORMATS` and the `timestamp_ntz`; both are null if invalid."""
    matches = [
        text.rlike(rf"\A(?!.*0000){pattern}\z")
        for pattern in TIMESTAMP_FORMATS.values()
    ]
    parsed = coalesce(
        *(
            when(match, _parse_with_format(text, fmt))
            for match, fmt in zip(matches, TIMESTAMP_FORMATS)
        )
    )
    return (
        when(
            parsed.isNotNull(),
            coalesce(*(when(match, i) for i, match in enumerate(matches))),
        ),
        parsed,
    )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal as a double, rejecting exponents, separators, currency signs and padding."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Parse `True` or `False` as a boolean, ignoring case."""
    lowercased = lower(text)
    return when(lowercased.isin("true", "false"), lowercased == "true")


def finite(number: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above all numbers, so it would otherwise pass filters."""
    return when(F.abs(number) < float("inf"), number)


def references(reference_number: Column) -> Column:
    """Extract the double-quoted order references from a list serialized as a string."""
    return regexp_extract_all(reference_number, lit('"([^"]*)"'), 1)


def parse_trailing_year(text: Column) -> Column:
    """Extract the four-digit year from the end of a date string."""
    return regexp_extract(text, r"(\d{4})\z", 1).try_cast("int")


def parse_vote_counts(text: Column) -> tuple[Column, Column]:
    """Parse the helpful and total vote counts from the exact format `[helpful, total]`."""
    return regexp_extract(text, _VOTES_PATTERN, 1).try_cast("int"), regexp_extract(
        text, _VOTES_PATTERN, 2
    ).try_cast("int")


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse a `timestamp_ntz`. `try_to_timestamp` only returns instants, so parse as UTC to avoid DST shifts."""
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
    return timestamp_ntz_literal(EPOCH) + make_dt_interval(secs=unix_seconds(instant))
