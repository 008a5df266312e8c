"""Feature tables: strictly filtered lines for the offer models, and imputed lines for the cost models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bidlane.functions.columns import all_not_null
from bidlane.functions.freight import is_ftl_offer
from bidlane.functions.times import (
    CLOCK_PARTS,
    DATE_PARTS,
    in_business_hours,
    time_parts,
)
from bidlane.functions.work_calendar import WorkCalendar
from bidlane.operators.geography import with_coordinates
from bidlane.operators.lines import (
    is_complete,
    prorate,
    prorate_bucketed,
    source_file_columns,
    filter_on_time,
)
from bidlane.sources.buckets import Buckets

LINE_TIMES = {"order": "ordered_at", "deadline": "deadline_at", "offer": "created_at"}
DATE_COLUMNS = tuple(f"{prefix}_{part}" for prefix in LINE_TIMES for part in DATE_PARTS)
CLOCK_COLUMNS = tuple(
    f"{prefix}_{part}" for prefix in ("order", "pickup") for part in CLOCK_PARTS
)
COORDINATES = ("origin_x", "origin_y", "destination_x", "destination_y")
ZONES = ("origin_zone", "destination_zone")
ORDER_OPTIONS = (
    "fd_enabled",
    "exclusive_use_requested",
    "hazardous",
    "reefer_allowed",
    "straight_truck_allowed",
    "load_to_ride_requested",
)

_DERIVED_FLAGS = ("deadline_on_weekday", "offer_is_ftl", "estimated_mode_is_ftl")

CLEAN_COLUMNS = (
    *("order_ref", "carrier_id", "created_at", "ordered_at", "deadline_at"),
    *(
        "rate",
        "miles",
        "feet",
        "load_bar_count",
        "estimated_cost",
        "given_hours",
        "remaining_hours",
    ),
    *COORDINATES,
    *("is_offer_approved", "delivered"),
    *ORDER_OPTIONS,
    *_DERIVED_FLAGS,
    *DATE_COLUMNS,
    *("offer_type", *ZONES),
)

# Input columns required by `with_clean_features`.
CLEAN_INPUTS = (
    *(name for name in CLEAN_COLUMNS if name not in (*DATE_COLUMNS, *_DERIVED_FLAGS)),
    "transport_mode",
)

# Input columns required by `build_cost_features`, in addition to the cities, `miles` and `created_at`.
COST_INPUTS = (
    *("order_ref", "carrier_id", "offer_type", "delivered", "rate_usd"),
    *("ordered_at", "deadline_at", "feet", "remaining_hours"),
)

COST_COLUMNS = (
    *(
        "order_ref",
        "carrier_id",
        "created_at",
        "offer_type",
        "delivered",
        "rate_usd",
        "rate",
    ),
    *(
        "origin_city",
        "destination_city",
        "miles",
        "feet",
        "remaining_hours",
        "business_hours",
        "in_business_hours",
    ),
    *CLOCK_COLUMNS,
)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the complete, on-time lines. A pooled offer's price is prorated across these."""
    return filter_on_time(lines.filter(is_complete()))


def drop_unused_columns(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Prune the output of `filter_valid_lines` to the columns needed for clean lines, plus `extra_columns`."""
    required_columns = (*CLEAN_INPUTS, "rate_usd", "origin_zip", "destination_zip")
    return lines.select(
        *(name for name in required_columns if name in lines.columns), *extra_columns
    )


def located_lines(
    lines: DataFrame,
    zones: DataFrame,
    skewed_hashes: Sequence[int] | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return the complete, on-time lines between mainland zones, with coordinates and prorated rates.

    Step order matters: a pooled offer's price is prorated across its complete, on-time lines, including those
    later dropped for not matching a mainland zone. With `buckets`, the lines are first materialized as a bucketed
    table, and the result keeps that partitioning.
    """
    valid_lines = filter_valid_lines(lines)
    file_columns = source_file_columns(lines)
    if buckets:
        bucketed_lines = buckets.materialize(
            drop_unused_columns(valid_lines, *file_columns)
        )
        prorated = prorate_bucketed(bucketed_lines, buckets, skewed_hashes)
    else:
        prorated = prorate(valid_lines, skewed_hashes)
    return with_coordinates(prorated, zones).selectExpr(*CLEAN_INPUTS, *file_columns)


def with_clean_features(
    lines: DataFrame, calendar: WorkCalendar, legacy: bool = False
) -> DataFrame:
    """Build clean lines from `located_lines` output, adding numeric flags and date parts. Extra columns are preserved.

    With `legacy`, a weekend deadline counts as a working day, and all three weekday columns use the offer's weekday.
    """
    deadline = col("deadline_at")
    features = {
        "deadline_on_weekday": (
            ~calendar.is_holiday(deadline)
            if legacy
            else calendar.is_working_day(deadline)
        ),
        "offer_is_ftl": is_ftl_offer(),
        "estimated_mode_is_ftl": col("transport_mode").eqNullSafe("FTL"),
    }
    for prefix, timestamp_column in LINE_TIMES.items():
        features |= time_parts(col(timestamp_column), prefix, DATE_PARTS)
    if legacy:
        features |= dict.fromkeys(
            ["order_weekday", "deadline_weekday"], features["offer_weekday"]
        )
    extra_columns = (name for name in lines.columns if name not in CLEAN_INPUTS)
    return cast_booleans_to_numeric(
        lines.withColumns(features).selectExpr(*CLEAN_COLUMNS, *extra_columns)
    )


def cast_booleans_to_numeric(df: DataFrame) -> DataFrame:
    """Cast every boolean column to an integer (1 or 0)."""
    return df.withColumns(
        {name: col(name).cast("int") for name, dtype in df.dtypes if dtype == "boolean"}
    )


def with_clock_features(
    lines: DataFrame, calendar: WorkCalendar, legacy: bool = False
) -> DataFrame:
    """Add the cost models' time features. With `legacy`, an offer at any hour of a weekday is in business hours."""
    created = col("created_at")
    ordered = col("ordered_at")
    deadline = col("deadline_at")
    return lines.withColumns(
        {
            "business_hours": calendar.working_hours_between(ordered, deadline),
            "in_business_hours": (
                in_business_hours(created, 0, 23)
                if legacy
                else in_business_hours(created)
            ),
            **time_parts(ordered, "order", CLOCK_PARTS),
            **time_parts(deadline, "pickup", CLOCK_PARTS),
        }
    )


def build_cost_features(
    imputed_lines: DataFrame,
    calendar: WorkCalendar,
    legacy: bool = False,
    skewed_hashes: Sequence[int] | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Drop lines whose `miles` is still null, prorate across the rest and add the time features.

    Lines stored in `buckets` keep their partitioning.
    """
    lines_with_miles = imputed_lines.filter(all_not_null("miles"))
    prorated = (
        prorate_bucketed(lines_with_miles, buckets, skewed_hashes)
        if buckets
        else prorate(lines_with_miles, skewed_hashes)
    )
    return with_clock_features(prorated, calendar, legacy).selectExpr(*COST_COLUMNS)
