"""Freight domain expressions over offer lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, try_multiply

FEET_PER_BIN = 5
MAX_LOAD_FEET = 60


def is_ftl_offer() -> Column:
    """Check whether the offer is for a full truckload (FTL)."""
    return col("offer_type").eqNullSafe("quote")


def is_pool() -> Column:
    """Check whether the offer is for a partial truckload (PTL), where several orders may share a truck."""
    return col("offer_type").eqNullSafe("pool")


def is_ordered_by_deadline() -> Column:
    """Check whether the order was placed no later than its pickup deadline."""
    return col("given_hours") >= 0


def is_offered_by_deadline() -> Column:
    """Check whether the offer was made no later than the order's pickup deadline."""
    return col("remaining_hours") >= 0


def is_valid_load_length(limit: float = MAX_LOAD_FEET) -> Column:
    """Check whether the load is shorter than `limit` feet. Longer loads are treated as data entry errors."""
    return col("feet") < limit


def feet_bin() -> Column:
    """Round the load length down to a multiple of five feet."""
    return try_multiply(floor(col("feet") / FEET_PER_BIN), lit(FEET_PER_BIN)).alias(
        "feet_bin"
    )
