"""Joins where both sides scale with data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_KEY_HASH = "_key_hash"


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can always split skewed partitions across tasks.

    Spark splits a skewed partition only when both sides come directly from the join's own shuffles, and no
    downstream operator relies on the join's partitioning. Joining a DataFrame to its own aggregate, or grouping by
    the key afterwards, silently disables this. Adding a hash of the key to the join condition gives the join a
    partitioning that no other operator shares. No join hint is set: Spark broadcasts a side only if it is small enough.
    """
    key_hash = xxhash64(*keys)
    hashed_left, hashed_right = (
        df.withColumn(_KEY_HASH, key_hash) for df in (left, right)
    )
    return hashed_left.join(hashed_right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def join_by_order(
    lines: DataFrame, orders: DataFrame, how: str, is_bucketed: bool
) -> DataFrame:
    """Join on `order_ref`. A table bucketed by that key (`is_bucketed`) has no skewed orders and is not shuffled."""
    return (
        lines.join(orders, "order_ref", how)
        if is_bucketed
        else skew_safe_join(lines, orders, ["order_ref"], how)
    )


def join_bucketed_lookup(lines: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join lines bucketed by order to a lookup containing only their orders, with at most one row each.

    Each lookup partition is bounded by the bucket size, so a shuffled hash join is safe and avoids sorting wide rows.
    """
    return lines.join(lookup.hint("shuffle_hash"), "order_ref", how)
