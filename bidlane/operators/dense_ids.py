"""Dense integer surrogate keys for order and carrier IDs, assigned in order of first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from bidlane.functions.columns import all_not_null
from bidlane.operators.joins import join_bucketed_lookup, skew_safe_join
from bidlane.operators.windows import with_global_position
from bidlane.sources.scratch import materialize

APPEARANCE_ORDER = ("created_at", "carrier_id", "order_ref")

_ID_COLUMNS = {"order": "order_ref", "carrier": "carrier_id"}
_MAX_BROADCAST_IDS = 2_000_000


def build_dense_ids(lines: DataFrame, is_bucketed: bool = False) -> DataFrame:
    """Return a 1-based `dense_id` and a `first_seen` timestamp for each `kind` and `source_id`.

    Lines with a null timestamp, carrier or order are excluded. Both ID kinds share one ranking pass, and also one
    scan unless the table is bucketed by order (`is_bucketed`).
    """
    valid_lines = lines.filter(all_not_null(*APPEARANCE_ORDER))
    first_occurrences = (
        _get_first_occurrences_bucketed(valid_lines)
        if is_bucketed
        else _get_first_occurrences(valid_lines)
    )
    ranked = with_global_position(
        first_occurrences,
        ["kind", "first_seen", "first_carrier", "source_id"],
        "position",
    )
    is_carrier = col("kind") == "carrier"
    rank_offset = when(is_carrier, 0).otherwise(
        ranked.filter(is_carrier).agg(count("*")).scalar()
    )
    return ranked.select(
        "kind",
        "source_id",
        (col("position") - rank_offset + 1).alias("dense_id"),
        "first_seen",
    )


def get_id_lookup(ids: DataFrame, kind: str) -> DataFrame:
    """Extract the (`order_ref`, `order_no`) or (`carrier_id`, `carrier_no`) lookup from `build_dense_ids` output."""
    return (
        ids.filter(col("kind") == kind)
        .select("source_id", "dense_id")
        .toDF(_ID_COLUMNS[kind], f"{kind}_no")
    )


def with_dense_id(
    lines: DataFrame, ids: DataFrame, kind: str, is_bucketed: bool = False
) -> DataFrame:
    """Add `order_no` or `carrier_no`. The lookup is materialized separately so Spark can tell whether to broadcast it.

    A table bucketed by order (`is_bucketed`) is not shuffled, unless there are too many carriers to broadcast.
    """
    lookup = materialize(get_id_lookup(ids, kind))
    if is_bucketed and kind == "order":
        return join_bucketed_lookup(lines, lookup, "left")
    if is_bucketed and lookup.count() <= _MAX_BROADCAST_IDS:
        return lines.join(broadcast(lookup), _ID_COLUMNS[kind], "left")
    return skew_safe_join(lines, lookup, [_ID_COLUMNS[kind]], "left")


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the timestamp and carrier of the earliest line for each ID."""
    id_structs = (
        struct(lit(kind).alias("kind"), col(name).alias("source_id"))
        for kind, name in _ID_COLUMNS.items()
    )
    unpivoted = lines.select("created_at", "carrier_id", inline(array(*id_structs)))
    return unpivoted.groupBy("kind", "source_id").agg(*_first_occurrence_aggregates())


def _get_first_occurrences_bucketed(lines: DataFrame) -> DataFrame:
    """Compute `_get_first_occurrences` for bucketed input, without sorting two rows per line.

    Orders are aggregated within their bucket, and carriers use hash aggregation.
    """
    orders = lines.groupBy(col("order_ref").alias("source_id")).agg(
        *_first_occurrence_aggregates()
    )
    carriers = lines.groupBy(col("carrier_id").alias("source_id")).agg(
        F.min("created_at").alias("first_seen")
    )
    carriers = carriers.withColumns(
        {"first_carrier": col("source_id"), "kind": lit("carrier")}
    )
    return materialize(orders.withColumn("kind", lit("order")).unionByName(carriers))


def _first_occurrence_aggregates() -> tuple[Column, Column]:
    earliest = F.min(struct("created_at", "carrier_id"))
    return earliest["created_at"].alias("first_seen"), earliest["carrier_id"].alias(
        "first_carrier"
    )
