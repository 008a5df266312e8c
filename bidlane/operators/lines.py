"""Offer lines, the central fact table: one row per offer and order that the offer bids on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from bidlane.functions.columns import all_not_null, with_pushdown_barrier, indicator
from bidlane.functions.freight import (
    is_pool,
    is_ftl_offer,
    is_offered_by_deadline,
    is_ordered_by_deadline,
)
from bidlane.functions.parsing import finite, parse_time, references
from bidlane.functions.times import hours_between
from bidlane.operators.joins import join_by_order
from bidlane.operators.windows import (
    Sum,
    find_skewed_group_hashes,
    detect_skewed_groups,
    with_group_windows,
)
from bidlane.sources.buckets import Buckets, get_bucket_rows
from bidlane.sources.schemas import OFFERS, ORDERS, Feed, require_columns

COLUMN_ALIASES = {
    "reference_number": "order_ref",
    "created_on_hq": "created_at",
    "load_delivered_from_offer": "delivered",
    "order_datetime_pst": "ordered_at",
    "pickup_deadline_pst": "deadline_at",
    "origin_3digit_zip": "origin_zip",
    "destination_3digit_zip": "destination_zip",
    "approximate_driving_route_mileage": "miles",
    "palletized_linear_feet": "feet",
    "estimated_cost_at_order": "estimated_cost",
}

# Offers and lines have no primary key. These natural keys are used instead, but are not guaranteed to be unique.
OFFER_KEY = ("carrier_id", "created_at")
LINE_KEY = ("order_ref", *OFFER_KEY)

# Optional feed columns naming each row's source file. If present, they are propagated through to the clean lines.
SOURCE_FILES = {OFFERS.dataset: "offer_file", ORDERS.dataset: "order_file"}

# Spark sorts fastest when the leading sort column has high cardinality.
_OFFER_KEY_TIME_FIRST = OFFER_KEY[::-1]


def offer_mentions(offers: DataFrame, outer: bool = False) -> DataFrame:
    """Explode raw offers to one typed row per order reference. With `outer`, an empty list yields a null reference."""
    return _explode_references(offers, OFFERS, outer)


def order_mentions(orders: DataFrame, outer: bool = False) -> DataFrame:
    """Explode raw orders to one typed row per reference. With `outer`, an empty list yields a null reference."""
    return _explode_references(orders, ORDERS, outer)


def join_exploded_feeds(
    offers: DataFrame, orders: DataFrame, how: str = "inner", is_bucketed: bool = False
) -> DataFrame:
    """Join exploded offers and orders, and add the hours from the order and from the offer to the deadline."""
    return join_by_order(offers, orders, how, is_bucketed).withColumns(
        {
            "given_hours": hours_between(col("ordered_at"), col("deadline_at")),
            "remaining_hours": hours_between(col("created_at"), col("deadline_at")),
        }
    )


def build_offer_lines(
    offers: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build offer lines from raw offers and orders. Duplicate rows and duplicate references fan out in the join."""
    outer = how != "inner"
    return join_exploded_feeds(
        offer_mentions(offers, outer), order_mentions(orders, outer), how
    )


def plan_line_buckets(offers: DataFrame, orders: DataFrame) -> Buckets | None:
    """Plan how to bucket the raw feeds' lines by order. Return None if one bucket is enough or an order is skewed."""
    spark = offers.sparkSession
    offer_count = offers.count()
    if offer_count <= get_bucket_rows(spark):
        return None
    skewed_orders = detect_skewed_groups(offers, ["order_ref"], offer_mentions).union(
        detect_skewed_groups(orders, ["order_ref"], order_mentions)
    )
    # Spark would scale a join with fewer partitions up to the session setting, and then reshuffle its result.
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = Buckets.holding(spark, max(offer_count, orders.count()), "order_ref")
    return (
        None
        if skewed_orders.collect()
        else buckets._replace(number=max(buckets.number, min_buckets))
    )


def build_offer_lines_bucketed(
    offers: DataFrame, orders: DataFrame, buckets: Buckets
) -> DataFrame:
    """Build lines as in `build_offer_lines`, with the join's shuffle partitioning them to match `buckets`."""
    return join_exploded_feeds_bucketed(
        offer_mentions(offers), order_mentions(orders), buckets
    )


def join_exploded_feeds_bucketed(
    offers: DataFrame, orders: DataFrame, buckets: Buckets
) -> DataFrame:
    """Repartition both sides to match `buckets`, then apply `join_exploded_feeds`."""
    repartitioned_feeds = (
        _with_times_parsed_once(df).repartition(buckets.number, buckets.key)
        for df in (offers, orders)
    )
    return join_exploded_feeds(*repartitioned_feeds, is_bucketed=True)


def is_complete() -> Column:
    """Check that a line has no null or unparseable offer or order values, even in columns that no model uses."""
    return all_not_null(
        *(
            COLUMN_ALIASES.get(name, name)
            for name in {**OFFERS.columns, **ORDERS.columns}
        )
    )


def filter_on_time(lines: DataFrame) -> DataFrame:
    """Keep the lines whose order and offer were both made by the pickup deadline."""
    return lines.filter(is_ordered_by_deadline() & is_offered_by_deadline())


def prorate(lines: DataFrame, skewed_hashes: Sequence[int] | None = None) -> DataFrame:
    """Add `rate`, the line's share of its offer's price, and `total_feet`, the offer's total linear feet.

    A pooled offer's price is split by linear feet, a quote keeps its price and any other type gets 0. The price is
    split across the input lines only, so upstream filters change the result. For unmaterialized input, pass
    `skewed_hashes` from `find_skewed_offer_hashes` to avoid recomputing it for skew detection.
    """
    return _with_total_feet(lines, skewed_hashes).withColumn("rate", _prorated_rate())


def prorate_bucketed(
    lines: DataFrame,
    buckets: Buckets,
    skewed_hashes: Sequence[int] | None = None,
    extra_lines: DataFrame | None = None,
) -> DataFrame:
    """Add `rate` as in `prorate` to lines stored in buckets by order, preserving their partitioning.

    Only the keys and `feet` are shuffled by offer, and only the totals of multi-line pooled offers are shuffled back.
    The `feet` of any `extra_lines` from the same offers also count towards those totals.
    """
    line_feet = lines.select(
        when(is_pool(), col("order_ref")).alias("order_ref"), *OFFER_KEY, "feet"
    )
    if extra_lines is not None:
        line_feet = line_feet.unionByName(
            extra_lines.select(*OFFER_KEY, "feet"), allowMissingColumns=True
        )
    skewed_hashes = (
        find_skewed_group_hashes(line_feet, _OFFER_KEY_TIME_FIRST)
        if skewed_hashes is None
        else skewed_hashes
    )
    if not skewed_hashes:
        # The session's shuffle partition count may be fixed, whereas the bucket count scales with the data.
        line_feet = line_feet.repartition(buckets.number, *_OFFER_KEY_TIME_FIRST)
    pool_totals = (
        _with_total_feet(line_feet, skewed_hashes)
        .filter("order_ref IS NOT NULL AND total_feet != feet")
        .drop("feet")
    )
    # Joining on more than the bucket key would trigger a shuffle, but a window over a union does not. Spark only
    # recognizes the union inputs as co-partitioned if each one re-aliases its key.
    union_inputs = (
        lines.withColumn("_is_line", lit(True)),
        pool_totals.repartition(buckets.number, buckets.key),
    )
    aliased_lines, aliased_totals = (
        df.withColumnRenamed("order_ref", "_order") for df in union_inputs
    )
    total_feet = coalesce(
        F.max("total_feet").over(Window.partitionBy("_order", *_OFFER_KEY_TIME_FIRST)),
        "feet",
    )
    total_feet = when(all_not_null(*OFFER_KEY), total_feet)
    lines_with_totals = (
        aliased_lines.unionByName(aliased_totals, allowMissingColumns=True)
        .withColumn("total_feet", total_feet)
        .filter("_is_line")
    )
    return (
        lines_with_totals.drop("_is_line")
        .withColumnRenamed("_order", "order_ref")
        .withColumn("rate", _prorated_rate())
    )


def find_skewed_offer_hashes(offers: DataFrame, orders: DataFrame) -> list[int]:
    """Return the key hashes of skewed offers. The feeds are joined only if a heavily duplicated order causes fan-out."""
    skewed_offers = detect_skewed_groups(
        offers, _OFFER_KEY_TIME_FIRST, offer_mentions
    ).withColumn("is_order", lit(False))
    skewed_orders = detect_skewed_groups(
        orders, ["order_ref"], order_mentions
    ).withColumn("is_order", lit(True))
    skewed_groups = skewed_offers.union(skewed_orders).collect()
    if any(group.is_order for group in skewed_groups):
        return find_skewed_group_hashes(
            build_offer_lines(offers, orders), _OFFER_KEY_TIME_FIRST
        )
    return [group.key_hash for group in skewed_groups]


def build_lines_with_lineage(offers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build lines from feeds with a `source_row`, adding `offer_place` and `order_place` to distinguish duplicates.

    Each holds the source file, row and index in that row's reference list, and is stable across repartitioning and
    task retries.
    """

    def explode_with_lineage(
        df: DataFrame, feed: Feed, lineage_column: str
    ) -> DataFrame:
        exploded = df.select(
            "*",
            posexplode(references(col("reference_number"))).alias(
                "_position", "_reference"
            ),
        )
        return _normalize_columns(
            exploded,
            feed,
            col("_reference"),
            struct("source_row", "_position").alias(lineage_column),
        )

    return join_exploded_feeds(
        explode_with_lineage(offers, OFFERS, "offer_place"),
        explode_with_lineage(orders, ORDERS, "order_place"),
    )


def source_file_columns(df: DataFrame) -> list[str]:
    return [name for name in SOURCE_FILES.values() if name in df.columns]


def _with_times_parsed_once(df: DataFrame) -> DataFrame:
    for name in (
        COLUMN_ALIASES[raw_name] for raw_name in (*OFFERS.times, *ORDERS.times)
    ):
        if name in df.columns:
            df = df.withColumn(name, with_pushdown_barrier(col(name)))
    return df


def _with_total_feet(
    lines: DataFrame, skewed_hashes: Sequence[int] | None
) -> DataFrame:
    feet = col("feet")
    aggregates = {
        "total_feet": Sum(feet),
        "_measured": Sum(indicator(feet.isNotNull())),
    }
    return (
        with_group_windows(
            lines, _OFFER_KEY_TIME_FIRST, whole=aggregates, hot_hashes=skewed_hashes
        )
        .withColumn(
            "total_feet",
            when(all_not_null(*OFFER_KEY) & (col("_measured") > 0), col("total_feet")),
        )
        .drop("_measured")
    )


def _prorated_rate() -> Column:
    price = col("rate_usd")
    return (
        when(is_pool(), try_divide(price * col("feet"), col("total_feet")))
        .when(is_ftl_offer(), price)
        .when(price.isNotNull(), 0.0)
    )


def _explode_references(df: DataFrame, feed: Feed, outer: bool) -> DataFrame:
    explode = explode_outer if outer else F.explode
    file_columns = (col(name) for name in source_file_columns(df))
    return _normalize_columns(
        df, feed, explode(references(col("reference_number"))), *file_columns
    )


def _normalize_columns(
    df: DataFrame, feed: Feed, reference: Column, *extra_columns: Column
) -> DataFrame:
    """Select and alias the feed's columns, parse timestamps, null out non-finite numbers and append `extra_columns`."""
    require_columns(df, feed.columns, feed.name)
    numeric_exprs = {
        name: finite(col(name))
        for name, dtype in feed.columns.items()
        if dtype == "double"
    }
    exprs = (
        numeric_exprs
        | {name: parse_time(col(name)) for name in feed.times}
        | {"reference_number": reference}
    )
    columns = (
        exprs[name].alias(name) if name in exprs else name for name in feed.columns
    )
    return df.select(*columns, *extra_columns).withColumnsRenamed(COLUMN_ALIASES)
