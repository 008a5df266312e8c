"""Per-order offer comparisons: the cheapest offer and the bidding state when each offer arrived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_if, min_by, struct, when

from bidlane.functions.columns import indicator, sort_key
from bidlane.functions.freight import is_ftl_offer
from bidlane.functions.times import epoch_seconds, hours_between
from bidlane.operators.joins import skew_safe_join
from bidlane.operators.lines import OFFER_KEY
from bidlane.operators.outliers import find_outlier_orders, drop_rate_outliers
from bidlane.operators.windows import (
    Min,
    Sum,
    find_skewed_group_hashes,
    row_count,
    with_prior_aggregates,
    with_group_windows,
)
from bidlane.sources.scratch import materialize

ARRIVAL_ORDER = ("created_at", "carrier_id", "rate", "offer_is_ftl", "delivered")
LABEL_INPUTS = ("order_ref", *ARRIVAL_ORDER)
LABELS = ("n_offer", "offer_count", "ftl_offer_count", "min_rate", "is_minimum")
LABELLED_KEY = ("order_ref", "n_offer")

CHEAPEST_FIRST = (
    *("rate", "created_at", "carrier_id", "offer_is_ftl"),
    *("ordered_at", "deadline_at", "miles", "feet", "estimated_cost", "given_hours"),
)


def label(
    offers_df: DataFrame, skewed_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Add the offer models' labels: each order's offer counts and minimum rate, and whether the offer has that rate.

    `n_offer` is the offer's zero-based arrival index. All offers tied for the minimum rate are flagged. Requires a
    single shuffle on `order_ref`.
    """
    labelled_df = with_group_windows(
        offers_df,
        ["order_ref"],
        ARRIVAL_ORDER,
        whole={
            "offer_count": row_count(),
            "ftl_offer_count": Sum(col("offer_is_ftl")),
            "min_rate": Min(col("rate")),
        },
        preceding={"n_offer": row_count()},
        hot_hashes=skewed_hashes,
    )
    return labelled_df.withColumn(
        "is_minimum", indicator(col("rate") == col("min_rate"))
    )


def label_without_outliers(
    offers_df: DataFrame, order_attrs_df: DataFrame | None = None, legacy: bool = False
) -> DataFrame:
    """Drop outliers from materialized offers and apply `label`, adding the columns of `order_attrs_df` if given.

    Order-level filters and attributes are applied in a single join. Unless an order key is skewed, the windows reuse
    that join's shuffle.
    """
    orders_df = find_outlier_orders(offers_df).select("order_ref")
    how = "left_anti"
    if order_attrs_df is not None:
        orders_df = order_attrs_df.join(orders_df, "order_ref", how)
        how = "inner"
    inliers_df = drop_rate_outliers(offers_df, legacy=legacy)
    skewed_hashes = find_skewed_group_hashes(offers_df, ["order_ref"])
    valid_df = (
        skew_safe_join(inliers_df, orders_df, ["order_ref"], how)
        if skewed_hashes
        else inliers_df.join(orders_df, "order_ref", how)
    )
    return label(valid_df, skewed_hashes)


def with_offer_counts(offers_df: DataFrame) -> DataFrame:
    """Add `n_offer` and `ftl_offer_count` as `label` does, without the other label columns."""
    aggs = {"ftl_offer_count": Sum(col("offer_is_ftl"))}
    return with_group_windows(
        offers_df,
        ["order_ref"],
        ARRIVAL_ORDER,
        whole=aggs,
        preceding={"n_offer": row_count()},
    )


def with_running_counts(
    offers_df: DataFrame, skewed_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Set `n_offer` and `ftl_offer_count` as of each offer's arrival, excluding later offers."""
    counts_df = with_group_windows(
        offers_df,
        ["order_ref"],
        ARRIVAL_ORDER,
        preceding={"n_offer": row_count(), "ftl_offer_count": Sum(col("offer_is_ftl"))},
        hot_hashes=skewed_hashes,
    )
    return counts_df.withColumn(
        "ftl_offer_count", col("ftl_offer_count") + col("offer_is_ftl")
    )


def summarize_orders(offers_df: DataFrame) -> DataFrame:
    """Aggregate cleaned offers to one row per order, with its offer counts and all columns of its cheapest offer.

    Ties are broken by `CHEAPEST_FIRST`, then by the remaining columns in schema order, ascending.
    """
    sort_cols = [
        *CHEAPEST_FIRST,
        *(
            name
            for name in offers_df.columns
            if name not in ("order_ref", *CHEAPEST_FIRST)
        ),
    ]
    orders_df = offers_df.groupBy("order_ref").agg(
        count("*").alias("offer_count"),
        F.sum("offer_is_ftl").alias("ftl_offer_count"),
        F.min(struct(*sort_cols)).alias("cheapest"),
    )
    return orders_df.select("order_ref", "offer_count", "ftl_offer_count", "cheapest.*")


def summarize_price_history(labelled_df: DataFrame) -> DataFrame:
    """Return each order's offer count, first and minimum rates, price drop count and hours to the cheapest offer.

    Expects materialized, labelled offers.
    """
    rate = col("rate")
    created_at = col("created_at")
    offers_df = labelled_df.select(*LABELLED_KEY, rate, created_at, "is_minimum")
    windowed_df = with_group_windows(
        offers_df, ["order_ref"], ["n_offer"], preceding={"best_before": Min(rate)}
    )
    return windowed_df.groupBy("order_ref").agg(
        count("*").alias("offer_count"),
        min_by(rate, "n_offer").alias("first_rate"),
        F.min(rate).alias("min_rate"),
        count_if(rate < col("best_before")).alias("price_drops"),
        hours_between(
            F.min(created_at), F.min(when(col("is_minimum") == 1, created_at))
        ).alias("hours_to_cheapest"),
    )


def get_cheapest_offers(offers_df: DataFrame) -> DataFrame:
    """Return each order's earliest cheapest offer, with counts of the offers at that rate and of earlier offers."""
    sort_cols = ("rate", "created_at", "carrier_id", "offer_type")
    offers_df = materialize(offers_df.select("order_ref", *sort_cols))
    windowed_df = with_group_windows(
        offers_df, ["order_ref"], whole={"best": Min(sort_key(*sort_cols))}
    )
    best = any_value("best")
    return windowed_df.groupBy("order_ref").agg(
        count("*").alias("offer_count"),
        best["rate"].alias("min_rate"),
        count_if(col("rate") == col("best.rate")).alias("cheapest_count"),
        *(best[name].alias(name) for name in (*OFFER_KEY, "offer_type")),
        count_if(col("created_at") < col("best.created_at")).alias("offers_before"),
    )


def with_best_rate(offers_df: DataFrame) -> DataFrame:
    """Add `best_rate`, the minimum rate per order. The input is scanned twice, so materialize it first."""
    return with_group_windows(
        offers_df, ["order_ref"], whole={"best_rate": Min(col("rate"))}
    )


def with_state_at_arrival(offers_df: DataFrame) -> DataFrame:
    """Add the order's offer count, quote count and best rate from strictly before the second each offer arrived.

    The input is scanned more than once, so materialize it first.
    """
    running_aggs = {
        "earlier_offers": row_count(),
        "earlier_quotes": Sum(indicator(is_ftl_offer())),
        "best_so_far": Min(col("rate")),
    }
    timestamped_df = offers_df.withColumn("_second", epoch_seconds(col("created_at")))
    state_df = with_prior_aggregates(
        timestamped_df, ["order_ref"], "_second", running_aggs
    ).drop("_second")
    is_new_best = col("best_so_far").isNull() | (col("rate") < col("best_so_far"))
    return state_df.withColumn("is_new_best", is_new_best)


def filter_delivered_orders(offers_df: DataFrame) -> DataFrame:
    """Return all offers, winning or not, for orders with at least one delivered offer."""
    delivered_df = (
        offers_df.filter(col("delivered").cast("boolean"))
        .select("order_ref")
        .distinct()
    )
    return skew_safe_join(offers_df, delivered_df, ["order_ref"], "left_semi")
