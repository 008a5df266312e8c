"""Jobs that process offer lines before strict cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from bidlane.functions.columns import all_not_null
from bidlane.functions.freight import is_pool
from bidlane.functions.parsing import references
from bidlane.operators.bidding import (
    get_cheapest_offers,
    filter_delivered_orders,
    with_state_at_arrival,
)
from bidlane.operators.components import find_connected_components
from bidlane.operators.dense_ids import APPEARANCE_ORDER, build_dense_ids
from bidlane.operators.lines import LINE_KEY, prorate, filter_on_time
from bidlane.operators.windows import with_global_position
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import materialize


def offer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to the orders it references, with parsed timestamps and the hours remaining until pickup."""
    lines = Warehouse(spark, data_dir).lines()
    return lines.select(
        *(
            *LINE_KEY,
            "rate_usd",
            "offer_type",
            "delivered",
            "ordered_at",
            "deadline_at",
        ),
        *(
            "origin_zip",
            "destination_zip",
            "miles",
            "feet",
            "estimated_cost",
            "given_hours",
            "remaining_hours",
        ),
    )


def prorate_pooled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each offer's price across its on-time lines, so that pools and quotes can be compared per order."""
    lines = Warehouse(spark, data_dir).prorated_lines()
    return lines.select(
        *LINE_KEY, "offer_type", "rate_usd", "feet", "total_feet", "rate"
    )


def cheapest_offer_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's cheapest offer after proration, with the number of offers that preceded it."""
    return get_cheapest_offers(
        Warehouse(spark, data_dir).prorated_lines().filter(all_not_null("rate"))
    )


def delivered_cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each delivered order, prorating a pool's price across its delivered loads only."""
    warehouse = Warehouse(spark, data_dir)
    return (
        prorate(
            filter_on_time(warehouse.lines()).filter(col("delivered")),
            warehouse.hot_offers,
        )
        .groupBy("order_ref")
        .agg(
            count("*").alias("delivered_lines"),
            count_if(is_pool()).alias("pool_lines"),
            F.sum("rate").alias("cost"),
            F.max("created_at").alias("last_offer_at"),
        )
    )


def delivered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full bidding history of delivered orders."""
    lines = filter_delivered_orders(Warehouse(spark, data_dir).lines())
    return lines.select(*LINE_KEY, "offer_type", "rate_usd", "delivered")


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order and carrier IDs to dense IDs from 1 to N, in order of first appearance."""
    return build_dense_ids(Warehouse(spark, data_dir).lines())


def sorted_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all lines from 0, ordered by creation time, carrier, order and price, with nulls last."""
    columns = (*APPEARANCE_ORDER, "rate_usd")
    # Materialize first, as computing the range partition boundaries takes an extra scan.
    lines = materialize(Warehouse(spark, data_dir).lines().select(*columns))
    sort_order = [asc_nulls_last(name) for name in columns]
    return with_global_position(lines, sort_order, "line_no").select(
        "line_no", *columns
    )


def offer_state_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time order features as of each offer's arrival, avoiding leakage of future data."""
    lines = Warehouse(spark, data_dir).prorated_lines().filter(all_not_null("rate"))
    states = with_state_at_arrival(
        materialize(lines.select(*LINE_KEY, "rate", "offer_type"))
    )
    return states.select(
        *LINE_KEY,
        "rate",
        "earlier_offers",
        "earlier_quotes",
        "best_so_far",
        "is_new_best",
    )


def pooled_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders linked by pool offers, where awarding one order affects the others."""
    pools = Warehouse(spark, data_dir).offers.filter(is_pool())
    groups = find_connected_components(
        pools.select(references(col("reference_number")).alias("orders")), "orders"
    )
    return groups.withColumnsRenamed(
        {"member": "order_ref", "lowest_member": "group_ref"}
    )


def impute_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time lines, with missing miles imputed from other trips between the same two cities."""
    lines = Warehouse(spark, data_dir).filled_lines("order_ref", "carrier_id")
    return lines.select(
        *LINE_KEY, "origin_city", "destination_city", "miles", "miles_source"
    )
