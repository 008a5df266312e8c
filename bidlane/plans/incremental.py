"""Tables that are updated incrementally, without reprocessing earlier loads.

A load is a named batch of raw offers. Loads are idempotent and atomic: reapplying a load name is a no-op, and a
failed load leaves the table unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bidlane.functions.columns import all_not_null, indicator, sort_key
from bidlane.functions.freight import is_ftl_offer
from bidlane.functions.times import month_start
from bidlane.operators.lines import (
    LINE_KEY,
    find_skewed_offer_hashes,
    build_offer_lines,
    prorate,
    filter_on_time,
)
from bidlane.operators.upserts import upsert
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize, scratch_scope
from bidlane.sources.stored import LoadId, StoredTable


class CheapestOffers:
    """Table of the cheapest offer and offer counts per order, partitioned by the month of the order's first offer."""

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, partition_by="first_month")

    def merge(self, offers: DataFrame, orders: DataFrame, load_name: str) -> None:
        """Upsert a batch of offers. Days may arrive in any order, but must be complete so that no pool is split."""
        prorated = prorate(
            filter_on_time(build_offer_lines(offers, orders)),
            find_skewed_offer_hashes(offers, orders),
        )
        lines = prorated.filter(all_not_null("rate"))
        updates = lines.select(
            "order_ref",
            month_start(col("created_at")).alias("first_month"),
            lit(1).alias("offer_count"),
            indicator(is_ftl_offer()).alias("ftl_offer_count"),
            sort_key("rate", "created_at", "carrier_id").alias("cheapest"),
            col("created_at").alias("last_offer_at"),
        )
        merge_aggregations = {
            "first_month": F.min,
            "offer_count": F.sum,
            "ftl_offer_count": F.sum,
            "cheapest": F.min,
            "last_offer_at": F.max,
        }
        upsert(
            self._table, updates, ["order_ref"], merge_aggregations, LoadId(load_name)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *("order_ref", "offer_count", "ftl_offer_count"),
            col("cheapest.rate").alias("min_rate"),
            *("cheapest.carrier_id", "cheapest.created_at", "last_offer_at"),
        )


class MonthlyLines:
    """Table of prorated lines, partitioned by offer month."""

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, partition_by="month_start")

    def backfill(self, offers: DataFrame, orders: DataFrame, load_name: str) -> None:
        """Load offers from any date, rewriting only the affected month partitions.

        A late-arriving line can belong to a pool that is already stored, so proration is recomputed for those months.
        """
        load_id = LoadId(load_name)
        if self._table.has_load(load_id):
            return
        with scratch_scope():
            month = month_start(col("created_at")).alias("month_start")
            new_lines = filter_on_time(build_offer_lines(offers, orders)).select(
                month, *LINE_KEY, "offer_type", "rate_usd", "feet"
            )
            lines = materialize(new_lines)
            months = self._table.partitions_of(lines)
            if self._table.exists():
                lines = lines.unionByName(
                    self._table.read(months).select(lines.columns)
                )
            self._table.replace_partitions(
                prorate(lines).hint("rebalance", "month_start"), months, load_id
            )

    def read(self) -> DataFrame:
        return self._table.read().select("month_start", *LINE_KEY, "offer_type", "rate")
