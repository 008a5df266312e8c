"""Streaming aggregations over offers. They do not depend on the orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from bidlane.functions.columns import all_not_null, indicator, sort_key
from bidlane.functions.freight import is_pool, is_ftl_offer
from bidlane.functions.parsing import finite, parse_time
from bidlane.functions.times import hour_start
from bidlane.operators.lines import offer_mentions
from bidlane.streaming.live_table import LiveTotals


class BestQuotes(LiveTotals):
    """Running offer counts and the lowest full-truckload (FTL) quote per order."""

    keys = ("order_ref",)
    rules = {
        "offer_count": F.sum,
        "quote_count": F.sum,
        "best": F.min,
        "last_offer_at": F.max,
    }

    def follow(self, offers_df: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of raw offers. Orders never expire, so state is kept in the stored table."""
        is_valid_quote = is_ftl_offer() & (col("rate_usd") > 0)
        order_offers_df = offer_mentions(offers_df).filter(all_not_null("created_at"))
        updates_df = order_offers_df.select(
            "order_ref",
            lit(1).alias("offer_count"),
            indicator(is_ftl_offer()).alias("quote_count"),
            when(
                is_valid_quote, sort_key("rate_usd", "created_at", "carrier_id")
            ).alias("best"),
            col("created_at").alias("last_offer_at"),
        )
        return self._append(updates_df)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select(
                *("order_ref", "offer_count", "quote_count"),
                col("best.rate_usd").alias("best_quote"),
                col("best.created_at").alias("best_quote_at"),
                col("best.carrier_id").alias("best_carrier_id"),
                "last_offer_at",
            )
        )


class HourlyVolume(LiveTotals):
    """Offer counts and rate statistics for quotes and pools, grouped by creation hour."""

    keys = ("hour_start", "offer_type")
    rules = {
        "offer_count": F.sum,
        "rate_count": F.sum,
        "rate_total": F.sum,
        "min_rate": F.min,
        "max_rate": F.max,
    }

    def follow(self, offers_df: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of raw offers. Late offers update their event-time hour, regardless of delay."""
        hour = hour_start(parse_time(col("created_on_hq")))
        rate = finite(col("rate_usd"))
        updates_df = offers_df.filter(
            hour.isNotNull() & (is_ftl_offer() | is_pool())
        ).select(
            hour.alias("hour_start"),
            "offer_type",
            lit(1).alias("offer_count"),
            indicator(rate.isNotNull()).alias("rate_count"),
            *(rate.alias(name) for name in ("rate_total", "min_rate", "max_rate")),
        )
        return self._append(updates_df)

    def read(self) -> DataFrame:
        mean_rate = try_divide("rate_total", "rate_count").alias("mean_rate")
        return (
            super()
            .read()
            .select(
                "hour_start",
                "offer_type",
                "offer_count",
                mean_rate,
                "min_rate",
                "max_rate",
            )
        )
