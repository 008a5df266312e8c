"""Jobs that enrich orders with calendar and geographic attributes. They do not depend on offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidlane.functions.times import in_business_hours
from bidlane.functions.work_calendar import CALIFORNIA, NATIONAL
from bidlane.operators.cleaning import COORDINATES, ZONES
from bidlane.operators.geography import CITY_PAIR, with_coordinates
from bidlane.operators.lines import order_mentions
from bidlane.operators.statistics import RARE_VALUE_THRESHOLD, bucket_rare_values
from bidlane.plans.warehouse import Warehouse


def order_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business hours from each order to its deadline, excluding nights, weekends and US holidays."""
    warehouse = Warehouse(spark, data_dir)
    hours = warehouse.calendar(NATIONAL).working_hours_between(
        col("ordered_at"), col("deadline_at")
    )
    orders = order_mentions(warehouse.orders)
    return orders.select(
        "order_ref", "ordered_at", "deadline_at", hours.alias("business_hours")
    )


def deadline_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pickup deadline falls on a California holiday, on a working day and in business hours."""
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar(CALIFORNIA)
    deadline = col("deadline_at")
    return order_mentions(warehouse.orders).select(
        "order_ref",
        deadline,
        calendar.is_holiday(deadline).alias("on_holiday"),
        calendar.is_working_day(deadline).alias("on_working_day"),
        in_business_hours(deadline).alias("in_business_hours"),
    )


def order_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's origin and destination city, or null where the postal prefix is unknown."""
    orders = Warehouse(spark, data_dir).orders_with_cities()
    return orders.select("order_ref", "origin_zip", "destination_zip", *CITY_PAIR)


def bucket_rare_cities(
    spark: SparkSession, data_dir: str, *, share: float = RARE_VALUE_THRESHOLD
) -> DataFrame:
    """Return each order's cities, bucketing those too infrequent to train on as "Other"."""
    cities = (
        Warehouse(spark, data_dir).orders_with_cities().select("order_ref", *CITY_PAIR)
    )
    return bucket_rare_values(
        cities, dict(zip(CITY_PAIR, ("origin_bucket", "destination_bucket"))), share
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP zone's centroid in World Mercator metres, and whether it is in the continental US."""
    return Warehouse(spark, data_dir).zones


def order_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin and destination coordinates for orders that start and end in the continental US."""
    warehouse = Warehouse(spark, data_dir)
    return with_coordinates(order_mentions(warehouse.orders), warehouse.zones).select(
        "order_ref", *ZONES, *COORDINATES
    )
