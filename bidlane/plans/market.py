"""Freight market reports: volumes and prices by location, time and load size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    row_number,
    size,
    when,
    xxhash64,
)

from bidlane.functions.columns import all_of, all_not_null, indicator
from bidlane.functions.freight import (
    feet_bin,
    is_valid_load_length,
    is_pool,
    is_ftl_offer,
)
from bidlane.functions.geometry import is_us_prefix
from bidlane.functions.parsing import references
from bidlane.functions.times import hours_between
from bidlane.operators.cleaning import CLOCK_COLUMNS
from bidlane.operators.geography import CITY_PAIR, ENDS
from bidlane.operators.joins import skew_safe_join
from bidlane.operators.quantiles import exact_medians, filter_within_fences
from bidlane.operators.statistics import value_counts
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import materialize

# Each HyperLogLog sketch has 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_cities: int = 20,
) -> DataFrame:
    """Count lines by offer type, for the top cities, and by month, weekday and hour of order and of pickup.

    Offer types are counted over the raw offers. The other sections use the cost lines, excluding price outliers.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines_per_offer = greatest(size(references(col("reference_number"))), lit(1))
    by_type = (
        warehouse.offers.filter(is_ftl_offer() | is_pool())
        .groupBy(lit("offer_type").alias("section"), col("offer_type").alias("label"))
        .agg(F.sum(lines_per_offer).alias("line_count"))
    )
    sections = (*CITY_PAIR, *CLOCK_COLUMNS)
    inliers = filter_within_fences(
        warehouse.cost_lines("rate_usd", *sections), "rate_usd"
    )
    counts = (
        value_counts(inliers, sections)
        .toDF(*by_type.columns)
        .filter(all_not_null("label"))
    )
    rank = row_number().over(
        Window.partitionBy("section").orderBy(desc("line_count"), "label")
    )
    top_counts = counts.withColumn("rank", rank).filter(
        ~col("section").isin(*CITY_PAIR) | (col("rank") <= top_cities)
    )
    return by_type.unionByName(top_counts.drop("rank"))


def zone_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that start and end in each continental zone, and attach the zone's map coordinates."""
    warehouse = Warehouse(spark, data_dir)
    zip_columns = [f"{endpoint}_zip" for endpoint in ENDS]
    lines = warehouse.filled_lines(*zip_columns).filter(all_not_null("miles"))
    endpoints = (
        lines.select(zip_columns).toDF(*ENDS).unpivot([], list(ENDS), "side", "zip3")
    )
    counts = endpoints.groupBy("side", "zip3").agg(count("*").alias("line_count"))
    return counts.join(warehouse.zones.filter("continental"), "zip3").select(
        "side", "zip3", "line_count", "x", "y"
    )


def load_size_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize delivered loads per five-foot length bin: FTL and PTL shares, rates and hours from order to offer."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines = warehouse.clean_lines(
        "delivered", "feet", "offer_type", "rate", "ordered_at", "created_at"
    )
    loads = lines.filter((col("delivered") == 1) & is_valid_load_length()).select(
        feet_bin(),
        "offer_type",
        "rate",
        hours_between(col("ordered_at"), col("created_at")).alias("hours"),
    )
    means = loads.groupBy("feet_bin").agg(
        count("*").alias("line_count"),
        avg(indicator(~is_pool())).alias("ftl_share"),
        avg(indicator(is_pool())).alias("ptl_share"),
        avg("rate").alias("mean_rate"),
        avg("hours").alias("mean_hours"),
    )
    return means.join(
        exact_medians(loads, ["feet_bin"], ["rate", "hours"]), "feet_bin", "left"
    ).select(
        "feet_bin",
        "line_count",
        "ftl_share",
        "ptl_share",
        "mean_rate",
        "median_rate",
        "mean_hours",
        "median_hours",
    )


def pool_savings_by_feet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best pool's savings over the best quote per five-foot length bin, for orders that received both."""
    saving = F.min(when(is_ftl_offer(), col("rate"))) - F.min(
        when(is_pool(), col("rate"))
    )
    orders = materialize(
        Warehouse(spark, data_dir)
        .priced_lines()
        .groupBy("order_ref")
        .agg(saving.alias("saving"), F.max("feet").alias("feet"))
        .filter(all_not_null("saving") & is_valid_load_length())
        .select(feet_bin(), "saving")
    )
    means = orders.groupBy("feet_bin").agg(
        count("*").alias("order_count"),
        count_if(col("saving") > 0).alias("pool_cheaper_orders"),
        avg("saving").alias("mean_saving"),
    )
    return means.join(
        exact_medians(orders, ["feet_bin"], ["saving"]), "feet_bin", "left"
    )


def us_lane_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and the median of orders' best rates, total and per mile, per directed US ZIP prefix pair."""
    lane_keys = ["origin_zip", "destination_zip"]
    per_mile = when(col("miles") > 0, col("rate") / col("miles"))
    orders = materialize(
        Warehouse(spark, data_dir)
        .priced_lines()
        .filter(all_of(is_us_prefix(col(zip_column)) for zip_column in lane_keys))
        .groupBy(*lane_keys, "order_ref")
        .agg(
            count("*").alias("lines"),
            F.min("rate").alias("best_rate"),
            F.min(per_mile).alias("best_per_mile"),
        )
        .drop("order_ref")
    )
    volumes = orders.groupBy(*lane_keys).agg(
        F.sum("lines").alias("line_count"), count("*").alias("order_count")
    )
    return skew_safe_join(
        volumes,
        exact_medians(orders, lane_keys, ["best_rate", "best_per_mile"]),
        lane_keys,
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate quartiles and the 99th percentile per offer type and load size, using sketches to avoid a sort."""
    lines = Warehouse(spark, data_dir).prorated_lines()
    fractions = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    quantiles = percentile_approx("rate", list(fractions.values()), accuracy=2000)
    return (
        lines.filter(
            all_not_null("rate") & is_valid_load_length() & (is_ftl_offer() | is_pool())
        )
        .groupBy("offer_type", feet_bin())
        .agg(
            count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(fractions)),
        )
    )


def approx_carriers_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market depth as distinct carriers and orders per origin, using bounded-size HyperLogLog sketches."""

    def estimate_distinct(name: str) -> Column:
        # Hash the value first, as the sketch would otherwise skip empty strings.
        hashed = when(all_not_null(name), xxhash64(name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))

    lines = Warehouse(spark, data_dir).lines().filter(all_not_null("origin_zip"))
    return lines.groupBy("origin_zip").agg(
        count("*").alias("line_count"),
        estimate_distinct("carrier_id").alias("approx_carriers"),
        estimate_distinct("order_ref").alias("approx_orders"),
    )
