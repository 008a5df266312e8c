"""Data quality jobs that profile the raw data and report the effects of cleaning."""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from bidlane.functions.columns import all_not_null
from bidlane.functions.freight import is_offered_by_deadline, is_ordered_by_deadline
from bidlane.functions.parsing import (
    finite,
    parse_time,
    references,
    parse_trailing_year,
    parse_vote_counts,
)
from bidlane.operators.geography import with_coordinates
from bidlane.operators.lines import (
    LINE_KEY,
    is_complete,
    offer_mentions,
    order_mentions,
)
from bidlane.operators.outliers import (
    OUTLIER_INPUTS,
    find_outlier_orders,
    find_anomalies,
)
from bidlane.operators.statistics import build_aggregate_report
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.schemas import CARRIER_REVIEWS, OFFERS, ORDERS, Feed


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values per raw column. Strict cleaning drops any line that contains one."""
    warehouse = Warehouse(spark, data_dir)
    return _profile_missing_values(warehouse.offers, OFFERS).unionByName(
        _profile_missing_values(warehouse.orders, ORDERS)
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references that the join drops (no matching order or offer) or fans out (duplicate orders)."""
    warehouse = Warehouse(spark, data_dir)
    offer_refs = offer_mentions(warehouse.offers).select(
        "order_ref", lit(True).alias("in_offer")
    )
    order_refs = order_mentions(warehouse.orders).select(
        "order_ref", lit(False).alias("in_offer")
    )
    n_offers = count_if("in_offer")
    n_orders = count_if(~col("in_offer"))
    problem = (
        when(n_orders == 0, "no_order")
        .when(n_offers == 0, "no_offer")
        .when(n_orders > 1, "repeated_order")
    )
    return (
        offer_refs.unionByName(order_refs)
        .groupBy("order_ref")
        .agg(
            problem.alias("problem"),
            n_offers.alias("offer_mentions"),
            n_orders.alias("order_mentions"),
        )
        .filter(all_not_null("problem"))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and orders remaining after each cleaning stage, from the join through outlier removal."""
    warehouse = Warehouse(spark, data_dir)
    rules = {
        "complete": is_complete(),
        "given_hours": is_ordered_by_deadline(),
        "remaining_hours": is_offered_by_deadline(),
        "origin": all_not_null("origin_x"),
        "destination": all_not_null("destination_x"),
    }
    stages = ["joined", *rules, "outliers"]

    stage_flags = with_coordinates(warehouse.lines(), warehouse.zones, "left").select(
        "order_ref",
        lit(True).alias("joined"),
        *(
            passed.alias(stage)
            for stage, passed in zip(rules, accumulate(rules.values(), operator.and_))
        ),
    )
    inliers = warehouse.kept_lines("order_ref").withColumn("outliers", lit(True))
    per_order = (
        stage_flags.unionByName(inliers, allowMissingColumns=True)
        .groupBy("order_ref")
        .agg(*(count_if(stage).alias(stage) for stage in stages))
    )

    line_counts = [coalesce(F.sum(stage), lit(0)) for stage in stages]
    metrics_by_stage = {
        (index + 1, stage): [
            line_counts[index].alias("line_count"),
            count_if(col(stage) > 0).alias("order_count"),
            (line_counts[max(index - 1, 0)] - line_counts[index]).alias(
                "lines_dropped"
            ),
        ]
        for index, stage in enumerate(stages)
    }
    return build_aggregate_report(per_order, ["stage_no", "stage"], metrics_by_stage)


def rate_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the clean lines whose rate is negative or over 2.5 standard deviations from the mean, with the bounds."""
    return find_anomalies(
        Warehouse(spark, data_dir, output_dir).clean_lines(*LINE_KEY, "rate"), "rate"
    )


def outlier_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the orders that outlier removal drops entirely, with the measures that triggered the removal."""
    return find_outlier_orders(
        Warehouse(spark, data_dir, output_dir).clean_lines(*OUTLIER_INPUTS)
    )


def parse_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each carrier review's year, votes and rating as numbers. Malformed values become null."""
    helpful_votes, total_votes = parse_vote_counts(col("helpful"))
    reviews = Warehouse(spark, data_dir).read(CARRIER_REVIEWS)
    return reviews.select(
        "review_id",
        parse_trailing_year(col("review_time")).alias("review_year"),
        helpful_votes.alias("helpful_votes"),
        total_votes.alias("total_votes"),
        finite(col("overall")).alias("rating"),
    )


def _profile_missing_values(df: DataFrame, feed: Feed) -> DataFrame:
    def is_parseable(name: str) -> Column:
        if name == "reference_number":
            return size(references(col(name))) > 0
        if name in feed.times:
            return parse_time(col(name)).isNotNull()
        return (
            finite(col(name)) if feed.columns[name] == "double" else col(name)
        ).isNotNull()

    metrics_by_column = {
        (feed.name, name): [
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            (count(name) - count_if(is_parseable(name))).alias("unreadable_count"),
        ]
        for name in feed.columns
    }
    return build_aggregate_report(df, ["table_name", "column_name"], metrics_by_column)
