"""Reports on carrier bidding performance and the broker's offer selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from bidlane.functions.columns import all_not_null
from bidlane.functions.freight import is_pool
from bidlane.functions.times import month_start
from bidlane.operators.bidding import with_best_rate
from bidlane.operators.lines import LINE_KEY
from bidlane.operators.metrics import (
    as_metric_table,
    confusion_metrics,
    regression_errors,
)
from bidlane.operators.quantiles import exact_medians
from bidlane.operators.statistics import build_aggregate_report
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import materialize


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's bid volume, cheapest and delivered line counts, and median markup over the best rate."""
    priced = materialize(
        Warehouse(spark, data_dir)
        .priced_lines()
        .select(*LINE_KEY, "offer_type", "delivered", "rate")
    )
    lines = with_best_rate(priced).filter(all_not_null("carrier_id"))
    counts = lines.groupBy("carrier_id").agg(
        count("*").alias("line_count"),
        count_distinct("order_ref").alias("order_count"),
        count_distinct("created_at").alias("offer_count"),
        count_if(is_pool()).alias("pool_lines"),
        count_if(col("rate") == col("best_rate")).alias("cheapest_lines"),
        count_if("delivered").alias("delivered_lines"),
    )
    markups = lines.withColumn("markup", col("rate") / col("best_rate"))
    return counts.join(exact_medians(markups, ["carrier_id"], ["markup"]), "carrier_id")


def approx_dominant_carriers(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Return the carriers that account for at least `share` of all offers.

    Approximate counts would suffice, but these are exact: each task shuffles one partial count per carrier, which
    costs no more than a frequency sketch and avoids a single-task merge.
    """
    offers = Warehouse(spark, data_dir).offers.filter(all_not_null("carrier_id"))
    counts = offers.groupBy("carrier_id").agg(count("*").alias("approx_offers"))
    total = counts.agg(F.sum("approx_offers")).scalar()
    return counts.withColumn("total_offers", total).filter(
        col("approx_offers") / col("total_offers") >= share
    )


def monthly_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend above the cheapest offers. An order's paid rate comes from its latest delivered line."""
    paid_line = F.max(
        when(
            col("delivered"),
            struct("created_at", (-col("rate")).alias("discount"), "rate"),
        )
    )
    orders = (
        Warehouse(spark, data_dir)
        .priced_lines()
        .groupBy("order_ref")
        .agg(
            month_start(paid_line["created_at"]).alias("month_start"),
            paid_line["rate"].alias("paid"),
            F.min("rate").alias("best"),
        )
        .filter(all_not_null("paid"))
    )
    return orders.groupBy("month_start").agg(
        count("*").alias("order_count"),
        count_if(col("paid") == col("best")).alias("cheapest_orders"),
        F.sum("paid").alias("paid_total"),
        F.sum("best").alias("best_total"),
        F.sum(col("paid") - col("best")).alias("overpayment"),
    )


def cheapest_share_by_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report, per arrival rank, how often an offer is its order's cheapest and its mean excess over the lowest rate."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines = warehouse.labelled_lines(
        "n_offer", "is_minimum", "delivered", "rate", "min_rate"
    )
    return lines.groupBy("n_offer").agg(
        count("*").alias("line_count"),
        F.sum("is_minimum").alias("cheapest_lines"),
        F.sum("delivered").alias("delivered_lines"),
        avg("is_minimum").alias("cheapest_share"),
        avg(col("rate") - col("min_rate")).alias("mean_excess"),
    )


def cost_estimate_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the broker's order-time estimate against the lowest offered rate, for all and for cheapest lines."""

    def build_metrics(condition: Column) -> list[Column]:
        estimate = when(condition, col("estimated_cost"))
        return [
            count_if(condition).alias("line_count"),
            *regression_errors(col("min_rate"), estimate),
        ]

    lines = Warehouse(spark, data_dir, output_dir).labelled_lines(
        "estimated_cost", "min_rate", "is_minimum"
    )
    metrics_by_subset = {
        ("all",): build_metrics(lit(True)),
        ("cheapest",): build_metrics(col("is_minimum") == 1),
    }
    return build_aggregate_report(lines, ["line_set"], metrics_by_subset)


def broker_choice_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `broker_metrics`, the model baseline: the broker's choices scored as predictions of the cheapest offer."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines = warehouse.labelled_lines("is_minimum", "delivered")
    metrics = lines.agg(*confusion_metrics(col("is_minimum"), col("delivered")))
    return warehouse.table("broker_metrics").replace(as_metric_table(metrics))
