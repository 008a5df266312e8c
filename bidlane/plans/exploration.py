"""Exploratory analysis jobs for offer lines: distributions, correlations and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from bidlane.operators.lines import LINE_KEY, build_lines_with_lineage
from bidlane.operators.quantiles import compute_quartile_fences, filter_within_fences
from bidlane.operators.sampling import SEED, sample_exactly, sample_fraction
from bidlane.operators.statistics import correlations, describe, histogram
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.inputs import read_table
from bidlane.sources.schemas import OFFERS, ORDERS
from bidlane.sources.scratch import materialize

_PRICE_FACTORS = ("rate_usd", "miles", "feet", "remaining_hours", "business_hours")
_CLEAN_NUMERIC_COLUMNS = (
    "rate",
    "miles",
    "feet",
    "load_bar_count",
    "estimated_cost",
    "given_hours",
    "remaining_hours",
)


def rate_quartile_fences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row with the offer price quartiles, the IQR fences, and the count and mean of prices within them."""
    prices = Warehouse(spark, data_dir, output_dir).cost_lines("rate_usd")
    fences = compute_quartile_fences(prices, "rate_usd")
    inlier_rate = when(fences.enclose("rate_usd"), col("rate_usd"))
    return prices.agg(
        count("rate_usd").alias("rate_count"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in fences._asdict().items()
        ),
        count(inlier_rate).alias("kept_count"),
        avg(inlier_rate).alias("kept_mean"),
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute Pearson correlations between price, distance, load length and time to pickup over the cost lines."""
    return correlations(
        Warehouse(spark, data_dir, output_dir).cost_lines(*_PRICE_FACTORS),
        _PRICE_FACTORS,
    )


def describe_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the clean lines' numeric columns."""
    return describe(
        Warehouse(spark, data_dir, output_dir).clean_lines(*_CLEAN_NUMERIC_COLUMNS),
        _CLEAN_NUMERIC_COLUMNS,
    )


def feet_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, bins: int = 20
) -> DataFrame:
    """Build load length histograms at line and order grain. They differ because some loads receive more offers."""
    lines = Warehouse(spark, data_dir, output_dir).clean_lines(
        "order_ref", "created_at", "feet"
    )
    first_feet = F.min(struct("created_at", "feet"))["feet"].alias("feet")
    orders = materialize(lines.groupBy("order_ref").agg(first_feet).select("feet"))
    by_line = histogram(lines, "feet", bins).select(lit("line").alias("grain"), "*")
    by_order = histogram(orders, "feet", bins).select(lit("order").alias("grain"), "*")
    return by_line.unionByName(by_order)


def sample_plot_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 1000,
    seed: int = SEED
) -> DataFrame:
    """Return a fixed-size random sample of lines for a scatter plot, excluding price outliers."""
    lines = Warehouse(spark, data_dir, output_dir).cost_lines(
        *LINE_KEY, *_PRICE_FACTORS
    )
    return sample_exactly(filter_within_fences(lines, "rate_usd"), size, seed)


def sample_line_fraction(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.005, seed: int = SEED
) -> DataFrame:
    """Sample a random fraction of all lines, before cleaning, for ad hoc analysis."""
    lines = build_lines_with_lineage(
        *(
            read_table(spark, data_dir, feed, traceable=True)
            for feed in (OFFERS, ORDERS)
        )
    )
    sample = sample_fraction(lines, ["offer_place", "order_place"], fraction, seed)
    return sample.select(*LINE_KEY, "offer_type", "rate_usd", "miles", "feet")
