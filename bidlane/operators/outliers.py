"""Outlier detection for rates and orders, based on standard deviations from the mean."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from bidlane.functions.columns import all_not_null, any_of
from bidlane.operators.joins import join_bucketed_lookup, skew_safe_join
from bidlane.sources.scratch import materialize

STDDEV_THRESHOLD = 2.5

# Columns of the clean lines required for outlier removal.
OUTLIER_INPUTS = ("order_ref", "created_at", "rate", "given_hours", "feet")

ORDER_FLAGS = {
    "best_rate": "rate_abnormal",
    "offer_count": "count_abnormal",
    "given_hours": "hours_abnormal",
    "feet": "feet_abnormal",
}


class Bounds(NamedTuple):
    """Inclusive range of a column's non-outlier values. Both bounds are None if it has no non-null values."""

    lower: float | None
    upper: float | None

    def broken_by(self, column: str) -> Column:
        return (col(column) < self.lower) | (col(column) > self.upper)


def compute_outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    deviations: float = STDDEV_THRESHOLD,
    floor: float = 0.0,
) -> dict[str, Bounds]:
    """Return each column's mean +/- `deviations` population standard deviations, with a lower bound of at least `floor`."""

    def build_bounds_expr(name: str) -> Column:
        # Clamp the mean: floating-point error can shift it off a constant column's value, making every row an outlier.
        mean = least(greatest(avg(name), F.min(name)), F.max(name))
        margin = deviations * stddev_pop(name)
        return array(
            when(mean.isNotNull(), greatest(mean - margin, lit(floor))), mean + margin
        )

    return {
        name: Bounds(*limits)
        for name, limits in zip(
            columns, df.agg(*map(build_bounds_expr, columns)).first()
        )
    }


def find_anomalies(
    df: DataFrame, column: str, deviations: float = STDDEV_THRESHOLD, floor: float = 0.0
) -> DataFrame:
    """Return the rows where `column` is an outlier, with the `direction` (low or high) and both bounds."""
    bounds = compute_outlier_bounds(df, [column], deviations, floor)[column]
    return df.filter(bounds.broken_by(column)).withColumns(
        {
            "direction": when(col(column) < bounds.lower, "low").otherwise("high"),
            "lower_bound": lit(bounds.lower).cast("double"),
            "upper_bound": lit(bounds.upper).cast("double"),
        }
    )


def find_outlier_orders(
    lines: DataFrame, deviations: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Return orders whose best rate, offer count, lead time or linear feet is an outlier, weighting orders equally."""
    cheapest = F.min(struct("rate", "created_at", "given_hours", "feet"))
    order_metrics = materialize(
        lines.filter(all_not_null("rate"))
        .groupBy("order_ref")
        .agg(
            cheapest["rate"].alias("best_rate"),
            count("*").alias("offer_count"),
            cheapest["given_hours"].alias("given_hours"),
            cheapest["feet"].alias("feet"),
        )
    )
    bounds = compute_outlier_bounds(order_metrics, list(ORDER_FLAGS), deviations)
    flags = {
        flag: bounds[metric].broken_by(metric) for metric, flag in ORDER_FLAGS.items()
    }
    return order_metrics.filter(any_of(flags.values())).withColumns(flags)


def drop_rate_outliers(
    lines: DataFrame, deviations: float = STDDEV_THRESHOLD, legacy: bool = False
) -> DataFrame:
    """Drop lines with a null or outlier rate. With `legacy`, drop only those with a null rate."""
    lines_with_rate = lines.filter(all_not_null("rate"))
    return (
        lines_with_rate
        if legacy
        else lines_with_rate.filter(
            ~compute_outlier_bounds(lines, ["rate"], deviations)["rate"].broken_by(
                "rate"
            )
        )
    )


def drop_outliers(
    lines: DataFrame,
    deviations: float = STDDEV_THRESHOLD,
    legacy: bool = False,
    is_bucketed: bool = False,
) -> DataFrame:
    """Drop lines with a null or outlier rate, and all lines of outlier orders.

    All bounds are computed from the original input, which is scanned three times. With `legacy`, a line with an
    outlier rate is kept unless its order is an outlier. A table bucketed by order (`is_bucketed`) has no skewed
    orders and is not shuffled.
    """
    outlier_orders = find_outlier_orders(lines, deviations).select("order_ref")
    filtered_lines = drop_rate_outliers(lines, deviations, legacy)
    if is_bucketed:
        return join_bucketed_lookup(filtered_lines, outlier_orders, "left_anti")
    return skew_safe_join(filtered_lines, outlier_orders, ["order_ref"], "left_anti")
