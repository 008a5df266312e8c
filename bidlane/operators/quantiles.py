"""Exact quantiles for groups of any size.

Spark's built-in exact `percentile` holds all of a group's values in one task's memory. This module instead counts
each distinct value, ranks the values with a distributed cumulative sum, and selects those at the target positions.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from bidlane.functions.columns import all_not_null
from bidlane.operators.windows import Sum, with_group_windows
from bidlane.sources.scratch import materialize

IQR_MULTIPLIER = 1.5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    midpoint: bool = False,
) -> DataFrame:
    """Return one row per group and `column_name` with non-null values, and one column per entry in `probabilities`.

    For n sorted values, quantile p is at position (n - 1) * p. A position between two values is interpolated
    linearly, or with `midpoint` takes their average.
    """
    group_keys = [*keys, "column_name"]
    numeric_df = df.select(*keys, *(col(name).cast("double") for name in columns))
    unpivoted = numeric_df.unpivot(
        list(keys), list(columns), "column_name", "value"
    ).filter(all_not_null("value"))
    value_counts = materialize(unpivoted.groupBy(*group_keys, "value").count())
    count_sum = Sum(col("count"))
    ranked = with_group_windows(
        value_counts,
        group_keys,
        ["value"],
        whole={"total": count_sum},
        preceding={"below": count_sum},
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return (
            (low + high) / 2 if midpoint else low + (high - low) * F.max(position % 1)
        )

    return ranked.groupBy(*group_keys).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `median_<column>` for each column, with one row per group that has a non-null value in any of them."""
    medians = exact_quantiles(df, keys, columns, {"median": 0.5}, midpoint=True)
    return medians.groupBy(*keys).agg(
        *(
            F.max(when(col("column_name") == name, col("median"))).alias(
                f"median_{name}"
            )
            for name in columns
        )
    )


class QuartileFences(NamedTuple):
    """A column's midpoint-interpolated quartiles and Tukey fences. All are None if it has no non-null values."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def enclose(self, column: str) -> Column:
        """Check that `column` is strictly between the fences."""
        return (col(column) > self.lower_fence) & (col(column) < self.upper_fence)


def compute_quartile_fences(
    df: DataFrame, column: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> QuartileFences:
    """Compute Tukey fences at `iqr_multiplier` interquartile ranges below Q1 and above Q3."""
    quartiles = exact_quantiles(
        df, [], [column], {"q1": 0.25, "q3": 0.75}, midpoint=True
    ).first()
    if quartiles is None:
        return QuartileFences()
    margin = iqr_multiplier * (quartiles.q3 - quartiles.q1)
    return QuartileFences(
        quartiles.q1, quartiles.q3, quartiles.q1 - margin, quartiles.q3 + margin
    )


def filter_within_fences(
    df: DataFrame, column: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows where `column` is strictly between its Tukey fences. The input is scanned twice."""
    return df.filter(
        compute_quartile_fences(df, column, iqr_multiplier).enclose(column)
    )
