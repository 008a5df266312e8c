"""Descriptive statistics over whole tables."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from bidlane.functions.columns import all_not_null
from bidlane.operators.quantiles import exact_quantiles

RARE_VALUE_THRESHOLD = 0.005
RARE_LABEL = "Other"


def build_aggregate_report(
    df: DataFrame,
    key_columns: Sequence[str],
    aggregates: Mapping[tuple, Sequence[Column]],
) -> DataFrame:
    """Build a small report in a single pass, with one row per key: its values in `key_columns`, then its aggregates.

    Unlike with `groupBy`, the aggregated subsets may overlap, and an empty subset still produces a row.
    """
    report_rows = (
        struct(
            *(lit(value).alias(name) for name, value in zip(key_columns, key)), *columns
        )
        for key, columns in aggregates.items()
    )
    return df.select(inline(array(*report_rows)))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles. Scans `df` twice."""
    aggregates = {
        (name,): [
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("sd"),
        ]
        for name in columns
    }
    moments_df = build_aggregate_report(df, ["column_name"], aggregates)
    quantiles = {
        "min_value": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_value": 1.0,
    }
    return moments_df.join(
        exact_quantiles(df, [], columns, quantiles), "column_name", "left"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns in one pass, excluding nulls pairwise.

    The result is null when a column is constant, whereas Spark's `corr` fails in that case under ANSI mode.
    """

    def build_pair_aggregates(x: str, y: str) -> list[Column]:
        coefficient = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
        correlation = signum(coefficient) if x == y else coefficient
        return [regr_count(y, x).alias("pair_count"), correlation.alias("correlation")]

    aggregates = {
        pair: build_pair_aggregates(*sorted(pair))
        for pair in product(columns, repeat=2)
    }
    return build_aggregate_report(df, ["column_a", "column_b"], aggregates)


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return counts and densities for equal-width bins between the minimum and maximum, including empty bins.

    The maximum falls in the last bin. A constant column gets a range of width 1. Scans `df` twice.
    """
    non_null_df = df.filter(all_not_null(column))
    total, low, high = non_null_df.agg(count("*"), F.min(column), F.max(column)).first()
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_width = (high - low) / bins
    bin_index = least(floor(bins * (col(column) - low) / (high - low)), lit(bins - 1))
    empty_bins_df = df.sparkSession.range(
        0, bins if total else 0, numPartitions=1
    ).select("id", lit(0))
    binned_df = non_null_df.select(
        bin_index.alias("bin"), lit(1).alias("weight")
    ).union(empty_bins_df)
    bin_start = low + col("bin") * bin_width
    return (
        binned_df.groupBy("bin")
        .agg(F.sum("weight").alias("value_count"))
        .select(
            col("bin").cast("int").alias("bin_no"),
            bin_start.alias("bin_start"),
            (bin_start + bin_width).alias("bin_end"),
            "value_count",
            (col("value_count") / (total * bin_width)).alias("density"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values in one pass, returning `column_name`, `value` (string or null) and `row_count`."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def bucket_rare_values(
    df: DataFrame,
    output_columns: Mapping[str, str],
    share: float = RARE_VALUE_THRESHOLD,
) -> DataFrame:
    """Copy each column to its name in `output_columns`, replacing empty strings and rare values with "Other".

    A value is rare if its fraction of the rows is below `share`. Each column has at most 1 / share frequent values,
    so they can be inlined as literals to avoid shuffling the input rows.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    counts_df = value_counts(df, list(output_columns))
    threshold = Fraction(str(share))
    total_rows = (
        counts_df.groupBy("column_name")
        .agg(F.sum("row_count").alias("rows"))
        .agg(F.max("rows"))
        .scalar()
    )
    meets_threshold = (
        col("row_count") * threshold.denominator >= total_rows * threshold.numerator
    )
    frequent_rows = [
        row for row in counts_df.filter(meets_threshold).collect() if row.value
    ]

    def bucket_column(name: str) -> Column:
        is_frequent = col(name).isin(
            [row.value for row in frequent_rows if row.column_name == name]
        )
        return when(is_frequent, col(name)).when(all_not_null(name), RARE_LABEL)

    return df.withColumns(
        {
            output_name: bucket_column(name)
            for name, output_name in output_columns.items()
        }
    )
