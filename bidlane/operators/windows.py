"""Row positions and running aggregates that stay parallel on skewed data.

A standard window sends each group to one task. Here, skewed groups are range-partitioned, each partition is
processed independently, and a small table of per-partition aggregates combines the results across partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from bidlane.functions.columns import constant_array
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.bidlane.hotGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 50_000

_SAMPLE_ROWS_PER_SKEWED_GROUP = 500
_SLICE = "_slice"


@dataclass(frozen=True)
class Sum:
    """The sum of `value`, or 0 for an empty window frame."""

    value: Column

    def aggregate(self) -> Column:
        return F.sum(self.value)

    def over(self, window: WindowSpec) -> Column:
        return coalesce(self.aggregate().over(window), lit(0))

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        return left + right


@dataclass(frozen=True)
class Min:
    """The minimum of `value`, or null for an empty window frame."""

    value: Column

    def aggregate(self) -> Column:
        return F.min(self.value)

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate().over(window)

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        return least(left, right)


Measures = Mapping[str, Sum | Min]


def row_count() -> Sum:
    """Return a measure that counts rows. Over the preceding rows, it gives each row's zero-based position."""
    return Sum(lit(1))


def with_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    whole: Measures | None = None,
    preceding: Measures | None = None,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Add the `whole` measures over each row's entire group and the `preceding` measures over its earlier rows.

    Null keys are grouped like any other value, and ties in `order` are broken arbitrarily. Skew detection scans the
    keys up front, so `rows` should be cheap to recompute. To skip that scan, set `hot_hashes` to the result of
    `find_skewed_group_hashes` for a table with a similar key distribution.
    """
    whole, preceding = whole or {}, preceding or {}
    return _apply_with_skew_handling(
        rows,
        keys,
        small_groups=_build_window_columns(keys, order, whole, preceding),
        hot_groups=lambda skewed_df: _with_range_partitioned_windows(
            skewed_df, keys, order, whole, preceding
        ),
        hot_hashes=hot_hashes,
    )


def with_prior_aggregates(
    rows: DataFrame, keys: Sequence[str], time_col: str, measures: Measures
) -> DataFrame:
    """Add measures over the rows in each group with a strictly earlier `time_col`, excluding ties.

    Times must be integers, and keys and times must not be null. As with `with_group_windows`, `rows` should be cheap
    to recompute.
    """
    time_keys = [*keys, time_col]

    def process_skewed_groups(skewed_df: DataFrame) -> DataFrame:
        # Pre-aggregate rows with the same key and time so that a partition boundary cannot split ties.
        per_time_df = _aggregate_measures(skewed_df, time_keys, measures)
        return skew_safe_join(
            skewed_df,
            _with_range_partitioned_windows(
                per_time_df, keys, [time_col], {}, _to_merge_measures(measures)
            ),
            time_keys,
        )

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return _apply_with_skew_handling(
        rows,
        keys,
        {name: measure.over(prior_window) for name, measure in measures.items()},
        process_skewed_groups,
    )


def with_global_position(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row number by `order`, using one range shuffle. Ties get consecutive positions."""
    sorted_df = _partition_by_range(rows, order).sortWithinPartitions(*order)
    # These IDs are consecutive within each partition.
    id_columns = {_SLICE: spark_partition_id(), name: monotonically_increasing_id()}
    numbered_df = materialize(sorted_df.withColumns(id_columns))
    partition_stats = sorted(
        numbered_df.groupBy(_SLICE)
        .agg(count("*").alias("size"), F.min(name).alias("first"))
        .collect()
    )
    start_positions = accumulate((stats.size for stats in partition_stats), initial=0)
    offset_by_partition = {
        stats[_SLICE]: start - stats.first
        for stats, start in zip(partition_stats, start_positions)
    }
    offsets = constant_array(
        [
            offset_by_partition.get(i)
            for i in range(max(offset_by_partition, default=0) + 1)
        ],
        "bigint",
    )
    return numbered_df.withColumn(name, col(name) + get(offsets, col(_SLICE))).drop(
        _SLICE
    )


def find_skewed_group_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    return [group.key_hash for group in detect_skewed_groups(rows, keys).collect()]


def detect_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the `key_hash` of each group in `transform(rows)` estimated to be too large for one task.

    The estimate affects only the execution plan, not the results. With P shuffle partitions, at most P groups are
    returned, since any group outside the P largest is smaller than the average partition.
    """
    conf = rows.sparkSession.conf
    skew_threshold = int(
        conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_SKEWED_GROUP / skew_threshold)
    group_counts_df = (
        transform(rows.sample(fraction, seed=0))
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    skewed_groups_df = group_counts_df.filter(
        col("count") > skew_threshold * fraction
    ).orderBy(desc("count"))
    return skewed_groups_df.limit(int(conf.get("spark.sql.shuffle.partitions"))).select(
        "key_hash"
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    small_groups: dict[str, Column],
    hot_groups: Callable[[DataFrame], DataFrame],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Add the `small_groups` window columns to non-skewed groups, and apply `hot_groups` to any skewed groups."""
    hot_hashes = (
        find_skewed_group_hashes(rows, keys) if hot_hashes is None else hot_hashes
    )
    if not hot_hashes:
        return rows.withColumns(small_groups)
    is_skewed = xxhash64(*keys).isin(hot_hashes)
    return (
        rows.filter(~is_skewed)
        .withColumns(small_groups)
        .unionByName(hot_groups(rows.filter(is_skewed)))
    )


def _aggregate_measures(
    rows: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(measure.aggregate().alias(name) for name, measure in measures.items())
    )


def _to_merge_measures(measures: Measures) -> Measures:
    """Return measures that merge the partial aggregates produced by `_aggregate_measures`."""
    return {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }


def _build_window_columns(
    keys: Sequence[str], order: Sequence[str], whole: Measures, preceding: Measures
) -> dict:
    group_window = Window.partitionBy(*keys).orderBy(*(order or keys))
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: measure.over(full_window) for name, measure in whole.items()},
        **{name: measure.over(preceding_window) for name, measure in preceding.items()},
    }


def _partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order`, allowing identical rows to span partitions.

    The input partition ID breaks ties. Unlike a random salt, it is stable across task retries.
    """
    return (
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
    )


def _with_range_partitioned_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    whole: Measures,
    preceding: Measures,
) -> DataFrame:
    if preceding:
        partitioned_df = materialize(
            _partition_by_range(rows, [*keys, *order]).withColumn(
                _SLICE, spark_partition_id()
            )
        )
    else:
        # Whole-group aggregates do not depend on row order, so skip the repartition.
        partitioned_df = rows.withColumn(_SLICE, lit(0))
    join_key = struct(*keys, _SLICE).alias("_piece")
    measures = {**whole, **preceding}
    # One row per skewed group plus one per partition boundary: at most twice the number of shuffle partitions.
    cross_partition_df = (
        _aggregate_measures(partitioned_df, [*keys, _SLICE], measures)
        .withColumns(
            _build_window_columns(
                keys, [_SLICE], _to_merge_measures(whole), _to_merge_measures(preceding)
            )
        )
        .select(join_key, struct(*measures).alias("_carried"))
    )
    within_partition_df = partitioned_df.withColumns(
        _build_window_columns([*keys, _SLICE], order, {}, preceding)
    ).select("*", join_key)
    return within_partition_df.join(broadcast(cross_partition_df), "_piece").select(
        *(name for name in rows.columns if name not in measures),
        *(col("_carried")[name].alias(name) for name in whole),
        *(
            measure.merge(col(name), col("_carried")[name]).alias(name)
            for name, measure in preceding.items()
        ),
    )
