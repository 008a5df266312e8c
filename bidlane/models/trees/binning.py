"""Discretise each feature into a one-byte bin index using exact quantile thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, sort_array, when

from bidlane.models.encoding import feature_array
from bidlane.operators.windows import Sum, row_count, with_group_windows
from bidlane.sources.scratch import materialize, scratch_scope

BLOCK_ROWS_SETTING = "spark.bidlane.treeBlockRows"
DEFAULT_BLOCK_ROWS = 250_000

MAX_BINS = 256
VALUE_COUNTS_SCHEMA = "pos int, col float, count long"

_COUNT_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class Bins:
    """Ascending `thresholds` per feature. A value's bin is the number of thresholds <= it; NaN maps to the last bin."""

    thresholds: list[list[float]]

    @property
    def used(self) -> np.ndarray:
        """Boolean mask of the bins each feature has, with shape (number of features, largest bin count)."""
        num_bins = np.array([len(thresholds) + 1 for thresholds in self.thresholds])
        return np.arange(num_bins.max()) < num_bins[:, None]

    def spread(self, sums: np.ndarray) -> np.ndarray:
        """Expand the last axis, which has one entry per `used` bin, into zero-padded (feature, bin) axes."""
        padded = np.zeros((*sums.shape[:-1], *self.used.shape))
        padded[..., self.used] = sums
        return padded

    def of(self, vectors: pa.ListArray) -> np.ndarray:
        """Return a row of bin indices for each `feature_values` array."""
        values = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.thresholds))
        )
        binned = np.empty(values.shape, np.uint8)
        for feature, thresholds in enumerate(self.thresholds):
            binned[:, feature] = np.searchsorted(
                np.float32(thresholds), values[:, feature], "right"
            )
        return binned


def block_rows(spark: SparkSession) -> int:
    """Return the configured number of binned rows that a task holds in memory at once."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def feature_values(encoded_df: DataFrame) -> Column:
    """Return the features as a single-precision array, which masks rounding differences due to summation order."""
    return feature_array(encoded_df).cast("array<float>").alias("values")


def fit_bins(rows: DataFrame, max_bins: int = MAX_BINS) -> Bins:
    """Fit bins to `feature_values` rows: one per value for low-cardinality features, otherwise roughly equal-frequency.

    Sampled or sketch-based quantiles would depend on partitioning and make training non-deterministic.
    """
    return fit_bins_from_counts(
        rows.select("values").mapInArrow(_count_values, VALUE_COUNTS_SCHEMA), max_bins
    )


def fit_bins_from_counts(partial_counts_df: DataFrame, max_bins: int) -> Bins:
    """Fit bins from partial counts in `VALUE_COUNTS_SCHEMA`, where `pos` is the feature index and `col` its value."""
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must be from 2 to {MAX_BINS}")
    with scratch_scope():
        counts_df = materialize(
            partial_counts_df.groupBy("pos", "col").agg(F.sum("count").alias("count"))
        )
        group_aggs = {"total": Sum(col("count")), "distinct": row_count()}
        preceding_aggs = {"below": Sum(col("count")), "rank": row_count()}
        ranked_df = with_group_windows(
            counts_df, ["pos"], ["col"], whole=group_aggs, preceding=preceding_aggs
        )
        quantile_bin = floor(
            (col("below") + col("count") / 2) / col("total") * max_bins
        )
        bin_index = when(col("distinct") <= max_bins, col("rank")).otherwise(
            quantile_bin
        )
        lower_bounds_df = ranked_df.groupBy("pos", bin_index).agg(
            F.min("col").alias("lowest")
        )
        bounds_by_feature = sorted(
            lower_bounds_df.groupBy("pos")
            .agg(sort_array(collect_list("lowest")))
            .collect()
        )
    return Bins([bounds[1:] for _, bounds in bounds_by_feature])


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial value counts for each feature, buffering a few batches at a time."""

    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = zip(
            *(np.unique(column, return_counts=True) for column in np.hstack(buffer))
        )
        feature_indices = np.arange(len(values), dtype=np.int32).repeat(
            list(map(len, values))
        )
        return pa.record_batch(
            {
                "pos": feature_indices,
                "col": np.concatenate(values),
                "count": np.concatenate(counts),
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(
            batch["values"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        )
        if sum(chunk.nbytes for chunk in buffer) >= _COUNT_BUFFER_BYTES:
            yield count_buffer(buffer)
            buffer = []
    if any(chunk.size for chunk in buffer):
        yield count_buffer(buffer)
