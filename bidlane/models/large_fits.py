"""Fit models on datasets too large for MLlib, which caches several deserialized copies of the rows in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidlane.models.encoding import FEATURES
from bidlane.models.learners import (
    LABEL,
    GradientBoostedTrees,
    RandomForest,
    Learner,
    LeastSquares,
    Logistic,
    MajorityBaseline,
    MeanBaseline,
    DecisionTree,
)
from bidlane.models.logistic import fit_logistic
from bidlane.models.trees.boosting import PenalisedBoosting
from bidlane.models.trees.deep_tree import DeepTree
from bidlane.models.trees.forest import fit_forest
from bidlane.models.trees.shallow import MAX_DEPTH, fit_boosted, fit_class_tree
from bidlane.sources.scratch import create_small_dataframe

CACHED_ROWS_SETTING = "spark.bidlane.cachedFitRows"
DEFAULT_CACHED_ROWS = 300_000

# Every scan recomputes the margins from all previous trees, which is only efficient for small ensembles.
_MAX_REPLAYED_TREES = 50


def is_large(spark: SparkSession, row_count: int) -> bool:
    return row_count > int(
        spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS))
    )


def fit_from_aggregates(
    learner: Learner, examples: DataFrame
) -> list[Transformer] | None:
    """Fit `learner` on uncached examples whose `features` are arrays. Return None if only MLlib can fit it."""
    match learner:
        case MeanBaseline() | MajorityBaseline() | DeepTree() | PenalisedBoosting():
            return learner.fit(examples)
        case DecisionTree() if learner.max_depth <= MAX_DEPTH:
            return [fit_class_tree(learner, examples)]
        case GradientBoostedTrees() if (
            learner.max_depth <= MAX_DEPTH and learner.trees <= _MAX_REPLAYED_TREES
        ):
            return [fit_boosted(learner, examples)]
        case RandomForest() if learner.max_depth > 0:
            return [fit_forest(learner, examples)]
        case LeastSquares():
            return learner.fit(*_build_moment_matched_rows(examples))
        case Logistic():
            return [fit_logistic(examples)]
    return None


def _build_moment_matched_rows(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return two synthetic rows per column matching the examples' means and covariances, and the example count.

    Least squares depends only on these moments, so both datasets have the same solution. Values are shifted by the
    first example, which keeps the sums small, and exactly zero for a constant column.
    """
    origin = np.append(*examples.select(FEATURES, LABEL).first())

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(origin) + 1,) * 2)
        for batch in batches:
            matrix = batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1)
            shifted = np.column_stack(
                [
                    np.ones(len(batch)),
                    matrix - origin[:-1],
                    batch[LABEL].to_numpy() - origin[-1],
                ]
            )
            sums += shifted.T @ shifted
        yield pa.record_batch({"cell": np.arange(sums.size), "product": sums.ravel()})

    cells = (
        examples.mapInArrow(sum_cross_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    sums = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(len(origin) + 1, -1)
    count = sums[0, 0]
    means = sums[0, 1:] / sums[0, 0]
    covariances = sums[1:, 1:] / count - np.outer(means, means)
    stddevs = np.sqrt(covariances.diagonal().clip(0))
    divisors = np.where(stddevs > 0, stddevs, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances / np.outer(divisors, divisors)
    )
    offsets = (eigenvectors * np.sqrt(len(origin) * eigenvalues.clip(0))).T * stddevs
    rows = [
        (row[:-1], row[-1])
        for row in (origin + means + np.vstack([offsets, -offsets])).tolist()
    ]
    df = create_small_dataframe(
        examples.sparkSession, rows, f"{FEATURES} array<double>, {LABEL} double"
    ).coalesce(1)
    vector = array_to_vector(col(FEATURES)).alias(
        FEATURES, metadata={"ml_attr": {"num_attrs": len(origin) - 1}}
    )
    return df.select(vector, LABEL), int(count)
