"""MLlib-style decision trees and gradient boosting for datasets too large for MLlib's per-row objects.

Impurities, losses and parameters match MLlib's, but rows use one byte per feature, are written once, and are binned
at exact rather than sampled quantiles. Each level requires one scan, in which each task returns one histogram.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from bidlane.functions.columns import constant_array, without_codegen
from bidlane.models.learners import (
    BOOSTED_BINS,
    LABEL,
    TREE_BINS,
    GradientBoostedTrees,
    BoostedClassifier,
    DecisionTree,
)
from bidlane.models.persistence import StoredModel
from bidlane.models.trees.binning import Bins, feature_values
from bidlane.models.trees.boosting import Ensemble
from bidlane.models.trees.coding import bin_and_store
from bidlane.models.trees.columns import Classes, Residuals, aggregate_histograms
from bidlane.models.trees.expressions import can_inline_trees, build_leaf_expression
from bidlane.models.trees.nodes import BinaryTree, deserialize_trees, serialize_trees
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import scratch_scope

# Limit the depth because the number of histograms doubles with each level.
MAX_DEPTH = 8

# Gains below this fraction of a node's purity are treated as rounding error.
_MIN_GAIN = 1e-12


class ClassTree(StoredModel):
    """Decision tree classifier that adds `probability` and `prediction` columns.

    `probability` holds the leaf's class proportions (`shares`) in ascending label order, and `prediction` is its
    majority class.
    """

    takes_arrays = True

    def __init__(self, bins: Bins, tree: BinaryTree, probabilities: list[list[float]]):
        super().__init__()
        self.bins = bins
        self.tree = tree
        self.shares = probabilities

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total gain. Named to match MLlib's tree models."""
        gains = np.bincount(
            self.tree["feature"], self.tree["gain"], len(self.bins.thresholds)
        )
        return DenseVector(gains / (gains.sum() or 1))

    @property
    def is_small(self) -> bool:
        return can_inline_trees([self.tree])

    def expression(self, feature_sql: Sequence[str]) -> Column:
        """Build a column expression for the leaf ID from the SQL expression of each feature."""
        return without_codegen(0) + build_leaf_expression(
            self.tree, self.bins, feature_sql, range(len(self.tree.nodes))
        )

    def answers(self, leaf: Column) -> tuple[Column, Column]:
        """Return the prediction and the array of class probabilities for a leaf."""
        labels = constant_array(self.tree["value"].tolist(), "double")
        return (
            labels[leaf.cast("int")].cast("bigint"),
            constant_array(self.shares, "array<double>")[leaf.cast("int")],
        )

    def write_to(self, folder: Folder) -> None:
        folder.create_json(
            "tree.json",
            [
                self.bins.thresholds,
                serialize_trees({0: self.tree}).to_pydict(),
                self.shares,
            ],
        )

    @classmethod
    def read_from(cls, folder: Folder) -> "ClassTree":
        thresholds, nodes, probabilities = folder.read_json("tree.json")
        return cls(
            Bins(thresholds), deserialize_trees(pa.table(nodes))[0], probabilities
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, tree = self.bins, self.tree

        @arrow_udf("long")
        def predict_leaf(values: pa.Array) -> pa.Array:
            return pa.array(tree.reach(bins.of(values)))

        prediction, probabilities = self.answers(col("prediction"))
        output_cols = {
            "prediction": prediction,
            "probability": array_to_vector(probabilities),
        }
        return dataset.withColumn(
            "prediction", predict_leaf(feature_values(dataset))
        ).withColumns(output_cols)


def fit_class_tree(learner: DecisionTree, train_df: DataFrame) -> ClassTree:
    def compute_stats(counts: np.ndarray) -> np.ndarray:
        n_rows = counts.sum(axis=1, keepdims=True)
        return np.hstack([n_rows, n_rows, counts])

    with scratch_scope():
        grower = _Grower.of(learner, train_df, TREE_BINS)
        classes = Classes.of(train_df)
        tree, probabilities = grower.grow(classes, compute_stats)
    tree["value"][:] = classes.labels[probabilities.argmax(axis=1)]
    return ClassTree(grower.bins, tree, probabilities.tolist())


def fit_boosted(learner: GradientBoostedTrees, train_df: DataFrame) -> Ensemble:
    is_classifier = isinstance(learner, BoostedClassifier)
    positive_weight = learner.positive_weight
    trees = []

    def compute_stats(sums: np.ndarray) -> np.ndarray:
        weighted = sums[:, 0] + positive_weight * sums[:, 1]
        return np.stack([sums.imag.sum(axis=1), weighted.imag, weighted.real], axis=1)

    with scratch_scope():
        grower = _Grower.of(learner, train_df, BOOSTED_BINS)
        while len(trees) < learner.trees:
            tree, means = grower.grow(Residuals(trees, is_classifier), compute_stats)
            tree["value"][:] = means[:, 0] * (learner.learning_rate if trees else 1)
            trees.append(tree)
    if is_classifier:
        # MLlib's margin is half the log-odds.
        for tree in trees:
            tree["value"][:] *= 2
    return Ensemble(grower.bins, 0.0, trees, is_classifier)


@dataclass(frozen=True)
class _Grower:
    blocks: DataFrame
    bins: Bins
    max_depth: int
    min_leaf_lines: int

    @classmethod
    def of(
        cls,
        learner: DecisionTree | GradientBoostedTrees,
        train_df: DataFrame,
        max_bins: int,
    ) -> "_Grower":
        input_df = train_df.select(feature_values(train_df), LABEL)
        bins, blocks_df = bin_and_store(input_df, max_bins)
        return cls(blocks_df, bins, learner.max_depth, max(learner.min_leaf_lines, 1))

    def grow(
        self, target: Classes | Residuals, stats_fn: Callable
    ) -> tuple[BinaryTree, np.ndarray]:
        """Grow a tree and return it with the target means of each node.

        `stats_fn` converts the target's per-group aggregates to row count, weight and sums. Only the sibling with
        fewer rows is aggregated; the other is derived from the parent by histogram subtraction.
        """
        tree, level = BinaryTree.leaf(), np.arange(1)
        histograms = self._histograms(target, stats_fn, tree, level)
        totals = histograms[:, :, 0].sum(axis=-1)
        while tree.depth < self.max_depth:
            left = histograms.cumsum(axis=-1)
            right, purity = left[..., -1:] - left, _purity(left[..., -1:])
            gains = _purity(left) + _purity(right) - purity
            is_valid = (np.minimum(left[:, 0], right[:, 0]) >= self.min_leaf_lines) & (
                gains > _MIN_GAIN * purity
            )
            if not len(to_split := np.flatnonzero(is_valid.any(axis=(1, 2)))):
                break
            gains = (gains * is_valid)[to_split].reshape(len(to_split), -1)
            features, edges = np.divmod(gains.argmax(axis=1), histograms.shape[-1])
            level = tree.split(level[to_split], features, edges, gains.max(axis=1))
            child_stats = np.hstack(
                [side[to_split, :, features, edges] for side in (left, right)]
            ).reshape(len(level), -1)
            totals = np.vstack([totals, child_stats])
            if tree.depth < self.max_depth:
                smaller = np.arange(0, len(level), 2) + (
                    child_stats[1::2, 0] < child_stats[::2, 0]
                )
                histograms = histograms[to_split].repeat(2, axis=0)
                histograms[smaller] = self._histograms(
                    target, stats_fn, tree, level[smaller]
                )
                histograms[smaller ^ 1] -= histograms[smaller]
        tree["weight"][:] = totals[:, 1]
        return tree, totals[:, 2:] / totals[:, 1:2]

    def _histograms(
        self,
        target: Classes | Residuals,
        stats_fn: Callable,
        tree: BinaryTree,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Compute histograms indexed by leaf, statistic, feature and bin."""
        bins = self.bins

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (
                sums := aggregate_histograms(batches, bins, target, tree, leaves)
            ) is not None:
                yield pa.record_batch({"sums": [stats_fn(sums).tobytes()]})

        sums = sum(
            np.frombuffer(buf)
            for (buf,) in self.blocks.mapInArrow(sum_partition, "sums binary").collect()
        )
        return bins.spread(sums.reshape(len(leaves), -1, bins.used.sum()))


def _purity(stats: np.ndarray) -> np.ndarray:
    """Return the total of the squared sums divided by the weight.

    A split increases this by its weighted reduction in Gini impurity or variance.
    """
    return np.square(stats[:, 2:]).sum(axis=1) / np.where(
        stats[:, 1] > 0, stats[:, 1], np.inf
    )
