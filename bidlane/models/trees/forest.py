"""Random forest for binary classification (Breiman, 2001), for datasets too large for MLlib's per-row objects.

As in MLlib, each tree bootstraps the rows with Poisson weights, and each node takes the best Gini split among
sqrt(n_features) randomly sampled features. A single scan grows all trees by one level, with Spark aggregating the counts.
"""

from collections.abc import Iterator, Sequence
from math import ceil, exp, factorial, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, least, lit

from bidlane.models.learners import LABEL, TREE_BINS, RandomForest
from bidlane.models.trees.binning import MAX_BINS, feature_values
from bidlane.models.trees.boosting import Ensemble
from bidlane.models.trees.coding import bin_and_store
from bidlane.models.trees.columns import read_columns
from bidlane.models.trees.nodes import (
    TREE_SCHEMA,
    BinaryTree,
    deserialize_trees,
    serialize_trees,
)
from bidlane.operators.sampling import SEED
from bidlane.sources.scratch import scratch_scope

# Rows are routed through all trees in batches small enough to stay in the CPU cache.
_ROWS_PER_BATCH = 8_192
# Gains below this fraction of a node's purity are treated as rounding error.
_MIN_GAIN = 1e-12


class VotingForest(Ensemble):
    """Tree ensemble whose leaf values sum to the positive-class probability."""

    def answers(self, margin: Column) -> tuple[Column, Column]:
        probability = least(margin, lit(1.0))
        return (probability > 0.5).cast("double"), array(1 - probability, probability)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction, probabilities = self.answers(col("prediction"))
        output_cols = {
            "prediction": prediction,
            "probability": array_to_vector(probabilities),
        }
        return super()._transform(dataset).withColumns(output_cols)


def fit_forest(learner: RandomForest, train_df: DataFrame) -> VotingForest:
    trees = dict(enumerate(BinaryTree.leaf() for _ in range(learner.trees)))
    with scratch_scope():
        bins, blocks_df = bin_and_store(
            train_df.select(feature_values(train_df), LABEL), TREE_BINS
        )
        n_bins = bins.used.sum(axis=1)
        for depth in range(learner.max_depth):
            if levels := [
                _Level(tree_id, tree, n_bins)
                for tree_id, tree in trees.items()
                if tree.depth == depth
            ]:
                trees |= _split_levels(blocks_df, levels)
    for tree in trees.values():
        _merge_redundant_leaves(tree)
        tree["value"][:] /= learner.trees
    return VotingForest(bins, 0.0, trees.values(), False)


class _Level:
    """A tree's deepest `nodes`, their candidate split `features`, and their bin offsets in the counts array."""

    def __init__(self, number: int, tree: BinaryTree, n_bins: np.ndarray):
        self.number = number
        self.tree = tree
        self.nodes = np.flatnonzero(tree["depth"] == tree.depth)
        draws = np.random.default_rng([SEED, number, tree.depth]).random(
            (len(self.nodes), len(n_bins))
        )
        self.features = np.sort(draws.argsort(axis=1)[:, : ceil(sqrt(len(n_bins)))])
        self.sizes = n_bins[self.features]
        self.firsts = self.sizes.cumsum().reshape(self.sizes.shape) - self.sizes

    def add_rows(
        self,
        counts: np.ndarray,
        binned: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate row weights into `counts`, which has one entry per bin and label."""
        slots = self.tree.reach(binned) - self.nodes[0]
        rows = np.flatnonzero((slots >= 0) & (weights > 0))
        row_bins = binned.take(
            self.features.take(slots[rows], axis=0) + (rows * binned.shape[1])[:, None]
        )
        flat_idx = (
            2 * (self.firsts.take(slots[rows], axis=0) + row_bins) + labels[rows, None]
        )
        np.add.at(counts, flat_idx.ravel(), weights[rows].repeat(flat_idx.shape[1]))

    def split(self, counts: np.ndarray) -> BinaryTree:
        """Return a copy of the tree, splitting the nodes with sufficient gain in the fully aggregated `counts`.

        Each node's value is its positive-class fraction.
        """
        tree = BinaryTree(self.tree.nodes.copy())
        edges = np.arange(self.sizes.max())
        cumsum = np.vstack([[0, 0], counts.reshape(-1, 2).cumsum(axis=0)]).astype(float)
        offsets = self.firsts[..., None]
        sizes = self.sizes[..., None]
        left = (
            cumsum[offsets + np.minimum(edges + 1, sizes)] - cumsum[offsets]
        ).reshape(len(self.nodes), -1, 2)
        parent = left[:, -1:]
        gains = _purity(left) + _purity(parent - left) - _purity(parent)
        valid = np.flatnonzero((gains > _MIN_GAIN * _purity(parent)).any(axis=1))
        best = gains.argmax(axis=1)[valid]
        tree.split(
            self.nodes[valid],
            self.features[valid, best // len(edges)],
            best % len(edges),
            gains[valid, best],
        )
        totals = np.vstack(
            [
                parent[:, 0],
                np.hstack(
                    [left[valid, best], parent[valid, 0] - left[valid, best]]
                ).reshape(-1, 2),
            ]
        )
        weights = totals.sum(axis=1)
        tree["weight"][self.nodes[0] :], tree["value"][self.nodes[0] :] = (
            weights,
            totals[:, 1] / weights.clip(1),
        )
        return tree


def _split_levels(
    blocks_df: DataFrame, levels: Sequence[_Level]
) -> dict[int, BinaryTree]:
    """Grow each tree by one level and return the trees keyed by ID.

    Each tree's counts are merged in a single task, so only the trees are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(2 * level.sizes.sum(), np.int64) for level in levels]
        quantiles = _poisson_quantiles()
        for columns, labels in read_columns(batches):
            for start in range(0, len(labels), _ROWS_PER_BATCH):
                rows = slice(start, start + _ROWS_PER_BATCH)
                binned = columns[:, rows].T.copy()
                batch_labels = labels[rows].astype(np.int64)
                # Seed from the stored rows so the bootstrap weights are identical in every scan.
                seed = crc32(binned, crc32(batch_labels))
                for level, level_counts in zip(levels, counts):
                    weights = np.random.default_rng([seed, level.number, SEED]).choice(
                        quantiles, len(binned)
                    )
                    level.add_rows(level_counts, binned, batch_labels, weights)
        for idx, level_counts in enumerate(counts):
            yield pa.record_batch({"place": [idx], "counts": [level_counts.tobytes()]})

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for idx, level_counts in zip(batch["place"].to_pylist(), batch["counts"]):
                counts[idx] = counts.get(idx, 0) + np.frombuffer(
                    level_counts.as_buffer(), np.int64
                )
        for idx, level_counts in counts.items():
            yield from serialize_trees(
                {levels[idx].number: levels[idx].split(level_counts)}
            ).to_batches()

    counts_df = blocks_df.mapInArrow(
        count_partition, "place long, counts binary"
    ).repartition("place")
    return deserialize_trees(
        counts_df.mapInArrow(merge_and_split, TREE_SCHEMA).toArrow()
    )


def _merge_redundant_leaves(tree: BinaryTree) -> None:
    """Merge sibling leaves that predict the same class into their parent, bottom-up, as MLlib does."""
    for depth in reversed(range(tree.depth)):
        is_leaf = tree["left"] == np.arange(len(tree.nodes))
        parents = np.flatnonzero((tree["depth"] == depth) & ~is_leaf)
        children = tree["left"][parents] + [[0], [1]]
        merged = parents[
            is_leaf[children].all(axis=0) & np.equal(*(tree["value"][children] > 0.5))
        ]
        tree["left"][merged], tree["edge"][merged], tree["gain"][merged] = (
            merged,
            MAX_BINS - 1,
            0,
        )


def _poisson_quantiles(count: int = 1 << 16) -> np.ndarray:
    """Return evenly spaced quantiles of the Poisson distribution with mean 1."""
    return np.searchsorted(
        np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
        (np.arange(count) + 0.5) / count,
    )


def _purity(counts: np.ndarray) -> np.ndarray:
    return np.square(counts).sum(axis=-1) / counts.sum(axis=-1).clip(1)
