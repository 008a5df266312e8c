"""Split selection for classification trees, using row counts per node, class and bin.

Counts are sparse, so the cost scales with the number of rows regardless of the number of nodes and classes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bidlane.models.trees.binning import MAX_BINS
from bidlane.models.trees.nodes import BinaryTree

_BIN_BITS = (MAX_BINS - 1).bit_length()


class ClassCounts(NamedTuple):
    """Sparse row counts for one feature, sorted by node, label and bin."""

    node: np.ndarray
    label: np.ndarray
    bin: np.ndarray
    lines: np.ndarray


class Splits(NamedTuple):
    """Row count, majority label and best split per node. `gain` is negative if the node has no valid split."""

    lines: np.ndarray
    label: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    edge: np.ndarray
    left_lines: np.ndarray


def count_classes(
    nodes: np.ndarray, labels: np.ndarray, binned: np.ndarray
) -> Iterator[ClassCounts]:
    """Yield the class counts for each feature."""
    classes, encoded_labels = np.unique(labels, return_inverse=True)
    class_bits = (len(classes) - 1).bit_length()
    min_node = nodes.min()
    prefixes = ((nodes - min_node) << class_bits | encoded_labels) << _BIN_BITS
    # 32-bit keys sort about twice as fast.
    prefixes = prefixes.astype(np.int32) if prefixes.max() < 2**31 else prefixes
    for feature_bins in binned.T:
        keys, counts = np.unique(prefixes | feature_bins, return_counts=True)
        class_idx = (keys >> _BIN_BITS) & (2**class_bits - 1)
        yield ClassCounts(
            (keys >> (_BIN_BITS + class_bits)) + min_node,
            classes.take(class_idx),
            keys & (MAX_BINS - 1),
            counts,
        )


@dataclass(frozen=True)
class GiniTreeBuilder:
    """Builds a classification tree by choosing the splits that minimize Gini impurity.

    A node can be split if it is impure, shallower than `max_depth` and has at least `min_split_lines` rows.
    Split ties go to the first feature and the lowest edge. Majority-label ties go to the lowest label.
    """

    max_depth: int
    min_leaf_lines: int
    min_split_lines: int

    def best_splits(self, feature_counts: Iterable[ClassCounts]) -> Splits:
        """Return the best split for each node present in the counts, in node order."""
        candidates = []
        for counts in feature_counts:
            candidates.append(self._best_edges(counts))
        purities, edges, n_left = np.array(candidates).transpose(1, 0, 2)
        best = purities.argmax(axis=0), np.arange(purities.shape[1])

        class_starts = _find_run_starts(counts.node, counts.label)
        sizes = np.add.reduceat(counts.lines, class_starts).astype(float)
        node_starts = _find_run_starts(counts.node[class_starts])
        n_rows = np.add.reduceat(sizes, node_starts)
        majority_idx = _argmax_by_run(sizes, node_starts)
        gains = np.maximum(
            purities[best] - np.add.reduceat(sizes**2, node_starts) / n_rows, 0
        )
        can_split = (
            (purities[best] > 0)
            & (sizes[majority_idx] < n_rows)
            & (n_rows >= self.min_split_lines)
        )
        labels = counts.label[class_starts[majority_idx]]
        return Splits(
            n_rows,
            labels,
            np.where(can_split, gains, -1),
            best[0],
            edges[best],
            n_left[best],
        )

    def extend(self, tree: BinaryTree, level: np.ndarray, splits: Splits) -> np.ndarray:
        """Split eligible nodes of the deepest `level` and return their children, whose weights are their row counts."""
        tree["weight"][level], tree["value"][level] = splits.lines, splits.label
        is_split = (splits.gain >= 0) & (tree["depth"][level] < self.max_depth)
        chosen = Splits(*(values[is_split] for values in splits))
        children = tree.split(level[is_split], chosen.feature, chosen.edge, chosen.gain)
        tree["weight"][children] = np.column_stack(
            [chosen.left_lines, chosen.lines - chosen.left_lines]
        ).ravel()
        return children

    def grow(
        self,
        binned: np.ndarray,
        labels: np.ndarray,
        depth: int = 0,
        finer: BinaryTree | None = None,
    ) -> BinaryTree:
        """Grow the full subtree for these rows, rooted at `depth`.

        `finer` is an optional subtree grown with a lower `min_leaf_lines`. A node with the same rows as its reference
        node in `finer` reuses that split if it is still valid, since it remains optimal among fewer candidates.
        """
        tree = BinaryTree.leaf(depth)
        level = np.arange(1)
        nodes = np.zeros(len(labels), np.int64)
        ref_ids = np.array([0 if finer else -1])
        finer = finer or BinaryTree.leaf()
        while True:
            ref = finer.nodes[ref_ids]
            is_leaf = ref["left"] == ref_ids
            n_rows = ref["weight"]
            n_left = finer["weight"][ref["left"]]
            can_reuse = (ref_ids >= 0) & (
                is_leaf | (np.minimum(n_left, n_rows - n_left) >= self.min_leaf_lines)
            )
            gains = np.where(is_leaf, -1, ref["gain"])
            splits = np.array(
                [n_rows, ref["value"], gains, ref["feature"], ref["edge"], n_left]
            )
            if len(rows := np.flatnonzero(~can_reuse[nodes - level[0]])):
                splits[:, ~can_reuse] = self.best_splits(
                    count_classes(nodes[rows], labels[rows], binned[rows])
                )
            if not len(children := self.extend(tree, level, Splits(*splits))):
                return tree
            ref_ids = np.where(can_reuse[:, None], ref["left"][:, None] + [0, 1], -1)[
                tree["left"][level] > level
            ].ravel()
            level, nodes = children, tree.step(binned, nodes)
            is_active = nodes >= level[0]
            nodes = nodes[is_active]
            labels = labels[is_active]
            binned = binned[is_active]

    def _best_edges(
        self, counts: ClassCounts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the purity (0 if no split is valid), edge and left row count of each node's best split.

        A child's purity is the sum of its squared class counts divided by its row count. As the edge increases, each
        count moves from right to left and changes both sums by an amount that depends only on its own class.
        """
        n_rows = counts.lines.astype(float)
        left, right = _compute_prefix_suffix_sums(
            n_rows, _find_run_starts(counts.node, counts.label)
        )
        order = np.argsort(counts.node * MAX_BINS + counts.bin, kind="stable")
        node_starts = _find_run_starts(counts.node)
        bins = counts.bin[order]
        n_left, n_right = _compute_prefix_suffix_sums(n_rows[order], node_starts)
        left_squares = _compute_prefix_suffix_sums(
            (n_rows * (2 * left - n_rows))[order], node_starts
        )[0]
        right_squares = _compute_prefix_suffix_sums(
            (n_rows * (2 * right + n_rows))[order], node_starts
        )[1]
        next_bins = np.roll(bins, -1)
        is_valid = (bins != next_bins) & (
            np.minimum(n_left, n_right) >= max(self.min_leaf_lines, 1)
        )
        purities = is_valid * (
            left_squares / n_left + right_squares / np.maximum(n_right, 1)
        )
        best = _argmax_by_run(purities, node_starts)
        # Use the midpoint so that empty bins are divided between the two children.
        return purities[best], (bins[best] + next_bins[best] - 1) // 2, n_left[best]


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    )


def _compute_prefix_suffix_sums(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive prefix sums and exclusive suffix sums within each run."""
    cumsum = np.cumsum(values)
    sizes = np.diff(starts, append=len(values))
    start_sums = (cumsum - values)[starts]
    end_sums = cumsum[starts + sizes - 1]
    return cumsum - start_sums.repeat(sizes), end_sums.repeat(sizes) - cumsum


def _argmax_by_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    max_idx = np.flatnonzero(
        values
        == np.maximum.reduceat(values, starts).repeat(
            np.diff(starts, append=len(values))
        )
    )
    return max_idx[np.searchsorted(max_idx, starts)]
