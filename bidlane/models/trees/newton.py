"""Per-task computations on blocks of binned rows for second-order boosting (Chen and Guestrin, 2016).

Each row's residual (negative gradient) and Hessian are packed into the real and imaginary parts of a complex number,
so one array operation sums both. They are quantized so that sums are exact in any order, up to a few billion rows.
"""

from dataclasses import dataclass

import numpy as np

from bidlane.models.trees.binning import Bins
from bidlane.models.trees.nodes import BinaryTree

QUANTIZATION_STEP = 2.0**-20
NO_PARENT = -1

_MIN_GAIN = 1e-6
# Split gains are computed in batches small enough to stay in the CPU cache.
_SPLITS_PER_BATCH = 16_384


@dataclass(frozen=True)
class SquaredLoss:
    """Half squared error. Residuals are rounded to multiples of `QUANTIZATION_STEP` times `scale`, a power of two."""

    scale: float = 1.0

    def derivatives(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return quantize(labels - margins, self.scale) + 1j

    @staticmethod
    def totals(labels: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
        """Return the total loss and total error, both of which are the sum of squared errors."""
        return (np.square(labels - margins).sum(),) * 2


@dataclass(frozen=True)
class LogisticLoss:
    """Binary log loss on log-odds margins. Positive examples are weighted by `positive_weight` during training."""

    positive_weight: float = 1.0

    def derivatives(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        probs = 0.5 + 0.5 * np.tanh(0.5 * margins)
        weights = 1 + (self.positive_weight - 1) * labels
        return quantize(weights * (labels - probs)) + 1j * quantize(
            weights * probs * (1 - probs)
        )

    @staticmethod
    def totals(labels: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
        """Return the total loss and the number of misclassified rows."""
        wrong_class_logits = margins * (1 - 2 * labels)
        losses = np.maximum(wrong_class_logits, 0) + np.log1p(
            np.exp(-np.abs(wrong_class_logits))
        )
        return losses.sum(), np.count_nonzero((margins > 0) != labels)


Loss = SquaredLoss | LogisticLoss


class SplitCandidates:
    """Candidate splits, indexed by feature and then by descending `edge`. Split 0 sends all rows right."""

    def __init__(self, bins: Bins):
        self.sizes = np.array([len(thresholds) for thresholds in bins.thresholds])
        self.ends = np.cumsum(self.sizes) + 1
        self.count = int(self.ends[-1])
        self.feature = np.searchsorted(self.ends, np.arange(self.count), "right")
        self.edge = self.ends[self.feature] - 1 - np.arange(self.count)
        self.first_bins = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.bin_count = self.count - 1 + len(self.sizes)

    def first_passed(self, binned: np.ndarray) -> np.ndarray:
        """Return, per row and feature, the first split that sends the row right, or 0 for the lowest bin.

        For sparse input such as one-hot features, each row's nonzero entries are packed together and all-zero columns
        are dropped.
        """
        split_ids = (self.ends.astype(np.int32) - binned) * (binned > 0)
        if 2 * np.count_nonzero(binned) < binned.size:
            split_ids.sort(axis=1)
            split_ids = split_ids[:, split_ids.any(axis=0)]
        return np.ascontiguousarray(split_ids, np.int64)

    def right_sums(
        self,
        split_ids: np.ndarray,
        derivatives: np.ndarray,
        slots: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Return the right-child derivative sums per node and split. `slots` maps each row to its node's position."""
        histograms = np.zeros((n_nodes, self.count), complex)
        flat_idx = (
            split_ids + (slots * self.count)[:, None] if n_nodes > 1 else split_ids
        )
        np.add.at(
            histograms.ravel(), flat_idx.ravel(), derivatives.repeat(split_ids.shape[1])
        )
        totals = np.zeros(n_nodes, complex)
        np.add.at(totals, slots, derivatives)
        histograms[:, 0] = totals
        return self.accumulate(histograms)

    def add_by_bin(
        self,
        bin_sums: np.ndarray,
        binned: np.ndarray,
        derivatives: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Add each row's derivatives to its bin for every feature. `bin_sums` has `bin_count` entries per node."""
        sums = bin_sums.ravel()
        node_starts = slots * self.bin_count
        for bin_offset, feature_bins in zip(self.first_bins.tolist(), binned.T):
            np.add.at(sums[bin_offset:], node_starts + feature_bins, derivatives)

    def histograms(self, bin_sums: np.ndarray) -> np.ndarray:
        """Reindex each bin's sum by the first split that sends it right, storing each node's total at split 0."""
        histograms = bin_sums.take(
            self.first_bins[self.feature] + self.edge + 1, axis=1, mode="clip"
        )
        histograms[:, 0] = bin_sums[:, : self.sizes[0] + 1].sum(axis=1)
        return histograms

    def accumulate(self, histograms: np.ndarray) -> np.ndarray:
        """Convert fully aggregated histograms to `right_sums` in place."""
        sums = histograms.cumsum(axis=1, out=histograms)
        sums[:, 1:] -= sums[:, self.ends - self.sizes - 1].repeat(self.sizes, axis=1)
        return sums


@dataclass(frozen=True)
class GrowthParams:
    """Tree growth parameters for one boosting round.

    Let G be a node's residual sum, H its Hessian sum, and T be G soft-thresholded by `l1`. As a leaf, the node scores
    T^2 / (H + `l2`) and adds `learning_rate` * T / (H + `l2`) to the margin. It takes the first split that maximizes
    its children's combined score, provided that exceeds its own score and each child has H >= `min_leaf_weight`.
    """

    cuts: SplitCandidates
    loss: Loss
    max_depth: int
    l1: float
    l2: float
    min_leaf_weight: float
    learning_rate: float

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf scores, or -inf where the Hessian sum is below `min_leaf_weight`."""
        scores = np.abs(sums.real)
        hessians = sums.imag.copy()
        if self.l1:
            np.maximum(np.subtract(scores, self.l1, out=scores), 0, out=scores)
        scores *= scores
        np.copyto(scores, -np.inf, where=hessians < self.min_leaf_weight)
        return np.divide(scores, np.add(hessians, self.l2, out=hessians), out=scores)

    def best_cuts(self, right_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split and the derivative sums of its left and right children."""
        batch_size = _SPLITS_PER_BATCH // self.cuts.count + 1
        batches = (
            right_sums[start : start + batch_size]
            for start in range(0, len(right_sums), batch_size)
        )
        best = np.concatenate(
            [
                (self.worth(sums[:, :1] - sums) + self.worth(sums)).argmax(axis=1)
                for sums in batches
            ]
        )
        right = right_sums[np.arange(len(best)), best]
        return best, np.array([right_sums[:, 0] - right, right]).T

    def extend(
        self,
        tree: BinaryTree,
        level: np.ndarray,
        best: np.ndarray,
        child_sums: np.ndarray,
    ) -> np.ndarray:
        """Split nodes of the deepest `level` with sufficient gain. Return the next level, empty at `max_depth`."""
        totals = child_sums.sum(axis=1)
        gains = self.worth(child_sums).sum(axis=1) - np.maximum(self.worth(totals), 0)
        valid = gains > _MIN_GAIN
        children = tree.split(
            level[valid],
            self.cuts.feature[best[valid]],
            self.cuts.edge[best[valid]],
            gains[valid],
        )
        sums = np.concatenate([totals, child_sums[valid].ravel()])
        soft_thresholded = sums.real - sums.real.clip(-self.l1, self.l1)
        newton_steps = soft_thresholded / np.where(
            sums.imag >= self.min_leaf_weight, sums.imag + self.l2, np.inf
        )
        tree["weight"][level[0] :], tree["value"][level[0] :] = (
            sums.imag,
            self.learning_rate * newton_steps,
        )
        return children if tree.depth < self.max_depth else children[:0]


@dataclass
class Block:
    """Binned rows with their labels and the current ensemble's raw predictions (`margins`)."""

    binned: np.ndarray
    labels: np.ndarray
    margins: np.ndarray

    def add(self, tree: BinaryTree) -> np.ndarray:
        self.margins = self.margins + tree.predict(self.binned)
        return self.margins

    def part(self, rows: slice) -> "Block":
        return Block(self.binned[rows], self.labels[rows], self.margins[rows])

    def boost(self, params: GrowthParams, rounds: int) -> list[BinaryTree]:
        """Fit the next `rounds` trees locally. The block must hold all training rows for its sums to be complete."""
        split_ids = params.cuts.first_passed(self.binned)
        return [self._next_tree(params, split_ids) for _ in range(rounds)]

    def _next_tree(self, params: GrowthParams, split_ids: np.ndarray) -> BinaryTree:
        tree = BinaryTree.leaf()
        level = np.arange(1)
        nodes = np.zeros(len(self.labels), np.int64)
        derivatives = params.loss.derivatives(self.labels, self.margins)
        sums = params.cuts.right_sums(split_ids, derivatives, nodes, 1)
        while len(children := params.extend(tree, level, *params.best_cuts(sums))):
            # Histogram subtraction: aggregate only the lower-weight sibling and derive the other from the parent.
            nodes = tree.step(self.binned, nodes)
            lighter = _find_lighter_siblings(tree, children)
            n_pairs = len(children) // 2
            is_lighter = np.zeros(len(tree.nodes), bool)
            is_lighter[children[lighter]] = True
            rows = np.flatnonzero(is_lighter.take(nodes))
            slots = (nodes[rows] - children[0]) // 2
            child_sums = params.cuts.right_sums(
                split_ids.take(rows, axis=0), derivatives[rows], slots, n_pairs
            )
            sums = _derive_sibling_sums(
                child_sums, lighter, sums[tree["left"][level] != level]
            )
            level = children
        self.margins = self.margins + tree["value"].take(tree.step(self.binned, nodes))
        return tree


class GrowingTree:
    """A tree being trained across multiple blocks. `level` holds the nodes to split next and is empty when done.

    Rows are aggregated only for the `summed` nodes: first the root, then the lower-weight child of each of `parents`.
    """

    def __init__(self, params: GrowthParams):
        self.growth, self.tree = params, BinaryTree.leaf()
        self.level, self.summed, self.parents = np.array([[0], [0], [NO_PARENT]])

    def add_rows(self, bin_sums: np.ndarray, block: Block) -> None:
        """Accumulate the derivatives of the block's rows that reach a `summed` node into `bin_sums`."""
        node_to_slot = np.full(len(self.tree.nodes), -1)
        node_to_slot[self.summed] = np.arange(len(self.summed))
        slots = node_to_slot.take(self.tree.reach(block.binned))
        candidates = self.growth.cuts
        rows = np.flatnonzero(slots >= 0)
        derivatives = self.growth.loss.derivatives(
            block.labels[rows], block.margins[rows]
        )
        candidates.add_by_bin(
            bin_sums, block.binned.take(rows, axis=0), derivatives, slots[rows]
        )

    def extend(
        self, histograms: np.ndarray, parent_sums: np.ndarray | None
    ) -> np.ndarray:
        """Split the current level and return the `right_sums` of the new parents.

        Takes the fully aggregated histograms of the `summed` nodes and the `right_sums` of their `parents`.
        """
        prev_level = self.level
        sums = self.growth.cuts.accumulate(histograms)
        if parent_sums is not None:
            sums = _derive_sibling_sums(sums, self.summed - prev_level[0], parent_sums)
        self.level = self.growth.extend(
            self.tree, prev_level, *self.growth.best_cuts(sums)
        )
        is_parent = np.isin(self.tree["left"][prev_level], self.level)
        self.summed, self.parents = (
            self.level[_find_lighter_siblings(self.tree, self.level)],
            prev_level[is_parent],
        )
        return sums[is_parent]


def quantize(values: np.ndarray | float, scale: float = 1.0) -> np.ndarray | float:
    return np.rint(values * (1 / (QUANTIZATION_STEP * scale))) * (
        QUANTIZATION_STEP * scale
    )


def _find_lighter_siblings(tree: BinaryTree, children: np.ndarray) -> np.ndarray:
    """Return the index in `children` of the lower-weight node in each sibling pair."""
    weights = tree["weight"][children]
    return np.arange(0, len(children), 2) + (weights[1::2] < weights[::2])


def _derive_sibling_sums(
    child_sums: np.ndarray, child_idx: np.ndarray, parent_sums: np.ndarray
) -> np.ndarray:
    """Return the sums for a full level, deriving the sibling of each child at `child_idx` by histogram subtraction."""
    sums = np.empty((2 * len(child_sums), child_sums.shape[1]), complex)
    sums[child_idx], sums[child_idx ^ 1] = child_sums, parent_sums - child_sums
    return sums
