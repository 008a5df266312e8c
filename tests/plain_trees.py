"""Reference trees built by exhaustive split search on the raw rows, without binning, blocks or quantization."""

from collections import Counter
from collections.abc import Iterator

import numpy as np


def _candidate_splits(
    features: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for values in features[rows].T:
        for threshold in np.unique(values)[1:]:
            yield rows[values < threshold], rows[values >= threshold]


def boosted_margins(
    features: np.ndarray, labels: np.ndarray, learner
) -> list[np.ndarray]:
    """Return the margin of each row after each boosting round."""
    margins = [
        np.full(
            len(labels),
            (
                np.log(1 / (1 / labels.mean() - 1))
                if learner.is_log_odds
                else labels.mean()
            ),
        )
    ]

    def soft_threshold(rows: np.ndarray) -> float:
        return np.sign(residuals[rows].sum()) * max(
            abs(residuals[rows].sum()) - learner.l1, 0
        )

    def score_nodes(*nodes: np.ndarray) -> float:
        return sum(
            soft_threshold(rows) ** 2 / (hessians[rows].sum() + learner.l2)
            for rows in nodes
        )

    def grow(rows: np.ndarray, depth: int) -> None:
        candidates = (
            _candidate_splits(features, rows) if depth < learner.max_depth else ()
        )
        valid_splits = (
            split
            for split in candidates
            if all(hessians[child].sum() >= learner.min_leaf_weight for child in split)
        )
        best_split = max(
            valid_splits, key=lambda split: score_nodes(*split), default=()
        )
        if score_nodes(*best_split) - score_nodes(rows) > 1e-6:
            for child in best_split:
                grow(child, depth + 1)
        else:
            margins[-1][rows] += (
                learner.learning_rate
                * soft_threshold(rows)
                / (hessians[rows].sum() + learner.l2)
            )

    for _ in range(learner.trees):
        preds = 1 / (1 + np.exp(-margins[-1])) if learner.is_log_odds else margins[-1]
        residuals, hessians = labels - preds, (
            preds * (1 - preds) if learner.is_log_odds else preds**0
        )
        margins.append(margins[-1].copy())
        grow(np.arange(len(labels)), 0)
    return margins[1:]


def gini_tree_predictions(
    features: np.ndarray, labels: np.ndarray, learner
) -> np.ndarray:
    """Fit a Gini decision tree and return the predicted class of each training row."""
    preds = np.zeros_like(labels)

    def purity(split: tuple) -> float:
        return sum(
            sum(count**2 for count in Counter(labels[rows]).values()) / len(rows)
            for rows in split
        )

    def grow(rows: np.ndarray, depth: int) -> None:
        class_counts = Counter(sorted(labels[rows]))
        preds[rows] = max(class_counts, key=class_counts.get)
        if (
            depth < learner.max_depth
            and len(rows) >= learner.min_split_lines
            and len(class_counts) > 1
        ):
            valid_splits = (
                split
                for split in _candidate_splits(features, rows)
                if min(map(len, split)) >= learner.min_leaf_lines
            )
            for child in max(valid_splits, key=purity, default=()):
                grow(child, depth + 1)

    grow(np.arange(len(labels)), 0)
    return preds
