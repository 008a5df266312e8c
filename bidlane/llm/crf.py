"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bidlane.llm.descent import minimize, sigmoid
from bidlane.llm.text_arrays import (
    sizes_to_bounds,
    concatenated_ranges,
    bounds_to_group_ids,
)


@dataclass(frozen=True)
class ChainModel:
    """Scores a label sequence as the feature `weights` of positive items plus `transitions[a][b]` for adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels for a sequence of feature lists using Viterbi. Ties resolve to False."""
        backpointers, path_scores = [], (0.0, 0.0)
        for features in items:
            transitions = self.transitions if backpointers else [[0, 0], [0, 0]]
            to_false, to_true = (
                (
                    path_scores[0] + transitions[0][label],
                    path_scores[1] + transitions[1][label],
                )
                for label in (0, 1)
            )
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            path_scores = (
                max(to_false),
                max(to_true) + sum(filter(None, map(self.weights.get, features))),
            )
        labels, label = [], path_scores[1] > path_scores[0]
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    features: pa.ListArray, labels: pa.ListArray, l2: float = 1.0, steps: int = 120
) -> ChainModel:
    """Fit a CRF by maximizing the conditional log-likelihood minus `l2` / 2 times the squared parameter norm.

    For each item of each sequence, `features` holds a list of feature names and `labels` holds a boolean.
    """
    items = features.flatten()
    lengths = labels.value_lengths().to_numpy()
    encoded = items.flatten().dictionary_encode()
    feature_ids = encoded.indices.to_numpy().astype(np.intp)
    item_ids = bounds_to_group_ids(sizes_to_bounds(items.value_lengths().to_numpy()))
    targets = labels.flatten().to_numpy(zero_copy_only=False).astype(int)
    positions = concatenated_ranges(np.zeros_like(lengths), lengths)
    successors = np.flatnonzero(positions)
    observed_transitions = np.bincount(
        2 * targets[successors - 1] + targets[successors], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.bincount(item_ids, parameters[4:][feature_ids], len(targets))
        marginals, expected_transitions = compute_marginals(
            scores, parameters[:4].reshape(2, 2), positions
        )
        weight_gradient = np.bincount(
            feature_ids, (marginals - targets)[item_ids], len(encoded.dictionary)
        )
        return (
            np.concatenate(
                [expected_transitions.ravel() - observed_transitions, weight_gradient]
            )
            + l2 * parameters
        )

    fitted = minimize(
        compute_gradient, np.zeros(4 + len(encoded.dictionary)), steps, rate=0.2
    )
    return ChainModel(
        dict(zip(encoded.dictionary.to_pylist(), fitted[4:].tolist())),
        fitted[:4].reshape(2, 2).tolist(),
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of a positive label and the expected count of each label transition.

    `positions` holds each item's zero-based index within its sequence. The forward-backward pass uses log-odds
    messages and is vectorized across all sequences.
    """

    def compute_message(
        log_odds: np.ndarray, transition_scores: np.ndarray
    ) -> np.ndarray:
        return np.logaddexp(
            transition_scores[0, 1], log_odds + transition_scores[1, 1]
        ) - np.logaddexp(transition_scores[0, 0], log_odds + transition_scores[1, 0])

    indices_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))
    )[1:]
    forward = scores.astype(float)
    backward = scores.astype(float)
    for indices in indices_by_position:
        forward[indices] += compute_message(forward[indices - 1], transitions)
    for indices in reversed(indices_by_position):
        backward[indices - 1] += compute_message(backward[indices], transitions.T)

    successors = np.flatnonzero(positions)
    is_true = np.array([0, 1])
    prev_scores = is_true[:, None, None] * forward[successors - 1]
    next_scores = is_true[:, None] * backward[successors]
    joint = transitions[..., None] + prev_scores + next_scores
    joint = np.exp(joint - joint.max(axis=(0, 1)))
    return sigmoid(forward + backward - scores), (joint / joint.sum(axis=(0, 1))).sum(
        axis=2
    )
