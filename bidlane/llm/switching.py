"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

_LANE_STEPS = 128


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the labels that maximize the sum of integer `scores[label, position]` minus `penalty` per label change.

    `bounds` splits the positions into independent sequences. Returns the start position and label of each run,
    in order. Ties are broken in favour of the path that switches earlier or not at all, then the lower label.
    """
    num_positions = scores.shape[1]
    is_nonempty = np.diff(bounds) > 0
    is_sequence_start = np.zeros(num_positions, bool)
    is_sequence_start[bounds[:-1][is_nonempty]] = True
    deficits = _compute_score_deficits(scores, is_sequence_start, penalty)
    is_run_start = is_sequence_start | (np.roll(deficits, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_run_start * np.arange(num_positions, dtype=np.int32), axis=1
    )

    # Each backtracking step recovers one full run from every sequence.
    label_by_start = np.full(num_positions, -1)
    last_positions = bounds[1:][is_nonempty] - 1
    while len(last_positions):
        labels = deficits[:, last_positions].argmax(axis=0)
        starts = backpointers[labels, last_positions]
        label_by_start[starts] = labels
        last_positions = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(label_by_start >= 0)
    return starts, label_by_start[starts]


def _compute_score_deficits(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the score of the best path ending at each label and position, relative to the best at that position.

    Positions are split into lanes that are processed in parallel, each from an estimated initial state. A lane is
    recomputed until that estimate matches the previous lane's final state. The effect of the initial state decays
    quickly, so two passes are typical (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through
    rank convergence", 2014).
    """
    num_labels, num_positions = scores.shape
    num_lanes = -(-num_positions // _LANE_STEPS)
    padding = -num_positions % _LANE_STEPS
    steps = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, num_lanes, _LANE_STEPS)
        .transpose(2, 0, 1)
        .copy()
    )
    carry_masks = (
        np.pad(~is_sequence_start, (0, padding))
        .reshape(num_lanes, _LANE_STEPS)
        .T.astype(scores.dtype)
    )
    deficits = np.empty_like(steps)
    initial_states = np.zeros((num_labels, num_lanes), scores.dtype)
    pending = np.arange(num_lanes)
    while len(pending):
        deficit = initial_states[:, pending]
        lane_steps = steps.take(pending, axis=2)
        for step, carry_mask in zip(lane_steps, carry_masks.take(pending, axis=1)):
            step += np.maximum(deficit, -penalty) * carry_mask
            step -= step.max(axis=0)
            deficit = step
        deficits[:, :, pending] = lane_steps
        final_states = np.maximum(deficits[-1, :, :-1], -penalty)
        pending = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return deficits.transpose(1, 2, 0).reshape(num_labels, num_lanes * _LANE_STEPS)[
        :, :num_positions
    ]
