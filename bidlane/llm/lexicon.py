"""A minimal acyclic finite-state transducer from words to token ids, stored in a flat, memory-mappable array.

Each arc consumes one byte, or the end-of-word symbol, and emits the ids common to all words reachable through it.
Emitting ids as early as possible lets words with a common suffix share the states for that suffix (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from bidlane.llm.text_arrays import (
    sizes_to_bounds,
    flat_bytes,
    concat_lists_by_group,
    to_list_array,
)

_END_SYMBOL = 256
_NUM_SYMBOLS = 257


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Build the array that `Lexicon` reads: root state, arc count, then arc keys, targets, output bounds and ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        sorted_entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the state id for the entries after consuming `depth` bytes and emitting `num_emitted` token ids."""
        arcs = []
        for symbol, group in groupby(
            sorted_entries,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_SYMBOL,
        ):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            arcs.append(
                (
                    symbol,
                    prefix[num_emitted:],
                    (
                        0
                        if symbol == _END_SYMBOL
                        else build_state(group, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    # Arc 0 is a sentinel: it belongs to no state and emits nothing.
    arcs = [(-1, (), 0)] + [
        (state_id * _NUM_SYMBOLS + symbol, *rest)
        for state_arcs, state_id in states.items()
        for symbol, *rest in state_arcs
    ]
    keys, outputs, targets = zip(*arcs)
    token_ids = (token_id for output in outputs for token_id in output)
    return np.array(
        [
            root,
            len(arcs),
            *keys,
            *targets,
            *sizes_to_bounds(list(map(len, outputs))),
            *token_ids,
        ],
        "<i4",
    )


class Lexicon:
    """A zero-copy view of a compiled transducer. Processes that memory-map the same file share its memory."""

    def __init__(self, compiled: np.ndarray):
        self.root, num_arcs = compiled[:2].tolist()
        self.keys, self.targets, bounds, ids = np.split(
            np.asarray(compiled[2:]), [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self.outputs = to_list_array(bounds, ids)

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        return cls(np.memmap(path, "<i4", mode="r"))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return whether each word is in the lexicon and, if so, its token ids.

        The traversal is vectorized: all words advance by one byte per step.
        """
        data, bounds = flat_bytes(words)
        symbols = np.insert(data.astype(np.int32), bounds[1:], _END_SYMBOL)
        starts = bounds + np.arange(len(bounds))
        matched_arcs = np.zeros(len(symbols), np.int64)
        positions = starts[:-1]
        states = np.full(len(words), self.root, np.int32)
        while len(positions):
            keys = states * _NUM_SYMBOLS + symbols[positions]
            arcs = np.searchsorted(self.keys, keys, "right") - 1
            has_arc = self.keys[arcs] == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (symbols[positions] != _END_SYMBOL)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        return matched_arcs[starts[1:] - 1] > 0, concat_lists_by_group(
            self.outputs.take(matched_arcs), starts
        )
