"""Byte-level BPE vocabulary: exact encoding of words to token ids, and decoding of ids to bytes."""

import heapq
import json
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from bidlane.llm.text_arrays import (
    sizes_to_bounds,
    to_binary_array,
    flat_bytes,
    list_bounds,
    to_list_array,
    bounds_to_group_ids,
    run_bounds,
)

_TOMBSTONE = -1


@dataclass(frozen=True)
class Spelling:
    """Lookup table that decodes token ids to bytes."""

    tokens: pa.Array

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Spelling":
        return cls(pa.array([*tokens, b""], pa.large_binary()))

    def spell(self, ids: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        """Return each list's decoded bytes and token end offsets in the flat buffer. Unknown ids yield no bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens) - 1
        data, bounds = flat_bytes(
            self.tokens.take(
                np.where((flat_ids >= 0) & (flat_ids < unk_id), flat_ids, unk_id)
            )
        )
        return to_binary_array(data, bounds[list_bounds(ids)]), bounds[1:]


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. `pairs` holds the keys of mergeable id pairs in rank order, and `merged` the resulting ids."""

    spelling: Spelling
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a JSON file of the tokenizers library. Any setting beyond plain byte-level BPE is refused."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
        }
        tokens |= {token_id: token for token, token_id in special_ids.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(ids[first], ids[second], ids[first + second]) for first, second in merges]
        ).T
        decoder = Spelling.of(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )
        byte_ids = np.array([ids[character] for character in alphabet], np.int32)
        return cls(
            decoder, special_ids, byte_ids, pd.Index(pair_keys(left, right)), merged
        )

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the byte ids and merge rules, which determine how words are encoded."""
        return sha256(
            np.concatenate([self.byte_ids, self.pairs, self.merged])
            .astype("<i8")
            .tobytes()
        ).hexdigest()

    def merge(self, words: pa.Array, long_word: int = 64) -> pa.ListArray:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until none remains.

        Merging is vectorized across words, with one merge per word per iteration. That is quadratic in word length,
        so words longer than `long_word` bytes are merged individually with a heap.
        """
        data, bounds = flat_bytes(words)
        ids = self.byte_ids[data]
        word_ids = bounds_to_group_ids(bounds)
        is_long = np.diff(bounds) > long_word
        short_positions = np.flatnonzero(~is_long[word_ids])
        ids[short_positions] = self._merge_side_by_side(
            ids[short_positions], word_ids[short_positions]
        )
        merge_ranks = (
            {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            if is_long.any()
            else {}
        )
        for start, end in zip(bounds[:-1][is_long], bounds[1:][is_long]):
            ids[start:end] = self._merge_by_heap(ids[start:end].tolist(), merge_ranks)
        is_token = ids != _TOMBSTONE
        return to_list_array(sizes_to_bounds(is_token)[bounds], ids[is_token])

    def _merge_side_by_side(self, ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply vectorized merges, returning each token's id at its first byte's position and tombstones elsewhere."""
        result = np.full_like(ids, _TOMBSTONE)
        positions = np.arange(len(ids))
        no_merge = len(self.merged)

        def get_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(ids) - 1)
            matches = self.pairs.get_indexer(pair_keys(ids[left], ids[right]))
            return np.where(
                (matches >= 0) & (left < right) & (word_ids[left] == word_ids[right]),
                matches,
                no_merge,
            )

        ranks = get_ranks(positions)
        while len(ids):
            bounds = run_bounds(word_ids)
            min_ranks, left = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), bounds[:-1]),
                1 << 32,
            )
            is_active, left = (
                np.repeat(min_ranks < no_merge, np.diff(bounds)),
                left[min_ranks < no_merge],
            )
            result[positions[~is_active]] = ids[~is_active]
            ids[left], is_active[left + 1] = self.merged[ranks[left]], False
            active = np.flatnonzero(is_active)
            ids, word_ids, positions, ranks = (
                ids[active],
                word_ids[active],
                positions[active],
                ranks[active],
            )
            merged_indices = np.searchsorted(active, left)
            stale_indices = np.concatenate(
                [merged_indices, np.maximum(merged_indices - 1, 0)]
            )
            ranks[stale_indices] = get_ranks(stale_indices)
        return result

    def _merge_by_heap(self, ids: list[int], merge_ranks: dict[int, int]) -> list[int]:
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int | None:
            has_next = (
                left >= 0 and ids[left] != _TOMBSTONE and next_index[left] < len(ids)
            )
            return (
                merge_ranks.get(ids[left] << 32 | ids[next_index[left]])
                if has_next
                else None
            )

        heap = sorted(
            (rank, left)
            for left in range(len(ids))
            if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_index[left]
                ids[left], ids[right] = self.merged.item(rank), _TOMBSTONE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for neighbour in (prev_index[left], left):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return ids


def pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into one 64-bit key."""
    return left_ids.astype(np.int64) << 32 | right_ids


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table of vocabulary files. Visible bytes map to themselves, others to U+0100 on."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    settings = (
        model.get("type", "BPE"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)
