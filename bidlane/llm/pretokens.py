r"""Vectorized pre-tokenization: split a batch of UTF-8 bytes into the words within which byte-level BPE merges.

Words are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`. Each word
boundary depends on only a few neighbouring characters, so all of them can be found with array operations.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from bidlane.llm.text_arrays import (
    to_binary_array,
    flat_bytes,
    run_bounds,
    iter_text_slices,
)

LETTER, NUMBER, SIGN, WHITE_SPACE = range(4)

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A space after a byte that cannot end a UTF-8 whitespace character. This is a word boundary in any context.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~\xb0-\xbf]) ")


def character_kinds(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of valid UTF-8, the class of the character it belongs to."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    kinds[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return kinds


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word, plus a trailing True for the end. Words never cross `bounds`."""
    kinds = character_kinds(data)
    is_bound, is_start = np.zeros((2, len(data) + 1), bool)
    is_bound[bounds] = is_bound[-1] = True
    runs = run_bounds(kinds)
    is_start[runs] = is_start[bounds] = True

    # Split off the last character of each whitespace run, and attach it to the next word if it is a space.
    whitespace_ends = runs[1:][(kinds[runs[:-1]] == WHITE_SPACE) & ~is_bound[runs[1:]]]
    is_start[_character_starts(data, whitespace_ends - 1)] = True
    is_start[whitespace_ends[data[whitespace_ends - 1] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_bound[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> tuple[list[pa.Array], np.ndarray]:
    """Split texts longer than `chunk_bytes` at word boundaries, where spaces allow it.

    Returns all chunks in order, in batches of about `chunk_bytes`, and the bounds of each text's range of chunks.
    """
    (data, bounds), split_points = flat_bytes(texts), []
    for start, end in pairwise(bounds.tolist()):
        while end - start > chunk_bytes and (
            match := _SAFE_SPLIT_PATTERN.search(data.data, start + chunk_bytes, end)
        ):
            split_points.append(start := match.start())
    if not split_points:
        return [texts], np.arange(len(bounds))
    chunks = pa.record_batch(
        {"text": to_binary_array(data, np.sort(np.concatenate([bounds, split_points])))}
    )
    batches = [batch["text"] for batch in iter_text_slices([chunks], chunk_bytes)]
    return batches, np.arange(len(bounds)) + np.searchsorted(split_points, bounds)


def _character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := data[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation
    return positions


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with `tokenizers` to match its Unicode version, since each version adds letters."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        samples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
        return next(
            (
                kind
                for kind, sample in samples.items()
                if len(split(sample + character)) == 1
            ),
            WHITE_SPACE,
        )

    return np.array(
        [classify(chr(code_point)) for code_point in code_points.tolist()], np.uint8
    )


_ASCII_KINDS = _classify_code_points(np.arange(0x80)).tobytes().ljust(256)
