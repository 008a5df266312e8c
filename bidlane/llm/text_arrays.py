"""Flat NumPy representations of the words in a batch of texts, so tasks avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_RANGES_PER_BATCH = 1 << 16

# Character classes by code point: 0 marks a word separator, and the last entry applies to all higher code points.
NOT_WHITE_SPACE = np.array(
    [not chr(code).isspace() for code in range(0x3002)], np.uint8
)
NOT_ASCII_PUNCTUATION = np.array(
    [chr(code).isalnum() for code in range(0x80)] + [True], np.uint8
)


class Words(NamedTuple):
    """Word positions for a batch of texts.

    Text i starts at `codes[offsets[i]]` and contains words `bounds[i]:bounds[i + 1]`, each one `codes[start:end]`.
    """

    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.codes, self.starts, self.ends)

    def between(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` of `text`, to keep working arrays small."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        bounds = run_bounds(slice_ids)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, char_classes: np.ndarray) -> Words:
    """Split texts into words: maximal runs of characters of the same nonzero class. Newline must be in class 0."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_bounds([len(string) + 1 for string in strings])
    kinds = char_classes.take(code_points, mode="clip")
    bounds = run_bounds(kinds)
    word_runs = np.flatnonzero(kinds[bounds[:-1]])
    starts = bounds[word_runs]
    return Words(
        code_points,
        offsets,
        starts,
        bounds[word_runs + 1],
        np.searchsorted(starts, offsets),
    )


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert consecutive group sizes to bounds: each group's start offset, followed by the last group's end."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start:start + size` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each `values[start:end]`, at a cost independent of its length.

    `starts` should be roughly ascending. `ends` may have multiple rows, to hash multiple ranges from each start.
    """
    hashes = np.empty(ends.shape, np.uint64)
    for batch_start in range(0, len(starts), _RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        offset = starts[batch].min()
        left = starts[batch] - offset
        right = ends[..., batch] - offset
        prefix_sums = _powers(_BASE, right.max() + 1)
        prefix_sums[1:] *= values[offset : offset + len(prefix_sums) - 1]
        np.cumsum(prefix_sums, out=prefix_sums)
        normalized = (prefix_sums[right] - prefix_sums[left]) * _powers(
            _INVERSE_BASE, left.max() + 1
        )[left]
        hashes[..., batch] = splitmix64_finalize(
            normalized + (right - left).astype(np.uint64)
        )
    return hashes


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full window of `width` consecutive values."""
    starts = np.arange(max(len(values) - width + 1, 0))
    return range_hashes(values, starts, starts + width)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` elements that fits within a single group."""
    return concatenated_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes. Identical windows select the same offset."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & index_mask).astype(np.int64)


def to_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(rows: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, then the final end offset. Nulls count as empty."""
    return sizes_to_bounds(rows.value_lengths().fill_null(0).to_numpy())


def concat_lists_by_group(rows: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate each group `bounds[i]:bounds[i + 1]` of consecutive lists into one list."""
    return to_list_array(list_bounds(rows)[bounds], rows.flatten())


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value bounds of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = sizes_to_bounds(pc.binary_length(strings).to_numpy())
    if not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    start_offset = np.frombuffer(offsets, np.int64)[strings.offset]
    return np.frombuffer(data, np.uint8, bounds[-1], start_offset), bounds


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the values `data[bounds[i]:bounds[i + 1]]`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each matrix row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
