"""Sets of word shingles and their MinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlane.llm.text_arrays import (
    NOT_WHITE_SPACE,
    Words,
    sizes_to_bounds,
    concatenated_ranges,
    to_list_array,
    range_hashes,
    splitmix64_finalize,
    split_words,
)


class Shingles(NamedTuple):
    """Shingle hashes for a batch of passages.

    Passage i maps to `hashes[bounds[i]:bounds[i + 1]]`, which is non-empty and may contain duplicates.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return one MinHash signature row per passage: its minimum hash under each fixed 32-bit permutation."""
        multipliers = splitmix64_finalize(
            np.arange(1, num_permutations + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        values = self.hashes.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        min_hashes = np.empty((num_permutations, len(self.bounds) - 1), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), self.bounds[:-1], out=row
            )
        return min_hashes.T

    def as_lists(self) -> pa.ListArray:
        return to_list_array(self.bounds, self.hashes.view(np.int64))


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace. Word offsets match the original texts."""
    return split_words(pc.utf8_lower(texts), NOT_WHITE_SPACE)


def build_shingles(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> Shingles:
    """Hash every `width`-word shingle of the non-empty passages `start:end`. A shorter passage yields one shingle."""
    counts = np.maximum(ends - starts - width + 1, 1)
    shingle_starts = concatenated_ranges(starts, counts)
    hashes = range_hashes(
        word_hashes,
        shingle_starts,
        np.minimum(shingle_starts + width, np.repeat(ends, counts)),
    )
    return Shingles(hashes, sizes_to_bounds(counts))


def collision_probability(
    similarity: float, rows_per_band: int, num_bands: int
) -> float:
    """Return the probability that two sets match on all MinHash values of at least one independent LSH band."""
    return 1 - (1 - similarity**rows_per_band) ** num_bands
