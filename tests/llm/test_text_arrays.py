import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlane.llm.minhash import collision_probability, build_shingles
from bidlane.llm.text_arrays import (
    NOT_ASCII_PUNCTUATION,
    NOT_WHITE_SPACE,
    ngram_hashes,
    splitmix64_finalize,
    split_words,
    iter_text_slices,
    sliding_argmin,
)

examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(
    st.lists(
        st.text("aB9é🙂 \n\t\0.\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", max_size=12),
        max_size=5,
    )
)
def test_split_words_matches_python_and_only_equal_words_share_a_hash(texts):
    splitters = (
        (NOT_WHITE_SPACE, str.split),
        (NOT_ASCII_PUNCTUATION, re.compile(r"[aB9\x80-\U0010ffff]+").findall),
    )
    for char_classes, split in splitters:
        words = split_words(pa.array(texts, pa.string()), char_classes)
        tokens = list(map(words.between, words.starts, words.ends))
        assert [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ] == list(map(split, texts))
        assert (
            len(set(tokens))
            == len(set(words.hashes()))
            == len(set(zip(tokens, words.hashes())))
        )


@examples
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_first_minimum(values, width):
    expected = [
        start + np.argmin(values[start : start + width])
        for start in range(len(values) - width + 1)
    ]
    assert (
        list(sliding_argmin(np.array(values, np.uint64) << np.uint64(40), width))
        == expected
    )


def test_ngram_hashes_are_position_independent_in_long_text():
    hashes = ngram_hashes(
        np.tile(splitmix64_finalize(np.arange(7, dtype=np.uint64)), 30_000), 3
    )
    assert len(set(hashes)) == 7 and (hashes[7:] == hashes[:-7]).all()


def test_slices_keep_rows_intact_and_in_order():
    texts = ["x" * size for size in (0, 5, 50, 0, 3, 3, 3, 3)]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], 10)
    ]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_minhash_collision_rate_matches_independent_hash_functions():
    n_pairs = 3_000
    hashes = splitmix64_finalize(np.arange(1, n_pairs * 50 + 1, dtype=np.uint64))
    starts = np.repeat(np.arange(n_pairs) * 50, 2) + np.tile([0, 5], n_pairs)
    signatures = build_shingles(hashes, starts, starts + 45, 1).signatures(40)
    matches = signatures[0::2] == signatures[1::2]
    assert abs(matches.mean() - 0.8) < 0.01
    assert (
        abs(
            matches.reshape(n_pairs, 5, 8).all(axis=2).any(axis=1).mean()
            - collision_probability(0.8, 8, 5)
        )
        < 0.03
    )
