import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from bidlane.llm.top_k import BlockIndex, quantize, top_k_by_inner_product
from bidlane.sources.scratch import create_small_dataframe
from tests.llm.corpus import with_clashing_columns


def brute_force_top_k(matrix: np.ndarray, query_id: int, k: int) -> list[tuple]:
    ranked = sorted(
        (-int(score), vec_id)
        for vec_id, score in enumerate(matrix @ matrix[query_id])
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
    ]


@pytest.mark.parametrize(
    "largest", [2, 10**8], ids=["many ties", "beyond floating point"]
)
def test_sharded_batched_search_returns_exact_ranking(spark, largest):
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (600, 5))
    matrix[::3] = matrix[0]
    vectors = create_small_dataframe(
        spark, enumerate(matrix.tolist()), "vec_id long, vector array<long>"
    )
    top_k = top_k_by_inner_product(
        vectors.filter("vec_id % 20 = 0"),
        vectors,
        7,
        4,
        shard_rows=150,
        batch_queries=12,
    )
    expected = [
        row
        for query_id in range(0, 600, 20)
        for row in brute_force_top_k(matrix, query_id, 7)
    ]
    assert sorted(top_k.collect()) == expected


def test_search_prunes_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = rng.integers(-500, 500, (40, 16))[
        rng.integers(0, 40, 4000)
    ] + rng.integers(-9, 10, (4000, 16))
    top_k, scored_blocks = BlockIndex(np.arange(4000), matrix, 16).search(
        matrix[:20], np.arange(20), 10
    )
    for query_id, (ids, scores) in enumerate(zip(top_k.ids, top_k.scores)):
        assert list(zip(ids, scores)) == [
            row[2:] for row in brute_force_top_k(matrix, query_id, 10)
        ]
    assert max(scored_blocks[0], scored_blocks.mean()) < 250 / 3


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 70), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 12),
    st.integers(1, 9),
)
def test_batched_queries_are_ranked_independently(matrix, k, block_size):
    ids, k = np.arange(len(matrix)), min(k, len(matrix) - 1)
    top_k, _ = BlockIndex(ids, matrix, block_size).search(matrix, ids, k)
    for query_id in ids:
        expected = [row[2:] for row in brute_force_top_k(matrix, query_id, k)]
        assert list(zip(top_k.ids[query_id], top_k.scores[query_id])) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
        (4, None),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan]), (7, [-math.inf])]
    vectors = with_clashing_columns(
        quantize(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
        )
    )
    top_k = top_k_by_inner_product(vectors.filter("vec_id = 0"), vectors)
    assert sorted(top_k.collect()) == [
        (0, 1, 1, 524_288),
        (0, 2, 1, 524_288),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]
    assert top_k_by_inner_product(vectors, vectors.limit(0)).collect() == []
    assert top_k_by_inner_product(vectors.limit(0), vectors).collect() == []


def test_large_norm_vectors_are_ranked_and_only_actual_overflow_raises(spark):
    def collect_top_k(query_id: int, *extra_vectors: list) -> list[tuple]:
        rows = enumerate([[1.0, 0.0], [4e6, 0.0], [0.0, 4e6], *extra_vectors])
        vectors = quantize(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
        )
        top_k = top_k_by_inner_product(vectors.filter(f"vec_id = {query_id}"), vectors)
        return [row[2:] for row in sorted(top_k.collect())]

    assert collect_top_k(0) == [(1, 4_000_000 << 20), (2, 0)] and collect_top_k(1) == [
        (0, 4_000_000 << 20),
        (2, 0),
    ]
    for query_id, vector in [(1, [4e6, 0.0]), (0, [1e30])]:
        with pytest.raises(Exception, match="(?i)overflow"):
            collect_top_k(query_id, vector)
