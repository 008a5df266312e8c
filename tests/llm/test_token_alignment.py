"""Test token alignment against both tokenizer libraries run on whole texts, with links computed byte by byte."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from bidlane.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE, token_alignments
from bidlane.llm.token_alignment import (
    AlignedTexts,
    TokenizerPair,
    align_tokens,
    find_common_boundaries,
    count_links,
    expand_links,
    score_links,
    compute_token_links,
)
from bidlane.llm.tokenizer_files import resolve_tokenizer_path
from bidlane.sources.scratch import materialize, create_small_dataframe
from tests.llm.corpus import documents
from tests.llm.tokenizer_cases import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    digest,
    make_reference_tokenizer,
)

ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, "twice"), (3, "twice"), (None, "no id")]


class BruteForceAligner:
    def __init__(self):
        self.a = make_reference_tokenizer(special_tokens=False)
        self.b = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
        )

    def align(self, text: str | None) -> tuple[list, list, list, list]:
        """Return each tokenizer's token ids, the index pairs of linked tokens, and the serialized groups."""
        encoded = self.a.encode(f" {text}")
        ids_b = self.b.encode(text or "")
        pieces = [self.b.id_to_piece(id_b).replace("▁", " ") for id_b in ids_b]
        piece_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(id_b) else piece.encode()
            for id_b, piece in zip(ids_b, pieces)
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return [], [], [], []
        token_sizes = [list(map(len, encoded.tokens)), list(map(len, piece_bytes))]
        byte_to_token_a, byte_to_token_b = (
            np.repeat(range(len(sizes)), sizes).tolist() + [len(sizes)]
            for sizes in token_sizes
        )
        boundaries = sorted(
            set(accumulate(token_sizes[0], initial=0))
            & set(accumulate(token_sizes[1], initial=0))
        )
        sides = ((encoded.ids, byte_to_token_a), (ids_b, byte_to_token_b))
        groups = [
            "|".join(
                ",".join(map(str, ids[byte_to_token[start] : byte_to_token[end]]))
                for ids, byte_to_token in sides
            )
            for start, end in pairwise(boundaries)
        ]
        return (
            encoded.ids,
            ids_b,
            sorted(set(zip(byte_to_token_a[:-1], byte_to_token_b))),
            groups,
        )

    def report(self, rows: list[tuple]) -> tuple[Counter, list[tuple]]:
        aligned = [self.align(text) for _, text in rows]
        pairs_per_doc = [
            [(a[left], b[right]) for left, right in links] for a, b, links, _ in aligned
        ]
        counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
        max_counts = {
            id_b: count for (_, id_b), count in reversed(counts.most_common())
        }
        return counts, [
            (doc_id, len(a), len(b), len(groups), len(pairs), ";".join(groups))
            + (
                sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
                sum(map(counts.get, pairs)),
            )
            for (doc_id, _), (a, b, _, groups), pairs in zip(
                rows, aligned, pairs_per_doc
            )
        ]


@pytest.fixture(scope="module")
def brute_force() -> BruteForceAligner:
    return BruteForceAligner()


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.load(
        resolve_tokenizer_path(BYTE_BPE_FILE),
        resolve_tokenizer_path(SENTENCEPIECE_FILE),
    )


def test_boundaries_and_links_match_hand_computed_example():
    # ab|cd|e|fgh aligned with a|bc|de|fgh
    ends_a = np.array([2, 4, 5, 8])
    ends_b = np.array([1, 3, 5, 8])
    boundaries_a, boundaries_b = find_common_boundaries(ends_a, ends_b)
    assert boundaries_a.tolist() == boundaries_b.tolist() == [3, 4]
    links = expand_links(ends_a, ends_b, np.array([0, *boundaries_b]))
    assert list(zip(*links)) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3)]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=strategies.lists(TEXT_STRATEGY, max_size=8))
def test_segmenting_texts_preserves_alignment_groups(tokenizers, brute_force, texts):
    aligned = AlignedTexts(
        pa.array([text and f" {text}" for text in texts], pa.string()),
        tokenizers,
        brute_force.b,
    )
    assert aligned.written_groups().to_pylist() == [
        ";".join(brute_force.align(text)[3]) for text in texts
    ]


def test_links_connect_tokens_with_overlapping_bytes(spark, tokenizers, brute_force):
    linked = compute_token_links(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), tokenizers
    ).collect()
    actual = [
        (row.ids_a, row.ids_b, list(zip(row.links_a, row.links_b)))
        for row in sorted(linked)
    ]
    assert actual == [brute_force.align(text)[:3] for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("broadcast_pairs", [0, 100, 1_000_000])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, tokenizers, brute_force, broadcast_pairs
):
    aligned = materialize(align_tokens(documents(spark, ROWS), tokenizers))
    link_counts, (counts, expected) = count_links(aligned), brute_force.report(ROWS)
    assert {
        (row.id_a, row.id_b): row["count"] for row in link_counts.collect()
    } == counts
    assert Counter(
        map(tuple, score_links(aligned, link_counts, broadcast_pairs).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_pairs", [1, 10])
def test_scores_links_with_counts_from_another_corpus(spark, broadcast_pairs):
    def make_links_df(*pairs_per_doc):
        packed = (
            pairs and np.array([(a << 32) + b for a, b in pairs], np.int64).tobytes()
            for pairs in pairs_per_doc
        )
        return create_small_dataframe(
            spark, enumerate(packed), "row int, links binary"
        ).selectExpr("*", "7 AS count")

    link_counts = count_links(
        make_links_df([(1, 5), (1, 5), (2, 5)], [(1, 5), (0, 0), (3, 0)])
    )
    scored = score_links(
        make_links_df([(1, 5), (2, 5), (9, 5)], None, [(0, 0), (3, 0), (3, 0)]),
        link_counts,
        broadcast_pairs,
    )
    assert scored.columns == ["row", "count", "n_best", "count_sum"]
    assert sorted(scored.collect()) == [(0, 7, 1, 4), (1, 7, 0, 0), (2, 7, 3, 3)]


def test_rare_link_join_preserves_columns_with_any_name(spark):
    names = [
        "_row",
        "_rare_pairs",
        "_n_best",
        "row",
        "number",
        "pair",
        "is_best",
        "a.b",
    ]
    aligned = create_small_dataframe(
        spark, [(np.array([5, 5, 6], np.int64).tobytes(),), (None,)], "links binary"
    )
    aligned = aligned.selectExpr("links", *(f"'{name}' AS `{name}`" for name in names))
    scored = score_links(aligned, count_links(aligned), broadcast_pairs=1)
    assert scored.columns == [*names, "n_best", "count_sum"]
    assert sorted(scored.collect()) == [(*names, 0, 0), (*names, 3, 5)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_scores_zero(spark, tokenizers, rows):
    aligned = align_tokens(documents(spark, rows), tokenizers)
    scored = score_links(aligned, count_links(aligned))
    assert sorted(map(tuple, scored.collect())) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    ]


def test_report_matches_brute_force_on_full_corpus(spark, small_data, brute_force):
    table = pq.read_table(f"{small_data}/documents.parquet")
    _, rows = brute_force.report(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected = [
        (*fields, n_best, count_sum, groups and digest(groups))
        for *fields, groups, n_best, count_sum in rows
    ]
    assert sorted(map(tuple, token_alignments(spark, small_data).collect())) == sorted(
        expected
    )
