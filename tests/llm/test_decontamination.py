import random
import re
from hashlib import sha256

import pytest

from bidlane.llm.decontamination import find_contamination
from bidlane.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def benchmark(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def brute_force_hits(
    text: str, items: list[tuple], window: int
) -> tuple[int, set[int], list[str]]:
    def tokenize(raw_text: str) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw_text.encode().lower()
        )

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_tokens))
        windows = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
        } - {()}
        for start in (
            start
            for start in range(len(doc_tokens))
            if tuple(doc_tokens[start : start + width]) in windows
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(str(item_id))
    return len(doc_tokens), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("window, gram", [(13, 8), (9, 2), (7, 7)])
def test_finds_all_matching_windows_among_near_misses(spark, window, gram):
    rng = random.Random(window)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(length)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([0, 5, 6, 8, 9, 12, 13, 14, 30, 60, 90, 90])
    ]
    texts = [generate_text(rng.randrange(120)) for _ in range(150)]
    results = collect_by_id(
        find_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, items), window, gram
        )
    )
    for doc_id, text in enumerate(texts):
        row, (word_count, hit_positions, matched_ids) = results[
            doc_id
        ], brute_force_hits(text, items, window)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            word_count,
            len(hit_positions),
            matched_ids,
        )
        assert {
            position for span in row.spans for position in range(*span)
        } == hit_positions


def test_flags_by_overlap_ratio_and_handles_edge_cases(spark):
    item_words = words(20, 1)
    passage = " ".join(item_words[3:16])
    near_miss = " ".join(item_words[3:15])
    items_df = benchmark(
        spark,
        [
            *[(10, " ".join(item_words))] * 2,
            (9, passage),
            (None, "Lone"),
            (3, None),
            (4, "?!"),
        ],
    )
    rows = [
        (1, f"{prose(247, 2)} {passage}"),
        (2, f"{passage} {prose(248, 2)}"),
        (3, near_miss),
        (4, item_words[15]),
        (5, None),
    ]
    rows += [
        (6, ""),
        (7, "a"),
        (7, "lone"),
        (7, "lone"),
        (None, passage),
        (8, f"{prose(200_000, 3)} {passage}"),
    ]
    results = collect_by_id(
        find_contamination(documents(spark, rows), items_df).drop(
            "spans", "n_items", "items_sha256"
        )
    )
    assert sorted(results.values()) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
        (4, 1, 0, [], False),
        (5, 0, 0, [], False),
        (6, 0, 0, [], False),
        (7, 1, 1, [""], True),
        (8, 200_013, 13, ["10", "9"], False),
    ]


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert result_df.collect() == [(1, 1, 0, [], [], False, 0, sha256().hexdigest())]


@pytest.mark.parametrize("prompt_words", [12, 20], ids=["without hits", "with hits"])
def test_prompt_shared_by_all_items_does_not_cause_join_explosion(spark, prompt_words):
    # Joining every document to every item would produce 400 million pairs.
    num_rows, prompt = 20_000, prose(prompt_words, -1)
    items = [(i, f"{prompt} {prose(4, i)}") for i in range(num_rows)]
    doc_rows = (
        items
        if prompt_words > 12
        else [(i, f"{prompt} {prose(4, num_rows + i)}") for i in range(num_rows)]
    )
    result_df = find_contamination(documents(spark, doc_rows), benchmark(spark, items))
    item_ids = sorted(map(str, range(num_rows))) if prompt_words > 12 else []
    expected = (
        24 if item_ids else 0,
        len(item_ids),
        sha256(",".join(item_ids).encode()).hexdigest(),
        num_rows,
    )
    assert result_df.groupBy("n_hit", "n_items", "items_sha256").count().collect() == [
        expected
    ]
