import random

import pytest

from bidlane.llm.minhash import collision_probability
from bidlane.llm.passages import remove_repeated_passages, tune_bands
from bidlane.llm.queries import deduplicated_passages, read_corpus_table
from tests.llm.brute_force import repeated_positions
from tests.llm.corpus import collect_by_id, documents, prose, words


def assert_matches_brute_force(result_df, texts: dict, min_words: int) -> None:
    results = collect_by_id(result_df)
    assert set(results) == set(texts)
    for doc_id, (repeated, removed) in repeated_positions(texts, min_words).items():
        assert (results[doc_id].repeated_words, results[doc_id].removed_words) == (
            len(repeated),
            len(removed),
        )
        remaining_words = [
            word
            for position, word in enumerate(texts[doc_id].split())
            if position not in removed
        ]
        assert results[doc_id].text.split() == remaining_words
        assert removed or results[doc_id].text == texts[doc_id]


def test_tune_bands_maximizes_rows_and_minimizes_bands_for_target_recall():
    num_bands, rows_per_band = tune_bands(0.8, 0.995)
    assert (
        collision_probability(0.8, rows_per_band, num_bands)
        >= 0.995
        > collision_probability(0.8, rows_per_band, num_bands - 1)
    )
    assert (
        collision_probability(0.8, rows_per_band + 1, 80 // (rows_per_band + 1)) < 0.995
    )
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.995)


def test_removes_known_duplicates_and_handles_edge_cases(spark):
    paragraph, passage = words(80, 1), prose(50, 2)
    # This edit leaves no 50-word window intact, so only paragraph-level matching can detect the duplicate.
    near_duplicate = " ".join([*paragraph[:40], "changed", *paragraph[41:]])
    unchanged = {
        1: f"{' '.join(paragraph)}\n\n{prose(90, 3)} {passage}  end ",
        4: f"{prose(49, 2)} is one word short {prose(30, 6)}",
        5: f"{prose(60, 4)}\n{prose(60, 4)}",
        6: "",
    }
    long_text = prose(150_000, 5)
    rows = [
        (2, f"before\n\n{near_duplicate}\nafter"),
        (3, f"🙂 {passage.replace('é', 'É')} rest"),
    ]
    rows += [(7, None), (8, passage), (8, passage)]
    rows += [(None, unchanged[5]), (9, f"{long_text} {passage}")]
    results = collect_by_id(
        remove_repeated_passages(documents(spark, [*unchanged.items(), *rows]))
    )
    changed = {2: "before\n\nafter", 3: "🙂 rest", 7: "", 8: "", 9: long_text}
    assert {doc_id: row.text for doc_id, row in results.items()} == unchanged | changed
    assert (results[1][2:], results[2][2:]) == (
        (130, 0, [], 0, 0),
        (80, 80, [(1, 81)], 80, 0),
    )
    # Document 3's 52-word line is the first of two near-duplicates, so only window matching removes words from it.
    assert results[3][2:] == (52, 50, [(1, 51)], 0, 50)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_matches_brute_force_on_overlapping_and_periodic_passages(spark):
    rng = random.Random(4)
    sources = [words(70, 1), words(70, 2), ["tick", "tock"] * 35]

    def sample_excerpt() -> str:
        start = rng.randrange(40)
        return " ".join(
            rng.choice(sources)[start : start + rng.randrange(5, 40)]
        ) + rng.choice([" ", "\n"])

    texts = {
        doc_id: "".join(sample_excerpt() for _ in range(rng.randrange(4)))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts.items()), min_words=20),
        texts,
        20,
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_matches_brute_force_on_generated_documents(
    spark, small_data, configure, monkeypatch, may_broadcast
):
    if not may_broadcast:
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr("bidlane.llm.tables.BROADCAST_VALUES", 0)
    texts = dict(
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(deduplicated_passages(spark, small_data), texts, 50)
