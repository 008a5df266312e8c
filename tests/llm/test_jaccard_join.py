import pytest

from bidlane.llm.jaccard_join import LshForest, cluster_by_jaccard
from bidlane.llm.queries import near_duplicate_classes, read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, replace_words, prose, words


def collect_classes_and_links(df) -> dict:
    return {doc_id: row[1:3] for doc_id, row in collect_by_id(df).items()}


def test_large_near_duplicate_cluster_has_exact_counts_across_blocks_and_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    near_duplicates = [replace_words(prose(120, 1), i % 4, i) for i in range(150)]
    sliding_windows = [
        " ".join(words(400, 2)[start : start + 100]) for start in range(0, 200, 8)
    ]
    shared_prefix_texts = [f"{prose(60, 3)} {prose(20, 100 + i)}" for i in range(40)]
    texts = {
        i * 37 % 251 - 50: text
        for i, text in enumerate(
            near_duplicates + sliding_windows + shared_prefix_texts
        )
    }
    clusters_df = cluster_by_jaccard(documents(spark, texts.items()), block_sets=16)
    assert collect_classes_and_links(clusters_df) == brute_force.jaccard_classes(texts)


def test_links_pairs_at_threshold_but_not_just_below(spark):
    # The two shorter texts share 40 and 39 of the full text's 50 shingles.
    slices = {0: slice(0, 54), 1: slice(0, 44), 2: slice(11, 54)}
    texts = {
        doc_id: " ".join(words(54, doc_id // 3)[slices[doc_id % 3]])
        for doc_id in range(900)
    }
    expected = {
        doc_id: (doc_id, 0) if doc_id % 3 == 2 else (doc_id - doc_id % 3, 1)
        for doc_id in texts
    }
    assert (
        collect_classes_and_links(cluster_by_jaccard(documents(spark, texts.items())))
        == expected
    )


def test_lower_threshold_uses_shorter_lsh_prefixes(spark):
    texts = {
        doc_id: replace_words(prose(100, doc_id // 2), 6 * (doc_id % 2), doc_id)
        for doc_id in range(200)
    }
    clusters_df = cluster_by_jaccard(documents(spark, texts.items()), threshold=0.5)
    assert collect_classes_and_links(clusters_df) == brute_force.jaccard_classes(
        texts, 0.5
    )
    with pytest.raises(ValueError, match="cannot reach"):
        cluster_by_jaccard(
            documents(spark, []), threshold=0.5, forest=LshForest(trees=3)
        )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = prose(150_000, 1)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (5, "two\nWORDS"),
        (6, "two"),
    ]
    rows += [
        (None, "two"),
        (7, long_text),
        (8, f"{prose(5_000, 2)} {long_text}"),
        (9, long_text[:600_000]),
    ]
    assert sorted(cluster_by_jaccard(documents(spark, rows)).collect()) == [
        *((doc_id, doc_id, 0, doc_id) for doc_id in (1, 2, 3)),
        *[
            (4, 4, 1, 4),
            (5, 4, 1, 4),
            (6, 6, 0, 6),
            (7, 7, 1, 7),
            (8, 7, 1, 8),
            (9, 9, 0, 9),
        ],
    ]
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_matches_brute_force_on_generated_documents(spark, medium_data):
    texts = dict(
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_classes_and_links(
        near_duplicate_classes(spark, medium_data)
    ) == brute_force.jaccard_classes(texts)
