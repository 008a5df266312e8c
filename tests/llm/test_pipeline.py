"""The inline documents, including the email address in one of them, are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from bidlane.llm.queries import read_corpus_table
from bidlane.sources.scratch import materialize, create_small_dataframe
from tests.llm.corpus import collect_by_id, replace_words, prose, with_clashing_columns


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_small_dataframe(
        spark, [(1, prose(30, 9))], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        prose(200, 1),
        prose(200, 1),
        replace_words(prose(200, 1), 1, 0),
        f"{prose(90, 2)} {prose(30, 9)}",
    ]
    texts += [
        f"{prose(50, 3)} ann@mail.example",
        "12 34 !!",
        None,
        "",
        prose(100_000, 4),
    ]
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    rows += [
        (9, prose(70, 5), None, None),
        (9, prose(70, 5), None, None),
        (None, prose(70, 6), "xx", "web"),
    ]
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    ).coalesce(2)
    return with_clashing_columns(df.withColumn("n_chars", length("text").cast("long")))


def test_each_stage_takes_effect_and_preserves_schema(spark, corpus, data_dir):
    docs, ids_per_stage = corpus, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == corpus.dtypes
        ids_per_stage.append(sorted(collect_by_id(docs)))
    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 8, 9],
        [0, 3, 4, 8, 9],
        [0, 4, 8, 9],
        [0, 4, 8, 9],
    ]
    masked = collect_by_id(docs)[4]
    assert (masked.text, masked.n_chars) == (
        f"{prose(50, 3)} [EMAIL]",
        len(masked.text),
    )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert mixed.columns == [*corpus.columns, "copy_no"]
    assert sorted(row.copy_no for row in mixed.filter("doc_id = 9").collect()) == [
        1,
        2,
        3,
    ]


def test_mixing_preserves_existing_copy_no_column(spark, corpus, data_dir):
    mixed = corpus_pipeline.mix_to_weights(
        spark, corpus.withColumn("copy_no", lit("own")), data_dir
    )
    copy_numbers = mixed.filter("doc_id = 9").select("copy_no", "copy_no_")
    assert sorted(copy_numbers.collect()) == [("own", 1), ("own", 2), ("own", 3)]
    assert [row.text for row in mixed.filter("doc_id = 8").collect()] == [
        prose(100_000, 4)
    ]


def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, pool, corpus, data_dir
):
    def run_stage(stage) -> tuple[set, list]:
        full_result, empty_result = (
            stage(spark, docs, data_dir).collect() for docs in (corpus, corpus.limit(0))
        )
        return {row.doc_id for row in full_result}, empty_result

    results = list(pool.map(run_stage, dict(corpus_pipeline.STAGES).values()))
    assert [ids & {6, 7, 9, None} for ids, _ in results] == [
        {9},
        {6, 7, 9},
        {6, 7, 9},
        {6, 7, 9},
        {9},
    ]
    assert not any(rows for _, rows in results)


def test_full_pipeline_roughly_preserves_word_count(spark, small_data):
    mixed = corpus_pipeline.run(spark, small_data).collect()
    inputs = read_corpus_table(spark, small_data, "documents").collect()
    assert len({(row.text, row.copy_no) for row in mixed}) == len(mixed)
    assert (
        0.8
        < sum(len(row.text.split()) for row in mixed)
        / sum(len(row.text.split()) for row in inputs)
        < 1
    )
