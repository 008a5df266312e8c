"""Pipeline that builds a training data mix from raw documents. Part of `bidlane.llm`.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Documents have `doc_id`, `text`, `lang`, `source` and `n_chars`; other columns pass through regardless of name.
Every stage drops rows with a null ID and deduplicates by ID, keeping the row whose text sorts last.
Empty input produces empty output.
Texts are never truncated or skipped for length: long documents are evaluated in full and kept or dropped whole.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from bidlane.llm.decontamination import find_contamination
from bidlane.llm.jaccard_join import cluster_by_jaccard
from bidlane.llm.language import fit_language_model, identify_languages
from bidlane.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    replicate_documents,
)
from bidlane.llm.personal_data import redact_personal_data
from bidlane.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from bidlane.llm.tables import deduplicate_by_id, without
from bidlane.sources.scratch import materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which at least half of the letters are confidently assigned to one known language.

    Null and empty texts are dropped. The model is trained on documents with a `lang` label; if there are none,
    the result is empty.
    """
    docs = deduplicate_by_id(docs)
    predictions_df = identify_languages(docs, fit_language_model(docs))
    return without(docs, predictions_df.filter(col("score") < MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each cluster. Texts with no words are all kept."""
    docs = deduplicate_by_id(docs)
    return without(
        docs, cluster_by_jaccard(docs).filter(col("class_id") != col("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages. Texts with no words are kept."""
    docs = deduplicate_by_id(docs)
    return without(
        docs,
        find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Null texts stay null."""
    return redact_personal_data(deduplicate_by_id(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with up to three copies each, numbered from 1 in `copy_no`.

    Null is treated as its own source. Texts with no words are excluded. If the input already has a `copy_no`
    column, the new column is named `copy_no_`.
    """
    docs = deduplicate_by_id(docs)
    sizes_df = compute_document_sizes(docs)
    return replicate_documents(
        docs, mix_sources(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, lambda: stage(spark, docs, sf_dir))
    return docs
