"""Queries that run each corpus operator on a full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
    zip_with,
)

from bidlane.functions.columns import constant_array
from bidlane.llm.byte_bpe import Vocabulary
from bidlane.llm.decontamination import find_contamination
from bidlane.llm.html_extraction import extract_main_text, fit_extractor, label_pages
from bidlane.llm.jaccard_join import cluster_by_jaccard
from bidlane.llm.language import fit_language_model, identify_languages
from bidlane.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
)
from bidlane.llm.passages import remove_repeated_passages
from bidlane.llm.personal_data import RECOGNIZERS, find_personal_data
from bidlane.llm.tables import is_finite_vector, broadcast_if_small
from bidlane.llm.token_alignment import (
    LINK_WRITE_OPTIONS,
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from bidlane.llm.tokenization import build_lexicon, decode_ids, encode_texts
from bidlane.llm.tokenizer_files import resolve_tokenizer_path
from bidlane.llm.top_k import quantize, top_k_by_inner_product
from bidlane.llm.toxicity import fit_toxicity_model, score_toxicity
from bidlane.llm.whitening import fit_whitening, identity_error, whiten
from bidlane.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predicted = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans("spans", "lang"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text, with boilerplate removed, and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(label_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the email, IP, card and phone spans."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the fifth of documents marked `held_out` are excluded from training.

    Negative labels (0) are used only to estimate the class prior; the classifier is not trained on them.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = col("toxic") == 1
    prior = labels.agg((count_if(is_toxic) + 0.1) / (count("toxic") + 1)).first()[0]
    positives = documents.join(
        broadcast_if_small(labels.filter(is_toxic).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    scored = score_toxicity(documents, fit_toxicity_model(positives, documents, prior))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a digest of the matching benchmark items."""
    overlap = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return overlap.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top 10 other embeddings by quantized inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 100 == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document in a corpus-sized mix with source weights cycling 5, 2, 1."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    mixed = mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = col("copies") * col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 32 whitened coordinates of each embedding, quantized in steps of 1/64 and offset by a million.

    Each row also includes the vector count `n`, its component's explained variance ratio, and the error of the output
    covariance relative to the identity. `deviation` is the vector's exact squared distance from the mean, times n
    squared; it is null on 64-bit overflow.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * 64) + 1_000_000
    )
    vectors = materialize(embeddings.select("vec_id", quantized.alias("vector")))
    whitening = fit_whitening(vectors)
    whitened = whiten(vectors, whitening, components=32)
    n = lit(whitening.centre.count).cast("long")
    sums = constant_array(whitening.centre.sums, "long")
    diffs = zip_with(
        "vector",
        sums,
        lambda x, total: try_subtract(try_multiply(n, zeroifnull(x)), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    coordinates = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(constant_array(whitening.explained.tolist(), "double"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and score its links by their corpus frequency."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pair = TokenizerPair.load(
        *(
            resolve_tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_BPE_FILE, SENTENCEPIECE_FILE)
        )
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = (
        align_tokens(documents, pair).withColumn("groups_sha256", digest).drop("groups")
    )
    materialized = materialize(aligned, **LINK_WRITE_OPTIONS)
    scored = score_links(materialized, count_links(materialized))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    decoded = decode_ids(
        encode_texts(documents, vocabulary, build_lexicon(documents, vocabulary)),
        vocabulary,
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as comma-separated `label:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",").alias("spans")
