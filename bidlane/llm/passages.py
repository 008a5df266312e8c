"""Deduplicate passages across documents, keeping each passage in the earliest document.

Near-duplicate paragraphs are matched by MinHash LSH, verified by exact Jaccard similarity and clustered into connected
components. Comparing whole paragraphs misses passages embedded in a longer paragraph or made of many short ones, so a
second pass finds exact matches of sliding word windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bidlane.llm.components import find_connected_components
from bidlane.llm.minhash import (
    collision_probability,
    split_lowercase_words,
    build_shingles,
)
from bidlane.llm.spans import merged, empty_spans, total_length
from bidlane.llm.tables import (
    prepare_texts,
    broadcast_if_small,
    configure_arrow_batch_size,
)
from bidlane.llm.text_arrays import (
    NOT_WHITE_SPACE,
    Words,
    matrix_to_binary_array,
    concatenated_ranges,
    ngram_hashes,
    to_list_array,
    range_hashes,
    run_bounds,
    splitmix64_finalize,
    split_words,
    iter_text_slices,
    sliding_argmin,
    window_starts,
)
from bidlane.llm.verification import SETS_PER_BLOCK, verify_candidate_pairs
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

_LOCATION_SCHEMA = "doc_id long, start long, end long"


def remove_repeated_passages(
    documents_df: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Remove passages that duplicate a passage in a document with a lower id.

    Returns one row per document, with `doc_id`, the remaining `text`, `repeated_words`, `removed_words`,
    `removed_spans`, `by_paragraphs` and `by_windows`. `repeated_words` includes duplicates that are retained. The
    last two columns count the removed words found by each method, and may overlap.

    A passage is a duplicate if it is a paragraph (a line) of at least `min_words` words connected to a paragraph in
    another document by similarities of at least `threshold`, or a run of `min_words` words that also occurs in
    another document. Only the document with the lowest id retains it; duplicates within one document are not removed.
    Words are split on whitespace and compared in lowercase, and spans are word offsets.

    A text with no removals is unchanged, except that null becomes an empty string. Each text is processed by a single
    task, however long it is. Input rows are deduplicated as in `tables.deduplicate_by_id`.
    """
    configure_arrow_batch_size(documents_df.sparkSession)
    texts = prepare_texts(documents_df)
    paragraphs_df = find_similar_paragraphs(
        texts, min_words, threshold, shingle_size, recall
    )
    windows_df = find_duplicate_windows(texts, min_words).withColumn(
        "is_window", lit(True)
    )
    duplicates_df = paragraphs_df.withColumn("is_window", lit(False)).unionByName(
        windows_df
    )
    is_later_copy = col("doc_id") > col("first")
    is_window = col("is_window")

    def collect_merged_spans(condition: Column) -> Column:
        return merged(collect_list(when(condition, struct("start", "end"))))

    removals_df = duplicates_df.groupBy("doc_id").agg(
        total_length(collect_merged_spans(lit(True))).alias("repeated_words"),
        total_length(collect_merged_spans(is_later_copy & ~is_window)).alias(
            "by_paragraphs"
        ),
        total_length(collect_merged_spans(is_later_copy & is_window)).alias(
            "by_windows"
        ),
        collect_merged_spans(is_later_copy).alias("spans"),
    )
    spans = coalesce("spans", empty_spans())
    # Pass null for unchanged texts to avoid serializing them to and from the Python worker.
    deduplicated_text = arrow_udf(_remove_spans, "string")(
        when(size(spans) > 0, col("text")), spans
    )
    return texts.join(
        broadcast_if_small(removals_df, _values_per_row()), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(deduplicated_text, "text").alias("text"),
        coalesce("repeated_words", lit(0)).alias("repeated_words"),
        total_length(spans).alias("removed_words"),
        spans.alias("removed_spans"),
        *(zeroifnull(name).alias(name) for name in ("by_paragraphs", "by_windows")),
    )


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 80
) -> tuple[int, int]:
    """Return the number of LSH bands and rows per band needed to reach `recall` at `threshold`.

    Prefers the most rows per band, which minimizes false positives, and then the fewest bands.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if collision_probability(threshold, rows_per_band, num_bands) >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
    )


def find_similar_paragraphs(
    texts: DataFrame,
    min_words: int,
    threshold: float,
    shingle_size: int,
    recall: float,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find paragraphs whose near-duplicate cluster spans multiple documents.

    Returns `doc_id`, `start`, `end` and `first`, the lowest document id in the cluster.
    """
    num_bands, rows_per_band = tune_bands(threshold, recall)
    paragraphs_df = materialize(
        texts.mapInArrow(
            lambda batches: _compute_paragraph_signatures(
                batches, min_words, shingle_size, num_bands, rows_per_band
            ),
            f"{_LOCATION_SCHEMA}, id long, buckets array<long>",
        )
    )
    # Identical paragraphs share an id, so only one representative is bucketed and verified.
    representative = F.min(struct("doc_id", "start", "end", "buckets")).alias("place")
    distinct_df = materialize(
        paragraphs_df.groupBy("id").agg(representative).select("id", "place.*")
    )
    bucket_members_df = distinct_df.select(
        explode("buckets").alias("bucket"), "id", expr("end - start").alias("size")
    )

    def build_shingle_sets(ids_df: DataFrame) -> DataFrame:
        return _with_spans(
            texts, distinct_df.join(ids_df, "id", "left_semi")
        ).mapInArrow(
            lambda batches: _shingle_spans(batches, shingle_size),
            "id long, weight long, shingles array<long>",
        )

    components_df = find_connected_components(
        verify_candidate_pairs(
            bucket_members_df, build_shingle_sets, threshold, sets_per_block
        )
    )
    clustered_df = skew_safe_join(
        paragraphs_df.drop("buckets"), components_df, ["id"], "left"
    )
    clustered_df = materialize(
        clustered_df.select(
            "doc_id", "start", "end", coalesce("root", "id").alias("cluster")
        )
    )
    return _filter_cross_document_duplicates(clustered_df, "cluster").drop("cluster")


def find_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Find spans that cover every `width`-word window occurring in multiple documents.

    Returns `doc_id`, `start`, `end` and `first`, the lowest matching document id.

    Consecutive windows with the same minimum-hash n-gram (`anchor`) form a segment (`piece`). Identical windows have
    the same anchor, so most segments are ruled out by anchor alone, and most of the rest match in full. Only segments
    that share an anchor but differ, at passage boundaries, are expanded into individual windows. Both segments and
    windows are matched on a 128-bit hash of their words.
    """
    schema = f"{_LOCATION_SCHEMA}, anchor long, piece binary"
    segments_df = materialize(
        texts.mapInArrow(lambda batches: _pieces(batches, width), schema)
    )
    candidates_df = materialize(
        _filter_cross_document_duplicates(segments_df, "anchor").drop("first")
    )
    matched_df = materialize(
        _filter_cross_document_duplicates(candidates_df, "piece").drop(
            "piece", "anchor"
        )
    )

    ambiguous_anchors_df = (
        candidates_df.groupBy("anchor")
        .agg((F.min("piece") < F.max("piece")).alias("varies"))
        .filter("varies")
    )
    unresolved_df = candidates_df.join(
        matched_df.filter("doc_id > first"), ["doc_id", "start"], "left_anti"
    )
    boundaries_df = _with_spans(
        texts,
        skew_safe_join(unresolved_df, ambiguous_anchors_df, ["anchor"], "left_semi"),
    )
    windows_df = materialize(
        boundaries_df.mapInArrow(
            lambda batches: _hash_windows(batches, width),
            f"{_LOCATION_SCHEMA}, window binary",
        )
    )
    return matched_df.unionByName(
        _filter_cross_document_duplicates(windows_df, "window").drop("window")
    )


def _filter_cross_document_duplicates(locations_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents, adding the lowest of their ids as `first`."""
    doc_ranges_df = locations_df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return skew_safe_join(
        locations_df, doc_ranges_df.filter("first < last").drop("last"), [key]
    )


def _values_per_row() -> Column:
    return 4 + 2 * size("spans")


def _with_spans(texts: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Inner join each text with its locations, collected into a sorted `spans` array."""
    spans_df = locations_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return texts.join(broadcast_if_small(spans_df, _values_per_row()), "doc_id")


def _span_word_offsets(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all `spans` as batch-relative word offsets."""
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().to_numpy()
    )
    return (
        doc_offsets + spans.field("start").to_numpy(),
        doc_offsets + spans.field("end").to_numpy(),
    )


def _build_location_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Build the `_LOCATION_SCHEMA` columns from batch-relative word offsets."""
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    doc_offsets = words.bounds[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts - doc_offsets,
        "end": ends - doc_offsets,
    }


def _compute_paragraph_signatures(
    batches: Iterator[pa.RecordBatch],
    min_words: int,
    shingle_size: int,
    num_bands: int,
    rows_per_band: int,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = split_lowercase_words(batch["text"])
        hashes = words.hashes()
        line_bounds = np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(words.codes == ord("\n")))
        )
        long_lines = np.flatnonzero(np.diff(line_bounds) >= min_words)
        starts = line_bounds[long_lines]
        ends = line_bounds[long_lines + 1]
        signatures = build_shingles(hashes, starts, ends, shingle_size).signatures(
            num_bands * rows_per_band
        )
        buckets = splitmix64_finalize(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            buckets = splitmix64_finalize(buckets + signatures[:, row::rows_per_band])
        key_columns = {
            "id": range_hashes(hashes, starts, ends).view(np.int64),
            "buckets": to_list_array(
                np.arange(len(starts) + 1) * num_bands, buckets.ravel().view(np.int64)
            ),
        }
        yield pa.record_batch(
            _build_location_columns(batch, words, starts, ends) | key_columns
        )


def _shingle_spans(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = split_lowercase_words(batch["text"])
        hashes, (starts, ends) = words.hashes(), _span_word_offsets(batch, words)
        ids = range_hashes(hashes, starts, ends)
        shingles = build_shingles(hashes, starts, ends, shingle_size)
        yield pa.record_batch(
            {
                "id": ids.view(np.int64),
                "weight": np.ones_like(ends),
                "shingles": shingles.as_lists(),
            }
        )


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    ngram_size = max(width // 3, 1)
    for batch in iter_text_slices(batches):
        words = split_lowercase_words(batch["text"])
        hashes = words.hashes()
        window_offsets = window_starts(words.bounds, width)
        ngrams = ngram_hashes(hashes, ngram_size)
        anchors = sliding_argmin(ngrams, width - ngram_size + 1)[window_offsets]
        segment_bounds = run_bounds(anchors)
        starts = window_offsets[segment_bounds[:-1]]
        ends = window_offsets[segment_bounds[1:] - 1] + width
        key_columns = {
            "anchor": ngrams[anchors[segment_bounds[:-1]]].view(np.int64),
            "piece": _wide_hashes(hashes, starts, ends),
        }
        yield pa.record_batch(
            _build_location_columns(batch, words, starts, ends) | key_columns
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = split_lowercase_words(batch["text"])
        span_starts, span_ends = _span_word_offsets(batch, words)
        starts = concatenated_ranges(span_starts, span_ends - span_starts - width + 1)
        window_hashes = _wide_hashes(words.hashes(), starts, starts + width)
        yield pa.record_batch(
            _build_location_columns(batch, words, starts, starts + width)
            | {"window": window_hashes}
        )


def _wide_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Compute a 128-bit hash of each word range.

    A large corpus has trillions of windows, so 64-bit hashes would collide and cause unique text to be removed.
    """
    return matrix_to_binary_array(
        np.column_stack(
            [
                range_hashes(word_hashes, starts, ends)
                for word_hashes in (hashes, splitmix64_finalize(hashes))
            ]
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each non-null text. The separator left behind keeps a line break adjacent to the span."""
    results = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        text, words = texts[row].as_py(), split_words(
            texts[row : row + 1], NOT_WHITE_SPACE
        )
        gap_starts, gap_ends = np.append(0, words.ends), np.append(
            words.starts, len(text)
        )
        parts, cursor = [], 0
        for span in spans[row].as_py():
            gaps = [
                text[gap_starts[gap_idx] : gap_ends[gap_idx]]
                for gap_idx in (span["start"], span["end"])
            ]
            is_interior = span["start"] > 0 and span["end"] < len(words.starts)
            parts += [
                text[cursor : gap_starts[span["start"]]],
                max(gaps, key=lambda gap: gap.count("\n")) * is_interior,
            ]
            cursor = gap_ends[span["end"]]
        results[row] = "".join([*parts, text[cursor:]])
    return pa.array(results, pa.string())
