"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each window of words is kept as a fingerprint. Texts that share a window select the same
fingerprint, so joining on fingerprints finds every shared span at least one window long (Schleimer, Wilkerson and
Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Each match is then expanded to every word
window that contains it, and those windows are verified against the benchmark's distinct windows.

Benchmark items often share a prompt. To avoid join fan-out, documents are joined to windows rather than items, and
each window references the set of items that contain it. These sets are resolved to item ids last, once for all
documents that match the same sets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from bidlane.llm.spans import merged, empty_spans, span, total_length
from bidlane.llm.tables import prepare_texts, configure_arrow_batch_size, sanitize_text
from bidlane.llm.text_arrays import (
    NOT_ASCII_PUNCTUATION,
    Words,
    sizes_to_bounds,
    concatenated_ranges,
    ngram_hashes,
    to_list_array,
    run_bounds,
    split_words,
    iter_text_slices,
    sliding_argmin,
    window_starts,
)
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

# `core` is the k-gram at `position`; `before` and `after` are the context words that can share a `width` window with it.
_FINGERPRINT_SCHEMA = "fingerprint long, width long, position long, before array<string>, core array<string>, after array<string>"
_WINDOW_KEY = ["fingerprint", "window"]
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Return one row of benchmark overlap statistics per `doc_id`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it lies
    within an occurrence of `window` consecutive words of a `benchmark` item, or of an entire shorter item. `n_words`
    counts all words, `n_hit` counts the matched words and `spans` holds their positions. `item_ids` lists the distinct
    ids of the matched items as sorted strings, with a null id treated as empty. A document is `contaminated` if it
    has any matched words and they make up at least `min_percent` percent of its words. `n_items` is the number of ids
    and `items_sha256` is the hash of the comma-joined ids; selecting these instead of `item_ids` avoids copying a
    long list to every document.

    Null texts have no words. Each text is scanned by a single task, regardless of length. Documents are deduplicated
    as in `tables.deduplicate_by_id`.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    configure_arrow_batch_size(documents.sparkSession)
    item_fingerprints = materialize(
        benchmark.select(sanitize_text("item_id"), sanitize_text())
        .distinct()
        .mapInArrow(
            lambda batches: _fingerprint_items(batches, window, gram),
            f"item_id string, {_FINGERPRINT_SCHEMA}",
        )
    )
    count_by_width = dict(item_fingerprints.groupBy("width").count().collect())
    bitmap_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints, sum(count_by_width.values()))
    )
    doc_fingerprints = materialize(
        prepare_texts(documents).mapInArrow(
            lambda batches: _fingerprint_documents(
                batches, list(count_by_width), gram, bitmap_filter.value
            ),
            f"doc_id long, n_words long, candidates array<struct<{_FINGERPRINT_SCHEMA}>>",
        )
    )
    windows, set_members = _build_item_sets(item_fingerprints)
    candidates = doc_fingerprints.select("doc_id", inline("candidates"))
    fingerprint_matches = skew_safe_join(
        candidates,
        item_fingerprints.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    window_matches = skew_safe_join(
        _expand_to_windows(fingerprint_matches), windows, _WINDOW_KEY
    )
    doc_matches = window_matches.groupBy("doc_id").agg(
        merged(collect_set("span")).alias("spans"), collect_set("set").alias("sets")
    )
    doc_matches = materialize(doc_matches)
    doc_item_ids = _resolve_item_ids(doc_matches.select("doc_id", "sets"), set_members)

    spans = coalesce("spans", empty_spans())
    n_hit = total_length(spans)
    return (
        doc_fingerprints.select("doc_id", "n_words")
        .join(doc_matches, "doc_id", "left")
        .join(doc_item_ids, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            zeroifnull("n_items").alias("n_items"),
            coalesce("items_sha256", sha2(lit(""), 256)).alias("items_sha256"),
        )
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per word `window` that contains its k-gram, with the window's `span`."""
    words = concat("before", "core", "after")
    width = col("width").cast("int")
    start = col("position") - size("before") + col("offset")
    exploded_df = fingerprints.withColumn(
        "offset", explode(sequence(lit(0), size(words) - width))
    )
    window = array_join(F.slice(words, col("offset") + 1, width), " ")
    return exploded_df.withColumns(
        {"window": window, "span": span(start, start + width)}
    )


def _build_item_sets(item_fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their item `set` key (size and 128-bit hash), and the members of each set."""
    window_items = materialize(
        _expand_to_windows(item_fingerprints).select(*_WINDOW_KEY, "item_id").distinct()
    )
    hash_cols = (
        bit_xor(xxhash64(lit(seed), "item_id")).alias(f"hash_{seed}") for seed in (1, 2)
    )
    windows = materialize(
        window_items.groupBy(_WINDOW_KEY).agg(
            struct(count("*").alias("size"), *hash_cols).alias("set")
        )
    )
    return (
        windows,
        skew_safe_join(window_items, windows, _WINDOW_KEY)
        .select("set", "item_id")
        .distinct(),
    )


def _resolve_item_ids(doc_matches: DataFrame, set_members: DataFrame) -> DataFrame:
    """Resolve each document's `sets` to the union of their item ids.

    Subsets of a document's largest set are redundant and are dropped. Documents that quote different items after a
    shared prompt then have the same remaining sets, so their id list is computed only once.
    """
    doc_sets = doc_matches.select(
        "doc_id", array_max("sets").alias("largest"), explode("sets").alias("set")
    )
    smaller_set_members = skew_safe_join(
        doc_sets.drop("doc_id").filter("set != largest").distinct(),
        set_members,
        ["set"],
    )
    uncovered_members = skew_safe_join(
        smaller_set_members,
        set_members.toDF("largest", "item_id"),
        ["largest", "item_id"],
        "left_anti",
    )
    uncovered_sets = skew_safe_join(
        doc_sets,
        uncovered_members.drop("item_id").distinct(),
        ["largest", "set"],
        "left_semi",
    )
    required_sets = uncovered_sets.unionByName(
        doc_sets.filter("set = largest")
    ).groupBy("doc_id")
    required_sets = required_sets.agg(sort_array(collect_list("set")).alias("sets"))
    required_sets = materialize(
        required_sets.withColumn("union", sha2(to_json("sets"), 256))
    )

    unions = required_sets.dropDuplicates(["union"]).select(
        "union", explode("sets").alias("set")
    )
    item_ids = sort_array(collect_set("item_id"))
    summary_cols = (
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
    )
    ids_by_union = (
        skew_safe_join(unions, set_members, ["set"])
        .groupBy("union")
        .agg(item_ids.alias("item_ids"), *summary_cols)
    )
    return skew_safe_join(required_sets.drop("sets"), ids_by_union, ["union"])


def _build_bitmap_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a bitmap of item fingerprints, capped at 32 MB. It only prunes non-matching rows before the join."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_FINGERPRINT * (num_fingerprints + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    cell_index = shiftright(col("fingerprint").bitwiseAND(num_bits - 1), 6).alias(
        "cell"
    )
    nonzero_cells = (
        item_fingerprints.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _fingerprint_items(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = _words(batch)
        hashes = words.hashes()
        widths = np.minimum(np.diff(words.bounds), window)
        for width in np.unique(widths[widths > 0]):
            winnowed = _winnow(hashes, words.bounds, width, gram)
            text_indices = np.searchsorted(words.bounds, winnowed[0], "right") - 1
            matches_width = widths[text_indices] == width
            columns = _build_fingerprint_columns(
                words, gram, *winnowed[:, matches_width]
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(text_indices[matches_width]),
                    **columns,
                }
            )


def _fingerprint_documents(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[int],
    gram: int,
    bitmap: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = _words(batch)
        hashes = words.hashes()
        bitmap_hits = np.empty((3, 0), np.int64)
        for width in widths:
            winnowed = _winnow(hashes, words.bounds, width, gram)
            bits = bitmap[(winnowed[1] >> 6) & (len(bitmap) - 1)] >> (winnowed[1] & 63)
            bitmap_hits = np.hstack([bitmap_hits, winnowed[:, bits & 1 == 1]])
        bitmap_hits = bitmap_hits[:, np.argsort(bitmap_hits[0], kind="stable")]
        columns = _build_fingerprint_columns(words, gram, *bitmap_hits)
        candidates = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        candidates_by_doc = to_list_array(
            np.searchsorted(bitmap_hits[0], words.bounds), candidates
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "candidates": candidates_by_doc,
            }
        )


def _words(batch: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(batch["text"]), NOT_ASCII_PUNCTUATION)


def _winnow(
    hashes: np.ndarray, bounds: np.ndarray, width: int, gram: int
) -> np.ndarray:
    """Select the minimum-hash k-gram in each window of `width` words. Return three rows: positions, hashes and widths."""
    gram = min(gram, width)
    gram_hashes = ngram_hashes(hashes, gram)
    min_positions = sliding_argmin(gram_hashes, width - gram + 1)[
        window_starts(bounds, width)
    ]
    positions = min_positions[run_bounds(min_positions)[:-1]]
    return np.stack(
        [
            positions,
            gram_hashes[positions].view(np.int64),
            np.full_like(positions, width),
        ]
    )


def _build_fingerprint_columns(
    words: Words,
    gram: int,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    widths: np.ndarray,
) -> dict:
    """Build the columns of `_FINGERPRINT_SCHEMA`."""

    def extract_word_lists(starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        unique_indices, inverse = np.unique(
            concatenated_ranges(starts, ends - starts), return_inverse=True
        )
        strings = pa.array(
            map(
                words.between, words.starts[unique_indices], words.ends[unique_indices]
            ),
            pa.string(),
        )
        return to_list_array(sizes_to_bounds(ends - starts), strings.take(inverse))

    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    core_ends = positions + np.minimum(widths, gram)
    return {
        "fingerprint": fingerprints,
        "width": widths,
        "position": positions - words.bounds[text_indices],
        "before": extract_word_lists(
            np.maximum(core_ends - widths, words.bounds[text_indices]), positions
        ),
        "core": extract_word_lists(positions, core_ends),
        "after": extract_word_lists(
            core_ends, np.minimum(positions + widths, words.bounds[text_indices + 1])
        ),
    }
