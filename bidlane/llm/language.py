"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding
with a language switch penalty then converts the word scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from bidlane.llm.scripts import SCRIPT_CLASSES, ScriptRanges, script_ranges
from bidlane.llm.switching import viterbi_decode
from bidlane.llm.tables import (
    broadcast_if_small,
    configure_arrow_batch_size,
    deterministic_rand,
    sanitize_text,
)
from bidlane.llm.text_arrays import (
    Words,
    sizes_to_bounds,
    concatenated_ranges,
    to_list_array,
    split_words,
    iter_text_slices,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the cross-language average in each language's n-gram probabilities.
_SMOOTHING = 0.01
# Cap, in nats, on one word's evidence against a candidate language, so names and loanwords do not start a new span.
_MAX_WORD_EVIDENCE = 6.0
_UNITS_PER_NAT = 64
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model over hashed character n-grams. Uses 0.5 MB per language, regardless of corpus size."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    scripts: ScriptRanges


def fit_language_model(
    documents: DataFrame, documents_per_language: int = 50_000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the n-gram and script counts of `text`, sampling about `documents_per_language` rows per `lang`.

    Rows with a null or `und` `lang`, or with no letters, are ignored. Languages are sorted by descending word count,
    so prediction ties resolve to the more frequent language.
    """
    configure_arrow_batch_size(documents.sparkSession)
    labelled_df = documents.select(
        "doc_id", col("lang").cast("string"), sanitize_text()
    )
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    sampling_rates = labelled_df.groupBy("lang").agg(
        (documents_per_language / count("*")).alias("rate")
    )
    sample_df = labelled_df.join(broadcast_if_small(sampling_rates), "lang").filter(
        deterministic_rand(seed, "doc_id") < col("rate")
    )
    scripts = script_ranges()
    partial_counts = sample_df.select("lang", "text").mapInArrow(
        lambda batches: _count_features(batches, scripts),
        "lang string, feature long, count double",
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS + SCRIPT_CLASSES))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    order = np.argsort(-counts[:, _NUM_BUCKETS:].sum(axis=1), kind="stable")
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[order], [_NUM_BUCKETS])
    )
    smoothed = (
        (1 - _SMOOTHING) * ngram_probs
        + _SMOOTHING * ngram_probs.sum(axis=0) / max(len(languages), 1)
        + 1e-9
    )
    # Add a zero-weight padding bucket for n-grams that would extend past the end of a word.
    log_probabilities = np.pad(np.log(smoothed), ((0, 0), (0, 1))).astype(np.float32)
    return LanguageModel(
        [languages[i] for i in order],
        log_probabilities,
        script_shares >= _MIN_SCRIPT_SHARE,
        scripts,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for every input row, including duplicates and null ids.

    Each span has `start` and `end` code point offsets (end exclusive) and a `lang`. Switching language costs
    `switch_penalty` nats. `lang_pred` is the language whose spans contain the most letters. `score` is the fraction of
    all letters in those spans, weighted by each span's confidence; letters in a script that no language uses count as
    incorrect. Null text, text without letters or a model without languages yields `und`, a score of 0 and no spans.
    Each text is labelled by a single task, in time and memory linear in its word count.
    """
    configure_arrow_batch_size(documents.sparkSession)
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_table = model.scripts.table()
        for batch in iter_text_slices(
            batches, _SLICE_BYTES * 8 // max(len(model.languages), 8)
        ):
            words = split_words(pc.utf8_lower(batch["text"]), script_table)
            scores, is_known_script = _score_words(words, script_table, model, penalty)
            predictions = _predict_languages(
                words, scores, is_known_script, model.languages, penalty
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    spans_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    if not model.languages:
        return texts.select("doc_id").withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "spans": array().cast(spans_type),
            }
        )
    return texts.mapInArrow(
        predict_batches,
        f"doc_id long, lang_pred string, score double, spans {spans_type}",
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], scripts: ScriptRanges
) -> Iterator[pa.RecordBatch]:
    """Count features per language within a partition: n-gram buckets first, followed by word counts per script."""
    script_table, counts_by_lang = scripts.table(), {}
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = split_words(
                pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], lang))),
                script_table,
            )
            vocab_ids, buckets, bounds = _ngram_buckets(words)
            occurrences = np.repeat(np.bincount(vocab_ids), np.diff(bounds)).astype(
                float
            )
            counts = counts_by_lang.setdefault(
                lang, np.zeros(_NUM_BUCKETS + SCRIPT_CLASSES)
            )
            for bucket_ids in buckets:
                counts[:_NUM_BUCKETS] += np.bincount(
                    bucket_ids, occurrences, _NUM_BUCKETS + 1
                )[:-1]
            counts[_NUM_BUCKETS:] += np.bincount(
                script_table[words.codes[words.starts]], minlength=SCRIPT_CLASSES
            )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def _ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary id, the vocabulary's n-gram buckets by length and position, and each entry's bounds."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[vocab_ids] = np.arange(len(vocab_ids))
    sizes = (words.ends - words.starts)[representatives] + 2
    bounds = sizes_to_bounds(sizes)
    padded_codes = words.codes[
        concatenated_ranges(words.starts[representatives] - 1, sizes)
    ]
    padded_codes[bounds[:-1]] = padded_codes[bounds[1:] - 1] = ord(" ")

    buckets = np.empty((_MAX_NGRAM_LENGTH, len(padded_codes)), np.intp)
    hashes = np.zeros(len(padded_codes), np.uint32)
    for offset, row in enumerate(buckets):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ np.roll(padded_codes, -offset)
        ) * np.uint32(0x9E3779B1)
        row[:] = hashes >> np.uint32(32 - _BUCKET_BITS)
        row[bounds[1:, None] - 1 - np.arange(offset)] = _NUM_BUCKETS
    return vocab_ids, buckets, bounds


def _score_words(
    words: Words, script_table: np.ndarray, model: LanguageModel, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return integer scores by language and word (0 for the most likely) and whether any language uses each word's script."""
    vocab_ids, buckets, bounds = _ngram_buckets(words)
    scripts = np.empty(len(bounds) - 1, np.uint8)
    scripts[vocab_ids] = script_table[words.codes[words.starts]]
    is_candidate = model.uses_script.take(scripts, axis=1)
    is_known_script = is_candidate.any(axis=0)

    log_likelihoods = np.zeros(is_candidate.shape, np.float32)
    for lang_index in np.flatnonzero(is_candidate.any(axis=1)):
        # Average over n-gram lengths, since overlapping n-grams count each letter multiple times.
        position_scores = (
            model.log_probabilities[lang_index].take(buckets).sum(axis=0)
            / _MAX_NGRAM_LENGTH
        )
        log_likelihoods[lang_index] = np.add.reduceat(position_scores, bounds[:-1])
    log_likelihoods -= np.where(
        is_candidate, log_likelihoods, log_likelihoods.min(axis=0)
    ).max(axis=0)
    scores = np.rint(
        np.maximum(log_likelihoods, -_MAX_WORD_EVIDENCE)
        * _UNITS_PER_NAT
        * is_known_script
    ).astype(np.int32)
    # Make switching away from a language and back cheaper than assigning it a word in a script it does not use.
    scores[is_known_script & ~is_candidate] = -2 * penalty - 1
    return scores.take(vocab_ids, axis=1), is_known_script[vocab_ids]


def _predict_languages(
    words: Words,
    scores: np.ndarray,
    is_known_script: np.ndarray,
    languages: list[str],
    penalty: int,
) -> dict:
    first_words, labels = viterbi_decode(scores, words.bounds, penalty)
    last_words = np.append(first_words, len(is_known_script))[1:] - 1
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    span_scores = (
        np.add.reduceat(scores, first_words, axis=1, dtype=np.int64) / _UNITS_PER_NAT
    )
    confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)

    lengths = words.ends - words.starts
    letter_counts, weighted_counts = np.zeros(
        (2, len(words.bounds) - 1, len(languages))
    )
    np.add.at(
        letter_counts, (text_indices, labels), np.add.reduceat(lengths, first_words)
    )
    np.add.at(
        weighted_counts,
        (text_indices, labels),
        np.add.reduceat(lengths * is_known_script, first_words) * confidence,
    )
    top_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    lang_codes = pa.array([*languages, UNDETERMINED])
    span_offsets = [
        words.starts[first_words] - words.offsets[text_indices],
        words.ends[last_words] - words.offsets[text_indices],
    ]
    spans = pa.StructArray.from_arrays(
        [*span_offsets, lang_codes.take(labels)], ["start", "end", "lang"]
    )
    return {
        "lang_pred": lang_codes.take(
            np.where(total_letters > 0, top_labels, len(languages))
        ),
        "score": weighted_counts[np.arange(len(top_labels)), top_labels]
        / np.maximum(total_letters, 1),
        "spans": to_list_array(np.searchsorted(first_words, words.bounds), spans),
    }
