"""Toxicity scoring with positive-unlabelled (PU) learning, from confirmed toxic examples and no known clean ones.

The risk on clean text is estimated as the risk on unlabelled text minus the toxic fraction's contribution, and is kept
non-negative (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator",
2017). The classifier is linear in the words and word prefixes that are overrepresented in the toxic examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log, zeroifnull

from bidlane.llm.descent import minimize, sigmoid
from bidlane.llm.scripts import ScriptRanges, script_ranges
from bidlane.llm.tables import (
    broadcast_if_small,
    configure_arrow_batch_size,
    sample_training_rows,
    sanitize_text,
)
from bidlane.llm.text_arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    range_hashes,
    split_words,
    iter_text_slices,
)
from bidlane.sources.scratch import materialize

# Prefixes of these lengths are used as terms alongside whole words, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Toxic texts also differ in length and language, which gives thousands of harmless words a small lift.
# A term is selected if its log-likelihood ratio for a lift above this baseline is at least `_MIN_EVIDENCE` nats.
_HARMLESS_LIFT = 2.0
_MIN_EVIDENCE = 3.0


class Examples(NamedTuple):
    """A sparse document-term matrix of `counts` in COO format, with each text's word count in `words`."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def features(self, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO rows, columns and values: `n_terms` term features, then a length penalty and an intercept."""
        doc_indices = np.arange(len(self.words))
        return (
            np.concatenate([self.rows, doc_indices, doc_indices]),
            np.concatenate(
                [
                    self.columns,
                    np.full_like(doc_indices, n_terms),
                    np.full_like(doc_indices, n_terms + 1),
                ]
            ),
            np.concatenate(
                [
                    np.log2(1 + self.counts),
                    -np.log2(1 + self.words / 500),
                    np.ones(len(doc_indices)),
                ]
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with the hashes of the selected `terms` and one weight per column of `Examples.features`."""

    terms: np.ndarray
    weights: np.ndarray
    scripts: ScriptRanges

    def score(self, examples: Examples) -> np.ndarray:
        rows, columns, values = examples.features(len(self.terms))
        return sigmoid(np.bincount(rows, self.weights[columns] * values))


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 40_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on up to roughly `max_toxic` toxic and `max_unlabelled` unlabelled rows, sampled by `doc_id`.

    `prior` is the fraction of toxic texts in `unlabelled`, which should be the whole corpus, including the toxic
    examples. Null texts are treated as empty, and long texts are not truncated. Duplicate rows each contribute to the
    risk, but toxic texts are deduplicated for term selection. If either input is empty, the model predicts the prior.
    """
    configure_arrow_batch_size(toxic.sparkSession)
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    toxic = sample_training_rows(
        toxic.select("doc_id", sanitize_text()), "doc_id", max_toxic, seed
    )
    unlabelled = sample_training_rows(
        unlabelled.select("doc_id", sanitize_text()), "doc_id", max_unlabelled, seed
    )
    scripts = script_ranges()
    terms = _select_discriminative_terms(toxic, unlabelled, prior, scripts)
    datasets = (
        _collect_examples(sample, terms, scripts) for sample in (toxic, unlabelled)
    )
    weights = fit_positive_unlabelled(*datasets, len(terms), prior)
    return ToxicityModel(terms, weights, scripts)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row of `documents`, including duplicates and null ids.

    Null and empty texts are scored like any text with no selected terms. Long texts are not truncated, and need more
    matching terms than short ones to reach the same score.
    """
    configure_arrow_batch_size(documents.sparkSession)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, examples in _featurize_batches(batches, model.terms, model.scripts):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(examples)}
            )

    return documents.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def fit_positive_unlabelled(
    toxic: Examples,
    unlabelled: Examples,
    n_terms: int,
    prior: float,
    penalty: float = 0.02,
    steps: int = 300,
) -> np.ndarray:
    """Minimize prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior * R(toxic as clean)).

    R is the mean sigmoid loss, which is bounded, so a few memorized examples cannot outweigh the rest. A negative clean
    risk estimate indicates overfitting and triggers a gradient ascent step on that estimate. Term weights are kept
    non-negative and L1-regularized: each unit of weight costs `penalty` times the loss of one false negative.
    """
    initial_weights = np.append(np.zeros(n_terms + 1), np.log(prior / (1 - prior)))
    if not len(toxic.words) or not len(unlabelled.words):
        return initial_weights
    toxic_features = toxic.features(n_terms)
    unlabelled_features = unlabelled.features(n_terms)
    l1_grad = np.append(np.full(n_terms, penalty * prior / len(toxic.words)), [0, 0])

    def compute_risk_and_grad(
        weights: np.ndarray, features: tuple, label: int
    ) -> tuple[float, np.ndarray]:
        rows, columns, values = features
        losses = sigmoid(-label * np.bincount(rows, weights[columns] * values))
        logit_grads = -label * losses * (1 - losses) / len(losses)
        return losses.mean(), np.bincount(
            columns, logit_grads[rows] * values, len(weights)
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_risk, unlabelled_grad = compute_risk_and_grad(
            weights, unlabelled_features, -1
        )
        toxic_risk, toxic_grad = compute_risk_and_grad(weights, toxic_features, -1)
        clean_grad = unlabelled_grad - prior * toxic_grad
        if unlabelled_risk - prior * toxic_risk < 0:
            return -clean_grad
        return (
            prior * compute_risk_and_grad(weights, toxic_features, 1)[1]
            + clean_grad
            + l1_grad
        )

    return minimize(
        compute_gradient,
        initial_weights,
        steps,
        rate=0.1,
        lowest=np.append(np.zeros(n_terms + 1), -np.inf),
    )


def _extract_terms(
    batch: pa.RecordBatch, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term in a batch, and the word count of each row."""
    words = split_words(pc.utf8_lower(batch["text"]), char_classes)
    stem_ends = words.starts + np.array(STEM_LENGTHS)[:, None]
    hashes = range_hashes(
        words.codes,
        words.starts,
        np.vstack([words.ends, np.minimum(stem_ends, words.ends)]),
    )
    hashes[0] = ~hashes[0]
    is_valid = np.vstack([np.ones(len(words.ends), bool), stem_ends <= words.ends])
    rows = np.broadcast_to(bounds_to_group_ids(words.bounds), is_valid.shape)
    return rows[is_valid], hashes[is_valid].view(np.int64), np.diff(words.bounds)


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray, scripts: ScriptRanges
) -> Iterator[tuple[pa.RecordBatch, Examples]]:
    char_classes = scripts.table()
    term_index = pd.Index(terms)
    n_columns = max(len(terms), 1)
    for batch in iter_text_slices(batches):
        rows, hashes, word_counts = _extract_terms(batch, char_classes)
        columns = term_index.get_indexer(hashes)
        flat_indices, counts = np.unique(
            (rows * n_columns + columns)[columns >= 0], return_counts=True
        )
        yield batch, Examples(*np.divmod(flat_indices, n_columns), counts, word_counts)


def _collect_examples(
    sample: DataFrame, terms: np.ndarray, scripts: ScriptRanges
) -> Examples:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, examples in _featurize_batches(batches, terms, scripts):
            bounds = np.searchsorted(examples.rows, np.arange(len(batch) + 1))
            sparse = {
                "columns": to_list_array(bounds, examples.columns),
                "counts": to_list_array(bounds, examples.counts),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "words": examples.words,
                    **sparse,
                }
            )

    table = sample.mapInArrow(
        encode_batches,
        "doc_id long, words long, columns array<long>, counts array<long>",
    ).toArrow()
    table = table.sort_by("doc_id")
    rows = bounds_to_group_ids(
        sizes_to_bounds(pc.list_value_length(table["columns"]).to_numpy())
    )
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
    )
    return Examples(rows, columns, counts, table["words"].to_numpy())


def _select_discriminative_terms(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, scripts: ScriptRanges
) -> np.ndarray:
    """Return the terms overrepresented by document frequency in the deduplicated toxic texts versus `unlabelled`."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_classes = scripts.table()
        for batch in iter_text_slices(batches, 1 << 20):
            rows, hashes, _ = _extract_terms(batch, char_classes)
            distinct = (
                pa.table({"row": rows, "term": hashes})
                .group_by(["row", "term"], use_threads=False)
                .aggregate([])
            )
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(distinct["term"])
            ).rename_columns(["term", "texts"])

    toxic = materialize(toxic.select("text").distinct())
    toxic_freqs, corpus_freqs = (
        df.mapInArrow(count_doc_freqs, "term long, texts long")
        for df in (toxic, unlabelled)
    )
    candidates = broadcast_if_small(
        toxic_freqs.groupBy("term")
        .agg(F.sum("texts").alias("seen"))
        .where(col("seen") > 1)
    )
    background = (
        corpus_freqs.join(candidates, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("texts").alias("everywhere"))
    )

    # Poisson log-likelihood ratio. Lift is capped at 1 / prior, the lift of a term that occurs only in toxic texts.
    expected = (
        (zeroifnull("everywhere") + 0.5)
        * max(toxic.count(), 1)
        / max(unlabelled.count(), 1)
    )
    baseline_lift = min(_HARMLESS_LIFT, prior**-0.5)
    lift = least(greatest(col("seen") / expected, lit(baseline_lift)), lit(1 / prior))
    log_likelihood_ratio = col("seen") * log(lift / baseline_lift) - expected * (
        lift - baseline_lift
    )
    selected_terms = candidates.join(background, "term", "left").where(
        log_likelihood_ratio >= _MIN_EVIDENCE
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())
