"""Tests for language identification, using three synthetic languages generated from syllables."""

import random
from collections import Counter
from itertools import pairwise, product
from math import log
from operator import ne
from statistics import fmean

import numpy as np
import pytest

from bidlane.llm.language import fit_language_model, identify_languages
from bidlane.llm.queries import document_languages, read_corpus_table
from bidlane.llm.switching import viterbi_decode
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset, to_pandas
from tests.llm.corpus import collect_by_id, documents, with_clashing_columns

SYLLABLES = {
    "aa": "th ing er on st".split(),
    "bb": "eau oi è qu lle".split(),
    "cc": "ка то ни ра ве".split(),
}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(lang, 60, i), lang) for i, lang in enumerate([*SYLLABLES] * 5)
    ]
    rows += [
        (20, None, "aa"),
        (21, "zzz", None),
        (None, generate_text("aa", 9), "aa"),
        (22, "123", "dd"),
        (23, "x", "und"),
    ]
    return fit_language_model(
        with_clashing_columns(
            create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
        )
    )


@pytest.mark.parametrize("penalty", [0, 4, 300])
def test_decoded_path_score_matches_reference_viterbi(penalty):
    bounds = np.array([0, 0, 1, 700, 700, 828, 1500])
    scores = np.random.default_rng(5).integers(-3, 1, (3, 1500), np.int32)
    starts, labels = viterbi_decode(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(starts, append=1500))
    for start, end in pairwise(bounds):
        best_scores = np.zeros(3)
        for step_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        doc_path = path[start:end]
        assert (
            scores[doc_path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )


def test_spans_split_on_language_switch_but_not_on_single_loanword(spark, model):
    aa_text = generate_text("aa", 30, 1)
    bb_text = generate_text("bb", 10, 2)
    loanword = generate_text("bb", 1)
    cyrillic_word = generate_text("cc", 1)
    texts = [
        f"🙂 {aa_text}. {bb_text.upper()}!",
        f"{aa_text} {loanword} {aa_text}",
        f"{aa_text} {cyrillic_word} {aa_text}",
    ]
    results = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    spans = [(texts[0][start:end], lang) for start, end, lang in results[0].spans]
    assert spans == [(aa_text, "aa"), (bb_text.upper(), "bb")]
    letter_counts = [len(segment.replace(" ", "")) for segment in (aa_text, bb_text)]
    assert results[0][1:3] == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span.lang for span in results[1].spans] == ["aa"]
    # Cyrillic script rules out the surrounding language, so even a single word gets its own span.
    assert [span.lang for span in results[2].spans] == ["aa", "cc", "aa"]


def test_spans_match_reference_naive_bayes_with_brute_force_decoding(spark):
    def count_ngrams(text: str) -> Counter:
        padded_words = [f" {word} " for word in text.split()]
        return Counter(
            padded[i : i + n]
            for padded in padded_words
            for n in range(1, 5)
            for i in range(len(padded) - n + 1)
        )

    training_texts = {
        lang: f"{generate_text(lang, 300)} {generate_text(other_lang, 20)}"
        for lang, other_lang in (("aa", "bb"), ("bb", "aa"))
    }
    ngram_counts = {lang: count_ngrams(text) for lang, text in training_texts.items()}
    ngram_freqs = {
        lang: Counter(
            {ngram: count / counts.total() for ngram, count in counts.items()}
        )
        for lang, counts in ngram_counts.items()
    }

    def score_word(word: str) -> dict[str, float]:
        def smoothed_probability(ngram: str, lang: str) -> float:
            return (
                0.99 * ngram_freqs[lang][ngram]
                + 0.01 * fmean(freqs[ngram] for freqs in ngram_freqs.values())
                + 1e-9
            )

        log_probs = {
            lang: sum(
                log(smoothed_probability(ngram, lang))
                for ngram in count_ngrams(word).elements()
            )
            / 4
            for lang in ngram_freqs
        }
        return {
            lang: max(log_prob - max(log_probs.values()), -6)
            for lang, log_prob in log_probs.items()
        }

    training_df = create_small_dataframe(
        spark,
        [(0, *item) for item in training_texts.items()],
        "doc_id long, lang string, text string",
    )
    rng = random.Random(8)
    texts = [
        " ".join(
            generate_text(rng.choice(["aa", "bb"]), 1, 9 * doc_id + i) for i in range(8)
        )
        for doc_id in range(40)
    ]
    for row in identify_languages(
        documents(spark, enumerate(texts)), fit_language_model(training_df)
    ).collect():
        text = texts[row.doc_id]
        word_scores, paths = list(map(score_word, text.split())), product(
            ngram_freqs, repeat=8
        )
        path_scores = {
            path: sum(map(dict.get, word_scores, path))
            - 10 * sum(map(ne, path, path[1:]))
            for path in paths
        }
        labels = tuple(
            lang for start, end, lang in row.spans for _ in text[start:end].split()
        )
        assert path_scores[labels] == pytest.approx(max(path_scores.values()), abs=0.1)
        letter_counts = Counter(
            lang for word, lang in zip(text.split(), labels) for _ in word
        )
        assert letter_counts[row.lang_pred] == max(letter_counts.values())


def test_handles_edge_cases(spark, model):
    long_text = f"{generate_text('aa', 100_000)} {generate_text('bb', 150_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (None, generate_text("cc", 5)),
        (4, long_text),
        *[(5, generate_text("aa", 20))] * 2,
    ]
    results = identify_languages(
        documents(spark, [*rows, (6, "αβγ δε")]), model
    ).collect()
    assert row_multiset(
        (row.doc_id, row.lang_pred, round(row.score, 1)) for row in results
    ) == row_multiset(
        [
            *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
            (None, "cc", 1),
            (4, "bb", 0.6),
            *[(5, "aa", 1)] * 2,
            (6, "aa", 0),
        ]
    )
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    empty_model = fit_language_model(empty_df.selectExpr("*", "'aa' AS lang"))
    assert identify_languages(
        documents(spark, [(1, "word")]), empty_model
    ).collect() == [(1, "und", 0, [])]


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels_df = read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    predictions = to_pandas(
        document_languages(spark, medium_data).join(labels_df, "doc_id")
    )
    assert (
        len(predictions) == labels_df.count() and predictions.score.between(0, 1).all()
    )
    assert predictions.held_out.mean() == pytest.approx(0.25, abs=0.03)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
