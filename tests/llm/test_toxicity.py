"""The texts are synthetic; a few invented words stand in for insults."""

import random

import numpy as np
import pytest

from bidlane.llm.queries import read_corpus_table, toxicity_scores
from bidlane.llm.toxicity import (
    Examples,
    ToxicityModel,
    fit_positive_unlabelled,
    fit_toxicity_model,
    score_toxicity,
)
from tests.comparison import roc_auc, row_multiset, to_pandas
from tests.llm.corpus import collect_by_id, documents, words

VOCABULARY = words(300, 1)
INSULTS = ["grumlok", "grumloks", "snarfle", "Vexwit"]


def generate_text(seed: int, length: int = 60) -> str:
    """Generate random text, adding insults when the seed is a multiple of 5."""
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(
        INSULTS, k=length // 20 * (seed % 5 == 0)
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(600)),
            (None, None),
            (601, ""),
        ],
    )
    return fit_toxicity_model(corpus.where("doc_id % 15 = 0"), corpus, prior=0.2)


def test_detects_toxic_texts_when_most_positives_are_unlabelled(spark, model):
    scores = collect_by_id(
        score_toxicity(
            documents(
                spark, ((doc_id, generate_text(doc_id)) for doc_id in range(400, 800))
            ),
            model,
        )
    )
    assert {doc_id for doc_id, row in scores.items() if row.score >= 0.5} == set(
        range(400, 800, 5)
    )


@pytest.mark.parametrize(
    "prior, verdicts", [(0.2, [True, False]), (0.1, [False, False])]
)
def test_class_prior_determines_whether_term_is_toxic(prior, verdicts):
    def make_examples(n_with_term: int, n_total: int) -> Examples:
        return Examples(
            np.arange(n_with_term),
            np.zeros(n_with_term, int),
            np.ones(n_with_term),
            np.zeros(n_total),
        )

    # The term is in 200 of 1,000 texts and 75% of toxic texts, so 150 of the 200 are toxic at prior 0.2, but 75 at 0.1.
    weights = fit_positive_unlabelled(
        make_examples(75, 100), make_examples(200, 1000), 1, prior
    )
    assert (
        list(
            ToxicityModel(np.zeros(1), weights, None).score(make_examples(1, 2)) >= 0.5
        )
        == verdicts
    )


def test_learns_all_predictive_terms_and_none_from_duplicate_texts(spark):
    insults = words(700, 9)
    rows = [
        (i, " ".join(insults[i % 10 :: 10] + words(1, -i - 10))) for i in range(100)
    ]
    corpus = documents(
        spark, rows + [(i, generate_text(5 * i + 1)) for i in range(100, 1_000)]
    )
    fitted_model = fit_toxicity_model(corpus.where("doc_id < 100"), corpus, prior=0.1)
    assert len(fitted_model.terms) > len(insults) and (
        fitted_model.weights[:-2] > 0
    ).sum() > len(insults)
    assert not len(
        fit_toxicity_model(documents(spark, rows[:1] * 50), corpus, prior=0.1).terms
    )


@pytest.mark.parametrize(
    "weights, is_overfitted",
    [([0.3, 0.1, 0.2, -1.0], False), ([9.0, 0.0, 0.0, -5.0], True)],
)
def test_gradient_matches_finite_differences_of_reference_risk(
    monkeypatch, weights, is_overfitted
):
    toxic = np.array([[2, 0], [1, 1], [3, 0]])
    unlabelled = np.array([[1, 0]] + [[0, 1], [0, 0], [0, 2]] * 3)
    prior = 0.4

    def loss(counts: np.ndarray, weights: np.ndarray, label: int) -> float:
        margins = [
            np.log2(1 + row) @ weights[:2]
            - np.log2(1 + 100 / 500) * weights[2]
            + weights[3]
            for row in counts
        ]
        return np.mean([1 / (1 + np.exp(label * margin)) for margin in margins])

    def objective(weights: np.ndarray) -> float:
        negative_risk = loss(unlabelled, weights, -1) - prior * loss(toxic, weights, -1)
        assert (negative_risk < 0) == is_overfitted
        return (
            -negative_risk
            if is_overfitted
            else prior * loss(toxic, weights, 1) + negative_risk
        )

    monkeypatch.setattr(
        "bidlane.llm.toxicity.minimize",
        lambda gradient, *_, **__: gradient(np.array(weights)),
    )
    datasets = (
        Examples(*counts.nonzero(), counts[counts > 0], np.full(len(counts), 100))
        for counts in (toxic, unlabelled)
    )
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert fit_positive_unlabelled(*datasets, 2, prior, penalty=0) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        *[(None, generate_text(5))] * 2,
        (3, generate_text(1, 200_000)),
        (4, generate_text(5, 200_000)),
    ]
    predictions = row_multiset(
        score_toxicity(documents(spark, rows), model).selectExpr(
            "doc_id", "score >= 0.5"
        )
    )
    assert predictions == row_multiset(
        [(1, False), (2, False), (None, True), (None, True), (3, False), (4, True)]
    )


def test_scores_fall_back_to_prior_without_training_data(spark):
    docs = documents(spark, [(1, "grumlok"), (2, None)])
    empty_model = fit_toxicity_model(docs.limit(0), docs.limit(0), prior=0.1)
    assert [
        row.score for row in score_toxicity(docs, empty_model).collect()
    ] == pytest.approx([0.1, 0.1])
    assert score_toxicity(docs.limit(0), empty_model).collect() == []
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(docs, docs, prior=0)


def test_predicts_held_out_labels(spark, medium_data):
    scores = to_pandas(toxicity_scores(spark, medium_data))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        to_pandas(read_corpus_table(spark, medium_data, "labels"))
    )
    assert roc_auc(held_out.toxic, held_out.score) > 0.8
    assert (held_out.predicted == held_out.toxic).mean() > 1 - held_out.toxic.mean()
