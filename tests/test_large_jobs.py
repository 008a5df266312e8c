"""Test the model jobs with the execution plans used for large tables."""

import pytest

from bidlane.models import predictor as predictors
from bidlane.models.large_fits import CACHED_ROWS_SETTING
from bidlane.models.learners import BoostedClassifier, BoostedRegressor, DecisionTree
from bidlane.plans import acceptance
from bidlane.sources.buckets import BUCKET_ROWS_CONFIG_KEY
from tests.comparison import roc_auc, to_pandas

LEARNERS = {
    "offer_count": DecisionTree(max_depth=2),
    "min_rate": BoostedRegressor(trees=1),
    "is_minimum": BoostedClassifier(trees=2),
    "is_pool": BoostedClassifier(trees=1),
}


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({CACHED_ROWS_SETTING: 10, BUCKET_ROWS_CONFIG_KEY: 10_000})
    monkeypatch.setattr(
        predictors, "cached", lambda _: pytest.fail("the examples were cached")
    )


def test_model_chain_fits_saves_and_scores_without_caching(spark, medium_data):
    scored = to_pandas(
        acceptance.score_latest_month(spark, medium_data, learners=LEARNERS)
    )
    assert scored.notna().all(axis=None)
    assert roc_auc(scored.is_minimum, scored.probability) > 0.65
