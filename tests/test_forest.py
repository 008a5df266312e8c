"""Tests for the histogram-based random forest against hand-computed results and MLlib, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from bidlane.models import predictor as predictors
from bidlane.models.encoding import Features
from bidlane.models.large_fits import CACHED_ROWS_SETTING
from bidlane.models.learners import RandomForest
from bidlane.models.predictor import Output, Predictor, Task
from tests.comparison import to_pandas

PROBABILITY_OUTPUT = Output("guess", "chance")


def test_large_forest_fit_skips_caching_and_matches_mllib(
    spark, folder, configure, monkeypatch
):
    rng, num_rows = np.random.default_rng(6), 6_000
    size = rng.integers(20, size=num_rows)
    city = rng.choice(list("ABC"), num_rows)
    is_expensive = (size + 6 * (city == "A") + rng.normal(0, 2, num_rows) > 12.5) * 1
    df = spark.createDataFrame(
        pa.table({"size": size, "city": city, "is_dear": is_expensive})
    ).coalesce(2)
    task = Task(
        "is_dear",
        Features(scaled=("size",), one_hot=("city",)),
        RandomForest(trees=60, max_depth=4),
        PROBABILITY_OUTPUT,
    )
    expected = to_pandas(task.fit(df).score(df))
    configure({CACHED_ROWS_SETTING: 100})
    monkeypatch.setattr(
        predictors, "cached", lambda _: pytest.fail("the examples were cached")
    )
    task.fit(df).save(folder)
    actual = to_pandas(Predictor.load(folder).score(df))
    assert list(actual.dtypes) == list(expected.dtypes)
    assert (actual.chance - expected.chance).abs().mean() < 0.05
    assert (actual.guess == actual.is_dear).mean() > (
        expected.guess == expected.is_dear
    ).mean() - 0.01


def test_bootstrap_sample_is_distinct_per_tree_and_stable_across_levels(
    spark, configure
):
    configure({CACHED_ROWS_SETTING: 100})
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id % 3 AS size", "int(id % 3 = 1) AS is_dear"
    )
    forest = Task(
        "is_dear",
        Features(plain=("size",)),
        RandomForest(trees=4, max_depth=3),
        PROBABILITY_OUTPUT,
    ).fit(df)
    assert dict(forest.score(df).select("size", "chance").distinct().collect()) == {
        0: 0,
        1: 1,
        2: 0,
    }
    trees = forest.model.stages[0].trees
    assert sorted({tree["weight"][0] for tree in trees}) == pytest.approx(
        [30_000] * 4, rel=0.05
    )
    for tree in trees:
        splits = np.flatnonzero(tree["gain"])
        weights = tree["weight"]
        assert tree.depth == 2
        assert np.array_equal(
            weights[splits],
            weights[tree["left"][splits]] + weights[tree["left"][splits] + 1],
        )
