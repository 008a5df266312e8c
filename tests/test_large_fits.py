"""Compare aggregation-based model fits with MLlib fits on the same synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from bidlane.models import predictor as predictors
from bidlane.models.encoding import Encoding, Features
from bidlane.models.large_fits import CACHED_ROWS_SETTING
from bidlane.models.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Lasso,
    MeanBaseline,
    Ridge,
    DecisionTree,
)
from bidlane.models.predictor import Output, Predictor, Task
from tests.comparison import to_pandas

FEATURES = Features(
    scaled=("size", "same"), ordinal=("week",), one_hot=("city",), max_slots=3
)
NUMBER = Output("guess")
CHANCE = Output("guess", "chance")


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(5), 3_000
    pdf = pd.DataFrame(
        {
            "size": rng.integers(-9, 12, num_rows),
            "week": rng.choice([2, 10, 53], num_rows),
        }
    )
    pdf = pdf.assign(
        id=pdf.index, same=0.1, city=rng.choice(["A", "B", "C", None], num_rows)
    )
    price = (
        500
        + 20 * pdf["size"]
        + pdf.week
        + 90 * (pdf.city == "A")
        + rng.normal(0, 90, num_rows)
    )
    pdf = pdf.assign(
        price=price, bids=(price // 200 * 1000).astype(int), is_dear=(price > 600) * 1
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(3)


@pytest.mark.parametrize(
    "task",
    [
        Task("price", FEATURES, BoostedRegressor(trees=3, max_depth=3), NUMBER),
        Task(
            "is_dear",
            FEATURES,
            BoostedClassifier(trees=3, max_depth=2, positive_weight=1.5),
            CHANCE,
        ),
        Task("bids", FEATURES, DecisionTree(max_depth=3), NUMBER),
        Task("is_dear", FEATURES, DecisionTree(max_depth=1), CHANCE),
        Task("price", FEATURES, Ridge(70), NUMBER),
        Task("price", FEATURES, Lasso(3), NUMBER),
        Task("price", FEATURES, MeanBaseline(), NUMBER),
    ],
    ids=lambda task: f"{type(task.learner).__name__}-{task.label}",
)
def test_large_fit_matches_mllib_without_caching(
    rows, folder, configure, monkeypatch, task
):
    expected = to_pandas(task.fit(rows).score(rows))
    configure({CACHED_ROWS_SETTING: 100})
    monkeypatch.setattr(
        predictors, "cached", lambda _: pytest.fail("the examples were cached")
    )
    task.fit(rows).save(folder)
    actual = to_pandas(Predictor.load(folder).score(rows))
    output_col = task.output.probability or "guess"
    assert list(actual.dtypes) == list(expected.dtypes)
    assert list(actual[output_col]) == pytest.approx(
        list(expected[output_col]), rel=1e-4 if task.learner == Lasso(3) else 1e-9
    )


def test_array_encoding_matches_vector_encoding_including_unseen_values(rows):
    for features in (FEATURES, FEATURES.unscaled()):
        encoding = Encoding.fit(rows.where("week < 53 AND NOT city <=> 'B'"), features)
        vectors = [
            list(row.features.toArray()) for row in encoding.transform(rows).collect()
        ]
        assert [row.features for row in encoding.as_arrays(rows).collect()] == vectors
