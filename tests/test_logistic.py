"""Test Newton's method for logistic regression on synthetic data."""

import numpy as np
import pyarrow as pa

from bidlane.models import logistic
from bidlane.models.encoding import Features
from bidlane.models.large_fits import CACHED_ROWS_SETTING
from bidlane.models.learners import Logistic
from bidlane.models.predictor import Output, Predictor, Task
from tests.comparison import to_pandas


def test_large_fit_converges_in_few_scans_regardless_of_feature_scale(
    spark, folder, configure, monkeypatch
):
    rng = np.random.default_rng(3)
    scans = []
    original_derivatives = logistic._derivatives
    matrix = rng.uniform(0, [0.01, 1, 900], (2_000, 3))
    labels = (matrix @ [100, -2, 0.004] - 1 > rng.logistic(size=len(matrix))) * 1
    df = spark.createDataFrame(
        pa.table([*matrix.T, labels], ["a", "b", "c", "won"])
    ).coalesce(2)
    configure({CACHED_ROWS_SETTING: 100})
    monkeypatch.setattr(
        logistic,
        "_derivatives",
        lambda *args: scans.append(1) or original_derivatives(*args),
    )
    Task(
        "won", Features(plain=("a", "b", "c")), Logistic(), Output("guess", "chance")
    ).fit(df).save(folder)

    predictor = Predictor.load(folder)
    residuals = to_pandas(predictor.score(df)).chance.to_numpy() - labels
    gradient = residuals @ matrix + predictor.model.stages[0].coefficients.toArray()
    assert np.abs([*gradient, residuals.sum()]).max() < 1e-5
    assert 0 < len(scans) <= 8
