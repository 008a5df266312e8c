"""Logistic regression using Newton's method, which converges in a few passes regardless of feature scaling."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from bidlane.models.encoding import FEATURES, feature_array
from bidlane.models.learners import LABEL
from bidlane.models.persistence import StoredModel
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize, scratch_scope

_MAX_ITERATIONS = 100
# Stop after a step whose expected relative decrease in loss is below this tolerance.
_TOLERANCE = 1e-10
# Each row holds an entire batch of examples, so Parquet must check its buffer size after every row.
_BATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class LogOdds(StoredModel):
    """Binary logistic regression model that adds `prediction` and `probability` columns."""

    takes_arrays = True

    def __init__(self, coefficients: list[float], intercept: float):
        super().__init__()
        self.coefficients = DenseVector(coefficients)
        self.intercept = intercept

    def write_to(self, folder: Folder) -> None:
        folder.create_json(
            "weights.json", [self.coefficients.toArray().tolist(), self.intercept]
        )

    @classmethod
    def read_from(cls, folder: Folder) -> "LogOdds":
        return cls(*folder.read_json("weights.json"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.coefficients.toArray()
        intercept = self.intercept

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            margins = (
                features.flatten().to_numpy().reshape(len(features), len(weights))
                @ weights
                + intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        prob = col("prediction")
        class_probs = array_to_vector(array(1 - prob, prob))
        scored_df = dataset.withColumn(
            "prediction", predict_probability(feature_array(dataset))
        )
        return scored_df.withColumns(
            {"prediction": (prob > 0.5).cast("double"), "probability": class_probs}
        )


def fit_logistic(train_df: DataFrame) -> LogOdds:
    """Fit by minimising total log loss plus half the squared L2 norm of the weights. `features` must be an array."""
    num_weights = len(train_df.first()[FEATURES]) + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1).T
            yield pa.record_batch(
                {
                    "columns": [
                        np.vstack(
                            [features, np.ones(len(batch)), batch[LABEL]]
                        ).tobytes()
                    ]
                }
            )

    penalties = np.append(np.ones(num_weights - 1), 0)
    weights = np.zeros(num_weights)
    step = np.zeros(num_weights)
    best_loss = np.inf
    with scratch_scope():
        packed = materialize(
            train_df.mapInArrow(pack_batches, "columns binary"), **_BATCH_WRITE_OPTIONS
        )
        for _ in range(_MAX_ITERATIONS):
            candidate_weights = weights - step
            loss, gradient, hessian = _derivatives(packed, candidate_weights)
            if (loss := loss + penalties @ candidate_weights**2 / 2) > best_loss:
                step /= 2
                continue
            weights, best_loss, gradient = (
                candidate_weights,
                loss,
                gradient + penalties * candidate_weights,
            )
            step = np.linalg.solve(hessian + np.diag(penalties), gradient)
            if gradient @ step <= _TOLERANCE * loss:
                weights -= step
                break
        else:
            logging.getLogger(__name__).warning(
                "The logistic fit has not converged in %d scans", _MAX_ITERATIONS
            )
    return LogOdds(weights[:-1].tolist(), float(weights[-1]))


def _derivatives(
    packed: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, gradient and Hessian at `weights`."""
    dim = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + dim + dim**2)
        for block in (block for batch in batches for block in batch["columns"]):
            features, (labels,) = np.split(
                np.frombuffer(block.as_py()).reshape(dim + 1, -1), [dim]
            )
            margins = weights @ features
            probs = 0.5 + 0.5 * np.tanh(0.5 * margins)
            loss = np.logaddexp(0, margins * (1 - 2 * labels)).sum()
            scaled = features * np.sqrt(probs * (1 - probs))
            sums += np.hstack(
                [loss, features @ (probs - labels), (scaled @ scaled.T).ravel()]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    totals_df = (
        packed.mapInArrow(aggregate_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
    )
    sums = totals_df.toArrow().sort_by("cell")[1].to_numpy()
    return sums[0], sums[1 : dim + 1], sums[dim + 1 :].reshape(dim, dim)
