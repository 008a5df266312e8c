"""Evaluate ridge and lasso regularisation paths in a single pass over the data.

A least-squares fit and its error on any dataset depend on the data only through its Gram matrix. Spark aggregates
one matrix per fold, so each fit needs only a small matrix computation instead of another pass. This reduces the
240 fits of a typical cross-validation to a single scan.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from bidlane.models.encoding import FEATURES, Encoding

_LASSO_MAX_STEPS = 50_000
_LASSO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares: the Gram matrix of (features..., label, 1).

    A fit is represented as (-weights..., 1, -intercept), so its dot product with a data row is that row's residual.
    """

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.products - other.products)

    @property
    def rows(self) -> int:
        return int(self.products[-1, -1])

    def baseline(self) -> np.ndarray:
        """Return the intercept-only fit, which always predicts the label mean."""
        return self._with_intercepts(np.zeros((1, len(self.products) - 2)))

    def ridge(self, alphas: Sequence[float]) -> np.ndarray:
        """Return one fit per alpha, using the same objective as `learners.Ridge`."""
        scatter = self._scatter()
        gram, xty = scatter[:-1, :-1], scatter[:-1, -1]
        return self._with_intercepts(
            np.array(
                [np.linalg.solve(gram + a * np.eye(len(gram)), xty) for a in alphas]
            )
        )

    def lasso(self, alphas: Sequence[float]) -> np.ndarray:
        """Return one fit per alpha, using the same objective as `learners.Lasso`.

        Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on standardised columns, with
        gradient-based adaptive restart (O'Donoghue and Candès, 2015).
        """
        covariance = self._scatter() / max(self.rows, 1)
        stddevs = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1))
        correlation = covariance / np.outer(stddevs, stddevs)
        gram = correlation[:-1, :-1]
        xty = correlation[:-1, -1]
        step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1)
        threshold = step_size * np.outer(alphas, 1 / stddevs[:-1]) / stddevs[-1]
        weights = np.zeros_like(threshold)
        lookahead = np.zeros_like(threshold)
        t = np.zeros((len(alphas), 1))
        for _ in range(_LASSO_MAX_STEPS):
            unthresholded = lookahead - step_size * (lookahead @ gram - xty)
            updated = unthresholded - np.clip(unthresholded, -threshold, threshold)
            converged = np.abs(updated - lookahead).max() < _LASSO_TOLERANCE
            t = np.where(
                np.sum(
                    (lookahead - updated) * (updated - weights), axis=1, keepdims=True
                )
                > 0,
                0,
                t + 1,
            )
            weights, lookahead = updated, updated + t / (t + 3) * (updated - weights)
            if converged:
                break
        else:
            logging.getLogger(__name__).warning(
                "The lasso path has not converged in %d steps", _LASSO_MAX_STEPS
            )
        return self._with_intercepts(weights * stddevs[-1] / stddevs[:-1])

    def mse(self, fits: np.ndarray) -> np.ndarray:
        """Return the mean squared error of each fit, or NaN if there are no rows."""
        return np.maximum(np.sum(fits @ self.products * fits, axis=1), 0) / (
            self.rows or np.nan
        )

    def r2(self, fits: np.ndarray) -> np.ndarray:
        """Return the R-squared of each fit, or NaN if the label has zero variance."""
        return 1 - self.mse(fits) * self.rows / (self._scatter()[-1, -1] or np.nan)

    def _means(self) -> np.ndarray:
        return self.products[-1, :-1] / max(self.rows, 1)

    def _scatter(self) -> np.ndarray:
        """Return the scatter matrix, treating columns whose variance is within rounding error as constant."""
        uncentered = self.products[:-1, :-1]
        scatter = uncentered - self.rows * np.outer(self._means(), self._means())
        has_variance = np.diag(scatter) > 1e-12 * np.diag(uncentered)
        return scatter * np.outer(has_variance, has_variance)

    def _with_intercepts(self, weights: np.ndarray) -> np.ndarray:
        residual_weights = np.column_stack([-weights, np.ones(len(weights))])
        return np.column_stack([residual_weights, -residual_weights @ self._means()])


def compute_moments_by_split(
    df: DataFrame, encoding: Encoding, label: str, part: Column, parts: int
) -> list[Moments]:
    """Compute the moments of the encoded rows for each split. `part` is the split index, from 0 to `parts` - 1."""
    dim = len(encoding.position_columns) + 2

    # Nested so that it is pickled by value: executors need only NumPy and Arrow, not this package.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, dim, dim))
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, dim)
            split_ids = batch["part"].to_numpy()
            for split_id in np.unique(split_ids):
                split_values = values[split_ids == split_id]
                sums[split_id] += split_values.T @ split_values
        nonzero_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    values = concat(
        vector_to_array(col(FEATURES)), array(col(label).cast("double"), lit(1.0))
    )
    totals = (
        encoding.transform(df)
        .select(part.alias("part"), values.alias("values"))
        .mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    upper_triangles = np.zeros((parts, dim, dim))
    upper_triangles.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return [Moments(triangle + np.triu(triangle, 1).T) for triangle in upper_triangles]
