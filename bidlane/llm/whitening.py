"""PCA whitening by shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

A covariance matrix squares the condition number, losing every direction whose standard deviation is below 1e-8 of the
largest. Instead, each pass computes the Gram matrix of the centred rows, orthogonalised by the previous factors, and
appends its Cholesky factor. The product of the factors is the R of a QR decomposition, whose SVD gives the components.

All functions read the `vector` column, an array of integers or floats. Rows whose vector is null or contains a null or
non-finite entry are skipped. Duplicate rows each count, and shorter vectors are zero-padded. Each task emits one square
matrix per pass and no rows are shuffled, so memory is quadratic in the dimension and independent of the row count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, col, lit, posexplode

from bidlane.llm.tables import is_finite_vector, configure_arrow_batch_size
from bidlane.llm.text_arrays import to_list_array
from bidlane.sources.folders import Folder

# A shifted pass cuts the condition number by about 1e6, so this many exhaust double precision even for singular data.
_MAX_PASSES = 4
# Singular values below this fraction of the largest are rounding noise.
_MIN_SPREAD = 1e-13


@dataclass(frozen=True)
class Centre:
    """The vector count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: list

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        entries = vectors.select(
            posexplode(array_prepend("vector", lit(1).cast("long")))
        )
        count, *sums = [
            total for _, total in sorted(entries.groupBy("pos").sum("col").collect())
        ] or [0]
        return cls(int(count), sums)

    def subtractor(self) -> Callable[[pa.ListArray], np.ndarray]:
        """Return a function that converts vectors to a mean-centred matrix.

        The mean is subtracted as a high and a low part to preserve precision when it is far from zero.
        """
        means = [Fraction(total) / self.count for total in self.sums]
        mean_hi = np.array(means, float)
        mean_lo = np.array([mean - Fraction(float(mean)) for mean in means], float)
        return lambda vectors: _to_matrix(vectors, len(means)) - mean_hi - mean_lo


@dataclass(frozen=True)
class Whitening:
    """The unit eigenvectors of the population covariance as rows of `components`, by descending `variances`.

    Zero-variance directions cannot be whitened and are dropped. Each component's largest-magnitude entry is positive.
    Where variances tie, any orthonormal basis of their eigenspace may be chosen.
    """

    centre: Centre
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of_factor(cls, centre: Centre, factor: np.ndarray) -> "Whitening":
        """Build the model from a factor that has the same Gram matrix as the centred rows."""
        _, singular_values, components = np.linalg.svd(factor, full_matrices=False)
        components *= np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
            )
        )
        has_variance = singular_values > _MIN_SPREAD * singular_values[0]
        return cls(
            centre,
            singular_values[has_variance] ** 2 / centre.count,
            components[has_variance],
        )

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.variances.sum()

    def save(self, folder: Folder) -> None:
        """Save the model at full precision, so that later runs project vectors into the same space."""
        saved = {
            "variances": self.variances.tolist(),
            "components": self.components.tolist(),
        }
        folder.create_json("whitening.json", {"centre": vars(self.centre), **saved})

    @classmethod
    def load(cls, folder: Folder) -> "Whitening":
        saved = folder.read_json("whitening.json")
        centre = Centre(**saved["centre"])
        variances = np.array(saved["variances"])
        return cls(
            centre,
            variances,
            np.reshape(saved["components"], (len(variances), len(centre.sums))),
        )


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit on all rows, scanning them three to five times. Fewer than two distinct vectors yield no components."""
    vectors = vectors.select("vector").filter(is_finite_vector())
    centre = Centre.of(vectors)
    identity, factors = np.eye(len(centre.sums)), []
    while len(factors) < _MAX_PASSES:
        gram = _compute_gram_matrix(vectors, centre, factors)
        if not gram.any():
            return Whitening(centre, np.empty(0), identity[:0])
        # The shift outweighs the rounding errors of the sums, which could otherwise make the matrix indefinite.
        shift = (
            11
            * (np.sqrt(centre.count) + len(gram))
            * np.finfo(float).eps
            * np.trace(gram)
        )
        is_definite = bool(factors) and np.linalg.eigvalsh(gram)[0] > shift
        factors.append(
            np.linalg.cholesky(gram if is_definite else gram + shift * identity).T
        )
        if is_definite and np.linalg.norm(gram - identity) < 0.1:
            break
    return Whitening.of_factor(
        centre, reduce(lambda product, factor: factor @ product, factors)
    )


def merge_whitenings(models: Sequence[Whitening]) -> Whitening:
    """Merge fitted models into the model of their combined data, without rescanning it.

    The factors are stacked, each with an extra row for its mean's offset from the global mean. No covariance is formed,
    so small components keep their precision. Models fitted on no rows are ignored; empty input yields no components.
    """
    models = [model for model in models if model.centre.count]
    sums = list(zip_longest(*(model.centre.sums for model in models), fillvalue=0))
    centre = Centre(sum(model.centre.count for model in models), list(map(sum, sums)))
    blocks = []
    if not sums:
        return Whitening(centre, np.empty(0), np.empty((0, 0)))
    means = [sum(map(Fraction, totals)) / centre.count for totals in sums]
    for model, totals in zip(models, zip(*sums)):
        factor = np.sqrt(model.variances)[:, None] * model.components
        offset = [
            float(Fraction(total) / model.centre.count - mean)
            for total, mean in zip(totals, means)
        ]
        padded = np.pad(factor, ((0, 0), (0, len(sums) - factor.shape[1])))
        blocks.append(np.sqrt(model.centre.count) * np.vstack([padded, offset]))
    return Whitening.of_factor(centre, np.vstack(blocks))


def whiten(
    vectors: DataFrame, whitening: Whitening, components: int | None = None
) -> DataFrame:
    """Add `whitened`: the centred vector projected onto the top `components` (default all), scaled to unit variance.

    Other columns are preserved. Entries beyond the fitted dimension are ignored.
    """
    configure_arrow_batch_size(vectors.sparkSession)
    demean = whitening.centre.subtractor()
    projection = whitening.components[:components].T / np.sqrt(
        whitening.variances[:components]
    )

    @arrow_udf("array<double>")
    def whiten_udf(batch: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(batch) + 1) * projection.shape[1],
            (demean(batch) @ projection).ravel(),
        )

    return vectors.filter(is_finite_vector()).withColumn(
        "whitened", whiten_udf("vector")
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the empirical covariance of `whitened` and the identity."""
    vectors = whitened.select(col("whitened").alias("vector"))
    centre = Centre.of(vectors)
    covariance = _compute_gram_matrix(vectors, centre, []) / max(centre.count, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _compute_gram_matrix(
    vectors: DataFrame, centre: Centre, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after applying the inverse of each triangular factor in order."""
    configure_arrow_batch_size(vectors.sparkSession)
    demean = centre.subtractor()
    dim = len(centre.sums)

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            rows = reduce(_solve_triangular, factors, demean(batch["vector"]))
            gram += rows.T @ rows
        idx = np.flatnonzero(np.triu(gram))
        yield pa.record_batch([idx, gram.ravel()[idx]], ["place", "product"])

    idx, sums = (
        vectors.mapInArrow(compute_partition_gram, "place long, product double")
        .groupBy("place")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((dim, dim))
    upper.flat[idx.to_numpy()] = sums.to_numpy()
    return upper + np.triu(upper, 1).T


def _solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve `X @ upper = rows` for X by recursive block forward substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = _solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :dim]
