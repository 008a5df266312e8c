"""Test whitening against a local singular value decomposition (SVD) of all rows, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidlane.llm.queries import whitened_embeddings
from bidlane.llm.whitening import (
    Centre,
    Whitening,
    fit_whitening,
    identity_error,
    merge_whitenings,
    whiten,
)
from bidlane.sources.scratch import create_small_dataframe
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, enumerate(rows), "vec_id long, vector array<double>"
        ).coalesce(3)
    )


def reference_whitening(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and the variance of each component."""
    u, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return u * np.sqrt(len(matrix)), singular_values**2 / len(matrix)


def assert_equal_up_to_signs(actual, expected: np.ndarray, tolerance: float) -> None:
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < tolerance
    )


def test_whitens_ill_conditioned_data_where_covariance_loses_precision(spark):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    matrix = (rng.normal(size=(300, 7)) * np.logspace(0, -10, 7)) @ rotation
    expected, variances = reference_whitening(matrix)
    assert (
        abs(np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] / variances[-1] - 1) > 1
    )

    df = make_vectors_df(spark, matrix.tolist())
    whitening = fit_whitening(df)
    whitened = whiten(df, whitening)
    assert whitening.variances / variances == pytest.approx(1, rel=1e-5)
    assert_equal_up_to_signs(
        [row.whitened for row in sorted(whitened.collect())], expected, 1e-4
    )
    assert identity_error(whitened) < 1e-4


def test_drops_invalid_rows_and_zero_variance_components(spark):
    valid_rows = [
        [1.0, 5, 2, 3],
        [1.0, 5, 2, 3],
        [4.0, 5, 8, 1],
        [-2.0, 5, -4],
        [0.0, 5, 0, 7],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            None,
            [1.0, None, 2, 3],
            [float("nan")] * 4,
            [0.0, float("-inf"), 0, 0],
        ],
    )
    whitening = fit_whitening(df)
    expected, variances = reference_whitening(
        np.array([[*row, 0][:4] for row in valid_rows])
    )
    assert (
        whitening.variances == pytest.approx(variances[:2])
        and whitening.centre.count == 5
    )
    whitened = whiten(df, whitening, components=32)
    assert whitened.columns == [*df.columns, "whitened"]
    assert_equal_up_to_signs(
        [row.whitened for row in sorted(whitened.collect())], expected[:, :2], 1e-9
    )


def test_tied_variances_yield_identity_covariance(spark):
    df = make_vectors_df(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
    whitening = fit_whitening(df)
    assert (
        whitening.explained == pytest.approx([1 / 3] * 3)
        and identity_error(whiten(df, whitening)) < 1e-12
    )


@pytest.mark.parametrize("rows", [[], [[1e9 + 0.1, 2.0], [1e9 + 0.7, 3.0], [1e9, 7.0]]])
def test_reloaded_model_whitens_new_vectors_identically(spark, folder, rows):
    whitening = fit_whitening(make_vectors_df(spark, rows))
    new_df = make_vectors_df(spark, [[1e9 + 5, -1.0], [1e9, 2.0, 9.0]])
    whitening.save(folder)
    assert sorted(whiten(new_df, Whitening.load(folder)).collect()) == sorted(
        whiten(new_df, whitening).collect()
    )


def test_identity_error_is_computed_from_rows(spark):
    df = create_small_dataframe(
        spark, [([10.0, 1.0],), ([14.0, -1.0],)], "whitened array<double>"
    )
    assert identity_error(df) == 3


@pytest.mark.parametrize("embeddings", [[], [None], [[]], [[0.5, 1.0]] * 3])
def test_report_is_empty_with_fewer_than_two_distinct_vectors(
    spark, tmp_path, embeddings
):
    ids = pa.array(range(len(embeddings)), pa.int64())
    column = pa.array(embeddings, pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": column}), tmp_path / "embeddings.parquet"
    )
    report = whitened_embeddings(spark, str(tmp_path))
    assert len(report.columns) == 7 and not report.collect()


def test_report_matches_local_svd(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    matrix = np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
    expected, variances = reference_whitening(matrix)
    report = whitened_embeddings(spark, medium_data).toArrow().to_pandas()
    wide = report.pivot(index="vec_id", columns="component")
    assert list(wide.whitened.columns) == list(range(1, 33)) and set(report.n) == {
        len(matrix)
    }
    assert_equal_up_to_signs(wide.whitened.to_numpy(), expected[:, :32], 1e-10)
    assert list(wide.deviation[32]) == list(
        np.square(len(matrix) * matrix - matrix.sum(axis=0)).sum(axis=1)
    )
    assert list(wide.explained.iloc[0]) == pytest.approx(
        variances[:32] / variances.sum(), rel=1e-12
    )
    assert report.identity_error.nunique() == 1 and report.identity_error[0] < 1e-12


def test_merged_models_match_fit_on_all_rows(spark):
    rng = np.random.default_rng(8)
    rotation = np.linalg.qr(rng.normal(size=(3, 3)))[0]
    rows = rng.normal(size=(90, 3))
    rows[60:] += 2
    # A covariance matrix would lose the smallest component to rounding error.
    rows = rows * [1, 1e-4, 1e-9] @ rotation
    parts = (rows[:60], rows[:0], rows[60:89], rows[89:])
    models = [
        fit_whitening(
            create_small_dataframe(spark, zip(part.tolist()), "vector array<double>")
        )
        for part in parts
    ]
    merged, (_, singular_values, components) = merge_whitenings(models), np.linalg.svd(
        rows - rows.mean(axis=0)
    )
    assert merged.centre.count == 90 and merged.centre.sums == pytest.approx(
        rows.sum(axis=0)
    )
    assert merged.variances == pytest.approx(singular_values**2 / 90, rel=1e-5, abs=0)
    assert np.abs(merged.components @ components.T) == pytest.approx(
        np.eye(3), abs=1e-6
    )


def test_merge_zero_pads_short_vectors_and_accepts_empty_list():
    def make_single_vector_model(*vector: int) -> Whitening:
        return Whitening(
            Centre(1, list(vector)), np.empty(0), np.empty((0, len(vector)))
        )

    merged = merge_whitenings(
        [make_single_vector_model(10**15), make_single_vector_model(10**15 + 6, 8)]
    )
    assert merged.centre == Centre(2, [2 * 10**15 + 6, 8])
    assert merged.variances == pytest.approx([25]) and merged.components[
        0
    ] == pytest.approx([0.6, 0.8])
    assert (
        not len(merge_whitenings([make_single_vector_model(3)] * 2).variances)
        and merge_whitenings([]).centre.count == 0
    )
