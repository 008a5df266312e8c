"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
import re
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pandas as pd

from bidlane.models.encoding import Features
from bidlane.sources.schemas import Feed


class ParsedExport(NamedTuple):
    missing: list[str]
    records: list[dict]
    bad_records: int


def parse_export(text: str, feed: Feed) -> ParsedExport:
    """Parse one export with the standard library CSV reader."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        if row
    ]
    header, *rows = rows or [[]]
    missing = sorted({name.upper() for name in feed.required} - set(header))
    if missing:
        return ParsedExport(missing, [], 0)
    records = []
    for row in rows:
        try:
            fields = dict(zip(header, row, strict=True))
            records.append(
                {
                    name: _value(fields.get(name.upper()), data_type)
                    for name, data_type in feed.columns.items()
                }
            )
        except ValueError:
            continue
    return ParsedExport([], records, len(rows) - len(records))


def expected_ingested_rows(files: dict[str, str], feed: Feed) -> list[tuple]:
    """Return the rows expected from ingesting `files`, a mapping of file name to CSV text."""

    def normalize_field(name: str, value):
        if name == "reference_number":
            order_refs = (value or "").split('"')[1:-1:2]
            return ",".join(order_refs) if order_refs else None
        return _parse_timestamp(value) if name in feed.times else value

    return [
        (file_name, *(normalize_field(*field) for field in record.items()))
        for file_name, text in files.items()
        for record in parse_export(text, feed).records
    ]


def design_matrix(train_df: pd.DataFrame, features: Features) -> np.ndarray:
    """Build the feature matrix, treating every row as training data."""
    blocks = [
        train_df[name] / (train_df[name].abs().max() or 1) for name in features.scaled
    ]
    blocks += [train_df[name].rank(method="dense") - 1 for name in features.ordinal]
    for name in features.one_hot:
        categories = (
            train_df[name].convert_dtypes().astype("string").fillna("(missing)")
        )
        ranked = sorted(
            categories.value_counts().items(), key=lambda item: (-item[1], item[0])
        )
        blocks.append(
            pd.get_dummies(
                categories.map(
                    {value: min(rank, 29) for rank, (value, _) in enumerate(ranked)}
                )
            )
        )
    return np.column_stack(blocks).astype(float)


def ridge_weights(matrix: np.ndarray, label: np.ndarray, alpha: float) -> np.ndarray:
    num_features = matrix.shape[1]
    augmented_matrix = np.vstack(
        [matrix - matrix.mean(axis=0), np.sqrt(alpha) * np.eye(num_features)]
    )
    return np.linalg.lstsq(
        augmented_matrix, np.append(label - label.mean(), np.zeros(num_features))
    )[0]


def lasso_weights(matrix: np.ndarray, label: np.ndarray, alpha: float) -> np.ndarray:
    """Fit lasso weights by running coordinate descent directly on the design matrix until convergence."""
    columns = (matrix - matrix.mean(axis=0)).T.copy()
    residual = label - label.mean()
    weights = np.zeros(len(columns))
    prev_weights = np.inf
    while np.abs(weights - prev_weights).max() > 1e-7:
        prev_weights = weights.copy()
        for index, column in enumerate(columns):
            residual = residual + weights[index] * column
            correlation = column @ residual
            weights[index] = (
                np.sign(correlation)
                * max(abs(correlation) - alpha * len(label), 0)
                / (column @ column or 1)
            )
            residual = residual - weights[index] * column
    return weights


def fitted_values(
    matrix: np.ndarray, label: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return label.mean() + (matrix - matrix.mean(axis=0)) @ weights


def best_clustering_cost(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, num_restarts: int = 30
) -> float:
    """Return the lowest weighted k-means cost over `num_restarts` random initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centers = rng.choice(
            points, num_clusters, replace=False, p=weights / weights.sum()
        )
        for _ in range(25):
            distances = np.square(points[:, None] - centers).sum(axis=2)
            labels = distances.argmin(axis=1)
            centers = np.array(
                [
                    np.average(points[labels == i], 0, weights[labels == i])
                    for i in set(labels)
                ]
            )
        costs.append(weights @ distances.min(axis=1))
    return min(costs)


def _value(text: str | None, data_type: str):
    if not text or data_type == "string":
        return text or None
    if data_type == "double" and re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text):
        return float(text)
    if data_type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    raise ValueError(text)


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None
