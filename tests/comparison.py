"""Helpers for comparing Spark results against DuckDB, plus model evaluation metrics."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | pd.DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        return pa.table(connection.sql(query))


def to_pandas(rows: Rows) -> pd.DataFrame:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pandas() if isinstance(rows, pa.Table) else rows.reset_index(drop=True)
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, keyed by its tuple of values."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns, types and rows, including duplicates and ignoring row order."""
    sorted_dfs = [_sort_rows(to_pandas(rows)) for rows in (actual, expected)]
    pd.testing.assert_frame_equal(*sorted_dfs, rtol=tolerance, atol=tolerance)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def mse(y_true, y_pred) -> float:
    return float(np.mean((y_true - y_pred) ** 2))


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    sort_columns = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
    rounded_df = df.apply(
        lambda column: column.round(6) if column.dtype.kind == "f" else column
    )
    df = df.apply(
        lambda column: (
            column.where(column.notna(), None) if column.dtype == object else column
        )
    )
    return df.loc[rounded_df.sort_values(sort_columns).index].reset_index(drop=True)
