"""Run independent model fits concurrently, since a single fit leaves the cluster idle between its many short jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

PARALLEL_FITS_SETTING = "spark.bidlane.parallelFits"
DEFAULT_PARALLEL_FITS = 8

_MIN_ROWS_PER_TASK = 50_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Map `func` over `items` concurrently, preserving order. Jobs inherit the caller's job group for cancellation."""
    parallelism = int(spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS)))
    with ThreadPoolExecutor(min(parallelism, max_workers or parallelism)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def coalesce_small_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce small partitions for iterative training, where per-task overhead dominates."""
    return df.coalesce(row_count // _MIN_ROWS_PER_TASK + 1)
