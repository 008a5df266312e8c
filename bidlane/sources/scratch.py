"""Scratch storage for intermediate results, written to the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlane.sources.folders import Folder, ManagedFolder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory so MLlib can truncate lineage in long fits. No-op if one is already configured."""
    if not spark.sparkContext.getCheckpointDir():
        folder = ManagedFolder(Folder(spark, shared_folder(spark)), "bidlane")
        folder.remove_at_exit()
        spark.sparkContext.setCheckpointDir(folder.path)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    folder = ManagedFolder(Folder(spark, shared_folder(spark)), "bidlane")
    folder.remove_at_exit()
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames backed by them become unreadable."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, **write_options) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. It also enables column pruning in later scans and gives
    the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(
        df, create_scratch_folder(df.sparkSession).path_of("rows"), **write_options
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then immediately delete the intermediate scratch tables it created."""
    path = create_scratch_folder(spark).path_of("rows")
    with scratch_scope():
        return _write_and_reload(build_df(), path)


@contextmanager
def rolling_table(**write_options) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops. Each call deletes the previous table; the last is deleted on exit."""
    folders: list[ManagedFolder] = []

    def materialize_iteration(df: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(df.sparkSession))
        materialized_df = _write_and_reload(
            df, folders[-1].path_of("rows"), **write_options
        )
        while len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    try:
        yield materialize_iteration
    finally:
        for folder in folders:
            folder.remove()


def _write_and_reload(df: DataFrame, path: str, **options) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model scores, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
