"""Batch and streaming readers for the broker's input tables."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64

from bidlane.sources.csv_exports import (
    BAD_RECORD,
    MISSING_COLUMNS_PREFIX,
    REJECTED_FILE,
    good_records,
    read_exports,
)
from bidlane.sources.folders import Folder
from bidlane.sources.schemas import Feed, MissingColumnsError, Table, require_columns
from bidlane.sources.scratch import materialize
from bidlane.sources.stored import Publication

MIN_MODIFICATION_TIME_MS = -(2**62)


class ModificationTimeRange(NamedTuple):
    """A range of Parquet file modification times in epoch milliseconds: `since` is exclusive, `until` inclusive.

    CSV feeds are not filtered by time: any range covers the whole feed.
    """

    since: int
    until: int

    def covers(self, timestamp_col: str) -> Column:
        return unix_millis(timestamp_col).between(self.since + 1, self.until)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    traceable: bool = False,
    period: ModificationTimeRange | None = None,
) -> DataFrame:
    """Read `<name>.parquet` and cast it to the declared schema, failing if a declared column is missing.

    Offers and orders may instead be provided as `<name>.csv`, a file or a folder of files. Malformed records are then
    dropped and counted in a warning; `plans.ingestion.ExportTable` keeps them for inspection. With `traceable`, a
    `source_row` column holds each row's input file and position in that file, which are stable across runs.
    """
    path = (
        _resolve_table_path(Folder(spark, data_dir), table)
        or f"{data_dir}/{table.name}.parquet"
    )
    if path.endswith(".csv"):
        df = _read_csv_feed(spark, path, table)
        lineage_columns = "file_name, record_no"
    else:
        df = spark.read.parquet(path)
        lineage_columns = "_metadata.file_name, _metadata.row_index"
        df = (
            df.filter(period.covers("_metadata.file_modification_time"))
            if period
            else df
        )
    require_columns(df, table.columns, table.name)
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    return df.selectExpr(
        *cast_exprs,
        *([f"struct({lineage_columns}) AS source_row"] if traceable else []),
    )


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return _resolve_table_path(Folder(spark, data_dir), table) is not None


def fingerprint(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    period: ModificationTimeRange | None = None,
) -> str:
    """Return a hash that changes whenever a file of these tables is added, removed or rewritten. No file is opened.

    `period` limits which offer or order files are hashed. Files of other tables are always included.
    """
    folder = Folder(spark, data_dir)
    tables_by_path = {
        path: table for table in tables if (path := _resolve_table_path(folder, table))
    }
    time_filtered_paths = [
        path
        for path in tables_by_path
        if period
        and isinstance(tables_by_path[path], Feed)
        and path.endswith(".parquet")
    ]
    files = _files(
        spark, [path for path in tables_by_path if path not in time_filtered_paths]
    )
    if time_filtered_paths:
        files = files.union(
            _files(spark, time_filtered_paths).filter(period.covers("modificationTime"))
        )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def get_latest_modification_time(
    spark: SparkSession, data_dir: str, table: Table
) -> int:
    """Return the table's high-water mark: the smallest `ModificationTimeRange.until` covering all its current files."""
    path = _resolve_table_path(Folder(spark, data_dir), table)
    if not path or path.endswith(".csv"):
        return 0
    return (
        _files(spark, [path]).agg(F.max(unix_millis("modificationTime"))).first()[0]
        or 0
    )


def read_stream(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw offers or orders from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(feed.ddl).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(path, recursiveFileLookup=True)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options. By default, Spark would skip files more than a week older than the newest one."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )


def _resolve_table_path(folder: Folder, table: Table) -> str | None:
    """Return the table's path in `folder`, falling back to the folder's latest publication, or None if not found."""
    for extension in ("parquet", "csv") if isinstance(table, Feed) else ("parquet",):
        if folder.has(f"{table.name}.{extension}"):
            return folder.path_of(f"{table.name}.{extension}")
    publication = Publication(folder)
    return (
        _resolve_table_path(publication.current(), table)
        if publication.exists()
        else None
    )


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def _read_csv_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    validated_df = materialize(read_exports(spark, path, feed))
    rejected_file = validated_df.filter(
        validated_df["outcome"] == REJECTED_FILE
    ).first()
    if rejected_file:
        missing_columns = rejected_file.reason.removeprefix(MISSING_COLUMNS_PREFIX)
        raise MissingColumnsError(
            f"Missing columns in {rejected_file.file_name}: {missing_columns}"
        )
    bad_record_count = validated_df.filter(
        (validated_df["outcome"] == BAD_RECORD) & (validated_df["part_no"] == 0)
    ).count()
    if bad_record_count:
        logging.getLogger(__name__).warning(
            "Left out %d unreadable records of %s", bad_record_count, path
        )
    return good_records(validated_df, feed, "record_no")
