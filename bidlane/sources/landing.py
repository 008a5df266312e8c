"""List and read the files in a landing folder, which may be partitioned by date.

Spark's built-in listing collects every file on the driver, cannot prune old folders, and omits zero-byte files.
Here the executors list folders breadth-first, and the listing stays in a DataFrame. Each file is identified by its
path relative to the landing folder.
"""

import logging
import re
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    unix_millis,
    url_decode,
    when,
)

from bidlane.operators.joins import skew_safe_join
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize, create_small_dataframe

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that Arrow can list.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}

# Matches date partitions such as 2021-03-07/, date=2021-03-07/, 2021/03/07/ or year=2021/month=03/.
_DATE_FOLDER_PATTERN = r"(?:\A|/)(?:\w+=)?((?:19|20)\d\d(?:[-/](?:\w+=)?\d\d){0,2})/"

# Up to this many files are read by explicit path. Above that, Spark lists their parent folders.
_MAX_NAMED_FILES = 32


def list_exports(
    spark: SparkSession, path: str, since: date | None = None
) -> DataFrame:
    """List the `file_name`, `size` and `modified` time of every file at or under `path`, without opening any.

    Date partitions that end before `since` are pruned. Names that start with `_` or `.` are hidden, as in Spark.
    """
    landing = Folder(spark, path)
    scheme, _, location = landing.uri().partition(":")
    path_date = extract_path_date(
        concat("file_name", when(col("size").isNull(), "/").otherwise(""))
    )
    is_recent = path_date >= left(
        lit(f"{since:%Y%m%d}" if since else ""), length(path_date)
    )
    if scheme not in _SCHEMES:
        logging.getLogger(__name__).warning(
            "Only Spark can list %s, so files of zero bytes go unnoticed", path
        )
        return extract_file_metadata(
            spark.read.load(path, "binaryFile", recursiveFileLookup=True), landing
        ).filter(is_recent)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(f"{_SCHEMES[scheme]}:{location}")
        for folder in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            path_info = fs.get_file_info(f"{root}/{folder}".rstrip("/"))
            entries = (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path_info.path))
            )
            visible_entries = (
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            )
            rows = [
                (f"{folder}/{entry.base_name}".lstrip("/"), entry.size, entry.mtime_ns)
                for entry in visible_entries
            ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)),
                    pa.schema({"file_name": "string", "size": "i8", "time": "i8"}),
                )

    files_by_level = []
    folders = create_small_dataframe(spark, [("",)], "file_name string")
    folder_count = 1
    while folder_count:
        repartitioned_folders = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        listing = materialize(
            repartitioned_folders.mapInArrow(
                list_entries, "file_name string, size long, time long"
            ).filter(is_recent)
        )
        files_by_level.append(
            listing.filter("size IS NOT NULL").selectExpr(
                "file_name", "size", "time DIV 1000000 AS modified"
            )
        )
        folders = listing.filter("size IS NULL")
        folder_count = folders.count()
    return reduce(DataFrame.union, files_by_level)


def extract_file_metadata(binary_files: DataFrame, landing: Folder) -> DataFrame:
    """Convert a batch or streaming DataFrame from Spark's `binaryFile` source to the `list_exports` schema."""
    size = col("length").alias("size")
    modified = unix_millis("modificationTime").alias("modified")
    return binary_files.select(
        _relative_path(landing, col("path")).alias("file_name"), size, modified
    )


def extract_path_date(file_name: Column) -> Column:
    """Extract the partition date from a file's path as yyyy, yyyyMM or yyyyMMdd, or an empty string if it has none."""
    return regexp_replace(
        regexp_extract(file_name, _DATE_FOLDER_PATTERN, 1), r"\w+=|[-/]", ""
    )


def read_texts(landing: Folder, files: DataFrame, **options) -> DataFrame:
    """Read `files`, a non-empty materialized subset of `list_exports`, as text into `file_name`, `block` and `value`.

    Spark lists only their folders and filters by their size and modification time ranges to skip earlier deliveries.
    """
    relative_paths = [
        name for (name,) in files.select("file_name").take(_MAX_NAMED_FILES + 1)
    ]
    if len(relative_paths) > _MAX_NAMED_FILES:
        relative_paths = [
            name
            for (name,) in files.select(regexp_replace("file_name", r"/?[^/]*\z", ""))
            .distinct()
            .collect()
        ]
    paths = (
        [landing.path] if landing.is_file() else map(landing.path_of, relative_paths)
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    # Pad the time range because file systems differ in timestamp precision.
    bounds = files.agg(
        F.min("size"),
        F.max("size"),
        F.min("modified") - 1_000,
        F.max("modified") + 1_000,
    ).first()
    # The paths are URL-encoded, except that plus signs are literal.
    encoded_path = replace(
        _relative_path(landing, col("_metadata.file_path")), lit("+"), lit("%2B")
    )
    return (
        files.sparkSession.read.text(escaped_paths, recursiveFileLookup=True, **options)
        .filter(col("_metadata.file_size").between(*bounds[:2]))
        .filter(unix_millis("_metadata.file_modification_time").between(*bounds[2:]))
        .select(
            url_decode(encoded_path).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            "value",
        )
        .transform(
            skew_safe_join, files.select("file_name"), ["file_name"], "left_semi"
        )
    )


def _relative_path(landing: Folder, path: Column) -> Column:
    """Return `path` relative to the landing folder, or its base name if the landing path is the file itself."""
    segment_count = len(re.findall("[^/]+", landing.uri()))
    return regexp_replace(path, rf"\A(?:[^/]+/+){{0,{segment_count}}}", "")
