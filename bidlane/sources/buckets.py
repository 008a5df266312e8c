"""Spark's bucketed Parquet layout for path-based tables that are not registered in a catalog.

Windows, aggregations and joins on the bucket key need no shuffle, and filters on key values get bucket pruning.
Spark supports bucketing only through its catalog, so each read or write briefly registers an external table.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidlane.operators.windows import find_skewed_group_hashes
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import create_scratch_folder

BUCKET_ROWS_CONFIG_KEY = "spark.bidlane.bucketRows"
DEFAULT_BUCKET_ROWS = 500_000

# Much of the data is long IDs with few repeats but a small alphabet, which zstd compresses better than Snappy.
_CODEC = "zstd"


class Buckets(NamedTuple):
    key: str
    number: int

    @classmethod
    def suited_to(cls, df: DataFrame, key: str) -> "Buckets | None":
        """Scale the bucket count with the row count. Return None if `key` is skewed, as one task reads each bucket."""
        return (
            None
            if find_skewed_group_hashes(df, [key])
            else cls.holding(df.sparkSession, df.count(), key)
        )

    @classmethod
    def holding(cls, spark: SparkSession, row_count: int, key: str) -> "Buckets":
        required_buckets = ceil(row_count / get_bucket_rows(spark))
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            key,
            min(
                max(required_buckets, spark.sparkContext.defaultParallelism),
                max_buckets,
            ),
        )

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write one sorted file per bucket into an empty folder."""
        writer = (
            df.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        with _temporary_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "append",
                path=unquote(folder.uri()),
                compression=_CODEC,
            )

    def materialize(self, df: DataFrame) -> DataFrame:
        """Like `scratch.materialize`, but bucketed. Input that already has matching partitioning is not shuffled."""
        folder = create_scratch_folder(df.sparkSession) / "rows"
        self.write(df, folder)
        return self.read(folder, df.schema)

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        location = unquote(folder.uri()).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return folder.spark.table(table_name)


def get_bucket_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_ROWS_CONFIG_KEY, str(DEFAULT_BUCKET_ROWS)))


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing DataFrames stay valid."""
    table_name = f"bidlane_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
