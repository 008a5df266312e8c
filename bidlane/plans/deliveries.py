"""Ingest raw landing files and build clean tables for downstream jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from bidlane.functions.parsing import parse_multi_format_timestamp
from bidlane.operators.lines import COLUMN_ALIASES, SOURCE_FILES
from bidlane.operators.time_formats import time_formats, normalize_timestamps
from bidlane.plans.ingestion import ExportTable
from bidlane.plans.preparation import current_clean_lines, current_order_table
from bidlane.plans.warehouse import LOOKUP_TABLES, Warehouse
from bidlane.sources.folders import Folder
from bidlane.sources.inputs import fingerprint
from bidlane.sources.schemas import OFFERS, ORDERS, Feed, Table, require_columns
from bidlane.sources.scratch import scratch_scope
from bidlane.sources.stored import Publication

TIME_FORMATS = "time_formats"

_FEEDS = (OFFERS, ORDERS)


@dataclass(eq=False)
class ExportWarehouse(Warehouse):
    """A warehouse that reads offers and orders from the ingested exports. `data_dir` holds only the lookup tables.

    Its clean lines record their source `offer_file` and `order_file`. With `infer_times`, each file's timestamp formats
    are inferred from its values; otherwise, only `yyyy-MM-dd HH:mm:ss` is accepted.
    """

    infer_times: bool = False

    def exports(self, feed: Feed) -> ExportTable:
        return ExportTable(self.output / feed.dataset, feed)

    def ingest(self, landing_dir: str, late_days: int | None = None) -> None:
        """Ingest new CSV files under `offers/` and `orders/` in the landing directory; see `ExportTable.ingest`."""
        landing_folder = Folder(self.spark, landing_dir)
        for feed in _FEEDS:
            if landing_folder.has(feed.dataset):
                self.exports(feed).ingest(
                    landing_folder.path_of(feed.dataset), late_days
                )

    def read(self, table: Table) -> DataFrame:
        if not isinstance(table, Feed):
            return super().read(table)
        df = self._records(table)
        time_columns = _get_source_time_columns(table)
        if self.infer_times:
            df = normalize_timestamps(
                df,
                self.time_formats().filter(col("dataset") == table.dataset),
                time_columns,
            )
        return df.withColumnsRenamed(
            time_columns | {"file_name": SOURCE_FILES[table.dataset]}
        )

    def time_formats(self) -> DataFrame:
        """Return the stored `operators.time_formats.time_formats` of all ingested files, with their `dataset`."""

        def infer_formats(feed: Feed) -> DataFrame:
            return time_formats(
                self._records(feed), _get_source_time_columns(feed)
            ).withColumn("dataset", lit(feed.dataset))

        if self.has(TIME_FORMATS):
            return self.table(TIME_FORMATS).read()
        return self.store(
            TIME_FORMATS, lambda: infer_formats(OFFERS).union(infer_formats(ORDERS))
        )

    def origin(self) -> str:
        return f"offers {self.exports(OFFERS).version()}, {self.order_origin()}"

    def latest_order_file(self) -> int:
        """Return 0: ingested exports are not partitioned by time, so a single period always covers them all."""
        return 0

    def order_origin(self) -> str:
        lookup_fingerprint = fingerprint(self.spark, self.data_dir, LOOKUP_TABLES)
        return f"orders {self.exports(ORDERS).version()}, lookups {lookup_fingerprint}, infer_times {self.infer_times}"

    def _records(self, feed: Feed) -> DataFrame:
        return (
            self.exports(feed)
            .raw_records()
            .withColumnsRenamed({name: COLUMN_ALIASES[name] for name in feed.times})
        )


def refresh_tables(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    lookup_dir: str,
    *,
    infer_times: bool = False,
    late_days: int | None = None,
) -> DataFrame:
    """Ingest new CSV files from `offers/` and `orders/` in the landing directory and return the current order table.

    New records can change the pool shares, IDs and outlier bounds of earlier lines, so `clean_lines`, `kept_lines` and
    `order_table` are rebuilt from all records. A run without new files is a no-op, and a rerun after an interruption
    rebuilds only the tables that are still stale.
    """
    warehouse = ExportWarehouse(spark, lookup_dir, output_dir, infer_times=infer_times)
    warehouse.ingest(landing_dir, late_days)
    with scratch_scope():
        return current_order_table(warehouse)


def clean_exports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    lookup_dir: str,
    *,
    late_days: int | None = None,
) -> DataFrame:
    """Build `clean_lines` from landed CSV files, inferring timestamp formats, and report how each column was parsed.

    The formats are stored as `time_formats`, and the report adds the number of `clean_lines` that use each file.
    Confirm the format of any `ambiguous` column with the file's sender. Reruns behave as in `refresh_tables`.
    The stored clean lines are reused by that job with `infer_times`, and by downstream jobs that use `lookup_dir` as
    their data directory.
    """
    warehouse = ExportWarehouse(spark, lookup_dir, output_dir, infer_times=True)
    warehouse.ingest(landing_dir, late_days)
    with scratch_scope():
        clean_df = current_clean_lines(warehouse)
    file_columns = [col(name).alias(dataset) for dataset, name in SOURCE_FILES.items()]
    line_counts_df = (
        clean_df.unpivot([], file_columns, "dataset", "file_name")
        .groupBy("dataset", "file_name")
        .count()
    )
    report_df = warehouse.time_formats().join(
        line_counts_df, ["dataset", "file_name"], "left"
    )
    return report_df.withColumn("clean_lines", zeroifnull("count")).drop("count")


def with_standard_times(df: DataFrame, feed: Feed) -> DataFrame:
    """Rewrite the feed's timestamps matching `TIMESTAMP_FORMATS` as `yyyy-MM-dd HH:mm:ss`; keep other values as is."""
    require_columns(df, feed.columns, feed.name)
    timestamps = {
        name: parse_multi_format_timestamp(col(name))[1] for name in feed.times
    }
    return df.withColumns(
        {name: coalesce(ts.cast("string"), name) for name, ts in timestamps.items()}
    )


def store_with_standard_times(
    offers_df: DataFrame, orders_df: DataFrame, data_folder: Folder
) -> DataFrame:
    """Normalize both feeds' timestamps so cleaning keeps their rows, and publish the feeds alongside the lookup tables.

    The two feeds atomically replace those of any earlier run.
    Returns one row per source row and timestamp column, with `column_name`, `feed_text`, `style_no` and `parsed_at`.
    """
    feeds = ((offers_df, OFFERS), (orders_df, ORDERS))
    if any(
        data_folder.has(f"{feed.name}.{extension}")
        for feed in _FEEDS
        for extension in ("parquet", "csv")
    ):
        raise FileExistsError(
            f"{data_folder.path} has feeds of its own, which jobs would read instead"
        )
    with Publication(data_folder).publish() as version_folder:
        for df, feed in feeds:
            with_standard_times(df, feed).write.parquet(
                version_folder.path_of(f"{feed.name}.parquet")
            )
    offer_times_df, order_times_df = (
        df.unpivot([], list(feed.times), "column_name", "feed_text")
        for df, feed in feeds
    )
    format_number, parsed_at = parse_multi_format_timestamp(col("feed_text"))
    return offer_times_df.unionByName(order_times_df).withColumns(
        {"style_no": format_number, "parsed_at": parsed_at}
    )


def _get_source_time_columns(feed: Feed) -> dict[str, str]:
    """Map each timestamp column's alias to its source column name in the feed."""
    return {COLUMN_ALIASES[name]: name for name in feed.times}
