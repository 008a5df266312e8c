"""Streaming ingestion of CSV exports from a landing directory."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from bidlane.plans.ingestion import ExportTable
from bidlane.sources.folders import Folder
from bidlane.sources.inputs import file_stream_options
from bidlane.sources.landing import extract_file_metadata
from bidlane.sources.schemas import OFFERS, Feed
from bidlane.sources.scratch import scratch_scope
from bidlane.sources.stored import LoadId
from bidlane.streaming.live_table import LiveTable


class LiveExports(LiveTable):
    """Ingested and quarantined data for one feed, exposed as an `ExportTable` through `exports`."""

    def __init__(
        self, folder: Folder, trigger_interval: str | None = None, feed: Feed = OFFERS
    ):
        super().__init__(folder, trigger_interval)
        self.exports = ExportTable(self.table.folder, feed)

    def follow(
        self,
        landing_dir: str,
        files_per_batch: int = 10_000,
        sweep_seconds: float = 3600,
        late_days: int | None = None,
    ) -> StreamingQuery:
        """Ingest new files from `landing_dir` recursively. Files must be fully written before being moved there.

        The stream carries only file names and sizes. Each micro-batch reads the files using the feed's schema,
        splitting large files across tasks. Spark's file source skips zero-byte files, which must be quarantined, so
        a separate scan finds them at startup and then at most every `sweep_seconds`. `late_days` sets that scan's
        lookback window, as in batch `ingest`.
        """
        spark = self.folder.spark
        file_stream = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(**file_stream_options(files_per_batch), recursiveFileLookup=True)
            .load(landing_dir)
        )

        def quarantine_empty_files() -> float:
            with scratch_scope():
                self.exports.load(
                    landing_dir,
                    self.exports.discover(landing_dir, late_days).filter(
                        col("size") == 0
                    ),
                )
            return time.monotonic() + sweep_seconds

        def ingest_batch(batch_df: DataFrame, _: LoadId) -> None:
            nonlocal next_sweep_at
            self.exports.load(landing_dir, batch_df)
            if time.monotonic() >= next_sweep_at:
                next_sweep_at = quarantine_empty_files()
            self.exports.compact()

        next_sweep_at = quarantine_empty_files()
        return self._start(
            extract_file_metadata(file_stream, Folder(spark, landing_dir)), ingest_batch
        )

    def read(self) -> DataFrame:
        return self.exports.read()


def offer_file_totals(records_df: DataFrame) -> DataFrame:
    """Compute control totals for each ingested offer file, for reconciliation with the sender."""
    return records_df.groupBy("file_name").agg(
        count("*").alias("record_count"),
        F.sum("rate_usd").alias("rate_total"),
        F.min("created_at").alias("first_offer_at"),
        F.max("created_at").alias("last_offer_at"),
    )
