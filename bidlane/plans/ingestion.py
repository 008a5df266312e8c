"""Jobs that validate the CSV exports and load them into typed tables."""

import re
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    count_if,
    lit,
    regexp_replace,
    replace,
    size,
    when,
)

from bidlane.functions.parsing import parse_time, references
from bidlane.operators.lines import COLUMN_ALIASES
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.csv_exports import (
    ACCEPTED_FILE,
    BAD_RECORD,
    GOOD_RECORD,
    MISSING_COLUMNS_PREFIX,
    REJECTED_FILE,
    VALIDATION_RESULT_SCHEMA,
    validate_export_texts,
    good_records,
    read_exports,
)
from bidlane.sources.folders import Folder
from bidlane.sources.landing import extract_path_date, list_exports
from bidlane.sources.schemas import EXPORT_FILES, OFFERS, ORDERS, Feed
from bidlane.sources.scratch import scratch_scope
from bidlane.sources.stored import StoredTable

_MANIFEST_PREFIX = "files_"


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, missing columns, and good and bad record counts of each archived export."""
    files = Warehouse(spark, data_dir).read(EXPORT_FILES)
    outcome = col("outcome")
    accepted = bool_or(outcome == ACCEPTED_FILE)
    missing = when(
        outcome == REJECTED_FILE, replace("reason", lit(MISSING_COLUMNS_PREFIX))
    )

    def audit_feed(feed: Feed) -> DataFrame:
        validated = validate_export_texts(
            files.filter(col("dataset") == feed.dataset), feed
        )
        # A rejected file has a single row, so its missing columns can be part of the grouping key.
        return validated.groupBy(
            "file_name",
            lit(feed.dataset).alias("dataset"),
            missing.alias("missing_columns"),
        ).agg(
            accepted.alias("accepted"),
            when(accepted, count_if(outcome == GOOD_RECORD)).alias("good_records"),
            when(accepted, count_if(outcome == BAD_RECORD)).alias("bad_records"),
        )

    audits = audit_feed(OFFERS).unionByName(audit_feed(ORDERS))
    return audits.select(
        "file_name",
        "dataset",
        "accepted",
        "missing_columns",
        "good_records",
        "bad_records",
    )


class ExportTable:
    """Table holding one feed's records, its quarantine and a manifest of processed files.

    All three are partitions of one stored table, so a file's records, quarantine rows and manifest entry are committed
    atomically. A file is identified by its path relative to the landing directory and is loaded exactly once. The
    manifest is partitioned by directory date, so a load reads only the relevant partitions.
    """

    def __init__(self, folder: Folder, feed: Feed):
        self.feed = feed
        self.folder = folder
        self._table = StoredTable(folder, partition_by="shelf")
        timestamp_ddl = "".join(
            f"{COLUMN_ALIASES[name]} timestamp_ntz, " for name in feed.times
        )
        self._table.create(
            f"{VALIDATION_RESULT_SCHEMA}, {feed.ddl}, {timestamp_ddl}order_refs array<string>, shelf string"
        )

    def ingest(self, landing_dir: str, lookback_days: int | None = None) -> None:
        """Load the unprocessed files under `landing_dir`.

        With `lookback_days`, directories dated more than that many days before the latest loaded one are not listed,
        so the cost scales with the new files. A call without it still picks up any late-arriving files.
        """
        with scratch_scope():
            self.load(landing_dir, self.discover(landing_dir, lookback_days))

    def discover(self, landing_dir: str, lookback_days: int | None = None) -> DataFrame:
        """List the candidate files for `ingest`, as rows of `list_exports`."""
        watermark = None if lookback_days is None else self._newest_day()
        return list_exports(
            self.folder.spark,
            landing_dir,
            watermark and watermark - timedelta(lookback_days),
        )

    def load(self, landing_dir: str, files: DataFrame) -> None:
        """Load `files` (rows of `list_exports`), skipping those already in the manifest."""
        manifest = self._table.read(
            self._table.partitions_of(files.withColumn("shelf", _manifest_partition()))
        )
        validated = read_exports(
            self.folder.spark,
            landing_dir,
            self.feed,
            files.join(manifest, "file_name", "left_anti"),
        )
        timestamps = {
            COLUMN_ALIASES[name]: parse_time(col(name)) for name in self.feed.times
        }
        partition = when(col("record_no") == 0, _manifest_partition()).otherwise(
            col("outcome")
        )
        derived_columns = {
            **timestamps,
            "order_refs": references(col("reference_number")),
            "shelf": partition,
        }
        self._table.append(validated.withColumns(derived_columns))

    def compact(self) -> None:
        """Compact the small files left by repeated loads."""
        self._table.compact()

    def version(self) -> int:
        """Return the table version, which increases whenever files are loaded."""
        return self._table.version()

    def read(self) -> DataFrame:
        """Return the valid records, with parsed timestamps and comma-separated references in `order_refs`."""
        parsed_columns = {name: col(COLUMN_ALIASES[name]) for name in self.feed.times}
        joined_refs = when(size("order_refs") > 0, array_join("order_refs", ","))
        parsed_columns["reference_number"] = joined_refs.alias("order_refs")
        valid_records = self._table.read([GOOD_RECORD])
        return valid_records.select(
            "file_name", *(parsed_columns.get(name, name) for name in self.feed.columns)
        )

    def raw_records(self) -> DataFrame:
        """Return the valid records in the feed's declared schema, as the cleaning operators expect."""
        return good_records(self._table.read([GOOD_RECORD]), self.feed)

    def quarantine(self) -> DataFrame:
        """Return rejected files and bad records, with the file name, rejection reason and offending text."""
        quarantined = self._table.read(self._table.partitions() - {GOOD_RECORD}).filter(
            col("outcome") != ACCEPTED_FILE
        )
        return quarantined.select(
            "file_name", "outcome", "reason", "record", "record_no", "part_no"
        )

    def deliveries(self) -> DataFrame:
        """Count accepted and rejected files, and good and bad records, per source `folder`."""
        folder = regexp_replace("file_name", r"/?[^/]*\z", "").alias("folder")
        outcomes = (ACCEPTED_FILE, REJECTED_FILE, GOOD_RECORD, BAD_RECORD)
        counts = (
            count_if(col("outcome") == outcome).alias(f"{outcome}s")
            for outcome in outcomes
        )
        return (
            self._table.read().filter(col("part_no") == 0).groupBy(folder).agg(*counts)
        )

    def _newest_day(self) -> date | None:
        """Return the latest loaded directory's start date. Invalid or future dates never advance this watermark."""
        days = []
        for partition in self._table.partitions():
            if date_match := re.fullmatch(
                rf"{_MANIFEST_PREFIX}(\d{{4}})(\d\d)?(\d\d)?", partition
            ):
                with suppress(ValueError):
                    days.append(date(*map(int, date_match.groups(default="1"))))
        return max((day for day in days if day <= date.today()), default=None)


def _manifest_partition() -> Column:
    return concat(lit(_MANIFEST_PREFIX), extract_path_date(col("file_name")))
