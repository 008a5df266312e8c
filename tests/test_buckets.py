"""Tests for bucketed tables and when bucketing is skipped, using synthetic data."""

import re

import pyarrow.parquet as pq
import pytest
from bidlane.operators.windows import SKEW_THRESHOLD_SETTING
from bidlane.sources.buckets import BUCKET_ROWS_CONFIG_KEY, Buckets
from bidlane.sources.folders import Folder
from bidlane.sources.stored import StoredTable


def test_bucketed_table_needs_no_catalog_entry_and_supports_append(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "it's 100% é"))
    df = spark.range(50)
    StoredTable(folder).replace(df, buckets=Buckets("id", 4))
    table = StoredTable(folder)
    assert len(table.read().inputFiles()) == 4 and not spark.catalog.listTables()
    assert sorted(table.read().collect()) == df.collect()
    table.append(df)
    assert table.buckets() is None and table.read().filter("id = 7").count() == 2


def test_skewed_key_disables_bucketing(spark, configure):
    configure({SKEW_THRESHOLD_SETTING: 100, BUCKET_ROWS_CONFIG_KEY: 3})
    assert Buckets.suited_to(spark.range(900), "id") == ("id", 300)
    assert (
        Buckets.suited_to(spark.range(900).selectExpr("greatest(id, 300) AS id"), "id")
        is None
    )
