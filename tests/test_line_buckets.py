"""Compare offer lines bucketed by order with the unbucketed, shuffle-based equivalent."""

import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from bidlane.operators.dense_ids import build_dense_ids
from bidlane.operators.lines import prorate_bucketed
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.buckets import Buckets
from bidlane.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.plan_text import get_operator_inputs


def test_proration_shuffles_use_one_partition_per_bucket(spark, awkward_data, capsys):
    buckets = Buckets("order_ref", 11)
    prorate_bucketed(
        buckets.materialize(Warehouse(spark, awkward_data).lines()), buckets
    ).explain("formatted")
    assert set(
        re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    ) == {"11"}


def test_bucketed_dense_ids_avoid_exploding_and_shuffling_lines(
    spark, awkward_data, written_plans
):
    lines_df = Buckets("order_ref", 11).materialize(
        Warehouse(spark, awkward_data).lines()
    )
    written_plans()
    ids_df = build_dense_ids(lines_df, is_bucketed=True)
    plans = written_plans()
    assert "Generate" not in plans and not get_operator_inputs(
        plans, "Exchange", "order_ref"
    )
    assert_same_rows(ids_df, build_dense_ids(lines_df))


def test_bucketing_reduces_file_size_for_long_ids(spark):
    def get_size_bytes(table_df) -> int:
        return sum(
            Path(unquote(urlparse(uri).path)).stat().st_size
            for uri in table_df.inputFiles()
        )

    df = spark.range(20_000, numPartitions=2).selectExpr("md5(string(id)) AS order_ref")
    assert get_size_bytes(
        Buckets("order_ref", 2).materialize(df)
    ) < 0.7 * get_size_bytes(materialize(df))
