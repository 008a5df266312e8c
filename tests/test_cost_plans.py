"""Tests for the Spark query plans of cost lines and cost models, using synthetic data."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col
from bidlane.models.encoding import Encoding, Features
from bidlane.operators.cleaning import COST_COLUMNS
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.buckets import BUCKET_ROWS_CONFIG_KEY
from bidlane.sources.scratch import materialize, create_small_dataframe
from tests.comparison import assert_same_rows
from tests.plan_text import get_operator_inputs

LARGE_INPUT_CONFIG = {
    BUCKET_ROWS_CONFIG_KEY: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_linear_score_matches_dot_product_without_array_transform(spark, capsys):
    rows = [(float(i), i % 3, "AABBCD"[i % 6]) for i in range(12)]
    df = materialize(
        create_small_dataframe(spark, rows, "size double, week int, city string")
    )
    features = Features(
        scaled=("size",), ordinal=("week",), one_hot=("city",), max_slots=2
    )
    encoding = Encoding.fit(df.filter("city != 'D'"), features)
    weights = [3.0, -2.0, 10.0, 200.0]
    scored_df = encoding.with_linear_score(df, "score", weights, 0.5)
    scored_df.explain()
    assert "transform(" not in capsys.readouterr().out
    for row in encoding.as_arrays(scored_df).collect():
        assert row.score == pytest.approx(np.dot(row.features, weights) + 0.5)


def test_bucketed_cost_lines_are_prorated_without_shuffle(
    spark, awkward_data, configure, written_plans
):
    expected = Warehouse(spark, awkward_data).cost_lines(*COST_COLUMNS)
    configure(LARGE_INPUT_CONFIG)
    lines = Warehouse(spark, awkward_data).cost_lines(*COST_COLUMNS)
    assert not get_operator_inputs(
        written_plans().rpartition("== Physical Plan ==")[2], "Exchange", "miles"
    )
    assert_same_rows(lines, expected)


def test_stores_only_requested_cost_lines(spark, awkward_data):
    lines = Warehouse(spark, awkward_data).cost_lines(
        "delivered", only=col("delivered")
    )
    assert set(spark.read.parquet(*lines.inputFiles()).collect()) == {(True,)}
