"""Tests that skew handling preserves results and distributes a skewed key across multiple tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from bidlane.operators.joins import skew_safe_join
from bidlane.operators.lines import find_skewed_offer_hashes
from bidlane.operators.windows import (
    SKEW_THRESHOLD_SETTING,
    Min,
    Sum,
    row_count,
    with_prior_aggregates,
    with_global_position,
    with_group_windows,
)
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import create_small_dataframe
from tests.builders import offer, order, write_tables
from tests.comparison import row_multiset

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("hot_rows", [10**6, 100, 1])
def test_group_windows_match_brute_force(spark, configure, hot_rows):
    configure({SKEW_THRESHOLD_SETTING: hot_rows, **NO_COALESCE_CONFIG})
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 6 + [f"k{i}" for i in range(14)]
    rows = [
        (rng.choice(keys), i, rng.choice([None, *range(-5, 500)])) for i in range(900)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for position, row in enumerate(group):
            prior_values = [
                value for _, _, value in group[:position] if value is not None
            ]
            expected.append(
                (
                    *row,
                    len(group),
                    position,
                    sum(prior_values),
                    min(prior_values, default=None),
                )
            )

    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, time int, value int"
    )
    running_aggs = {
        "position": row_count(),
        "total": Sum(col("value")),
        "lowest": Min(col("value")),
    }
    actual = with_group_windows(
        df, ["key"], ["time"], whole={"size": row_count()}, preceding=running_aggs
    )
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.parametrize("hot_rows", [10**6, 100])
def test_prior_aggregates_exclude_ties(spark, configure, hot_rows):
    configure({SKEW_THRESHOLD_SETTING: hot_rows, **NO_COALESCE_CONFIG})
    rng = random.Random(3)
    rows = [
        (rng.choice("hhhhhhhhab"), rng.choice([7] * 20 + [*range(40)]), i)
        for i in range(400)
    ]
    expected = []
    for key, time, value in rows:
        prior_values = [row[2] for row in rows if row[0] == key and row[1] < time]
        expected.append(
            (key, time, value, len(prior_values), min(prior_values, default=None))
        )
    df = create_small_dataframe(spark, rows, "key string, time bigint, value int")
    actual = with_prior_aggregates(
        df, ["key"], "time", {"count": row_count(), "lowest": Min(col("value"))}
    )
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.parametrize("listed, copies, expected", [(2, 1, 0), (9, 1, 1), (1, 9, 1)])
def test_detects_offer_skew_from_many_references_or_duplicate_orders(
    spark, configure, tmp_path, listed, copies, expected
):
    configure({SKEW_THRESHOLD_SETTING: 5})
    offers = [offer([f"r{i}" for i in range(listed)])]
    orders = [order("r0")] * copies
    warehouse = Warehouse(spark, write_tables(tmp_path / "data", offers, orders))
    assert len(find_skewed_offer_hashes(warehouse.offers, warehouse.orders)) == expected


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure({SKEW_THRESHOLD_SETTING: 1000, **NO_COALESCE_CONFIG})
    duplicates_df = spark.range(0, 24_000, numPartitions=24).select(
        lit("same").alias("key"), lit(1).alias("time")
    )
    numbered_df = with_group_windows(
        duplicates_df, ["key"], ["time"], preceding={"position": row_count()}
    )
    positions_pdf = (
        numbered_df.select("position", spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert sorted(positions_pdf.position) == list(range(24_000))
    assert positions_pdf.task.value_counts().max() <= 9_000


def test_global_positions_are_contiguous_across_partitions(spark, configure):
    configure(NO_COALESCE_CONFIG)
    nullable_value = when(col("id") % 3 > 0, F.hash("id") % 50)
    df = spark.range(0, 6000, numPartitions=12).select(nullable_value.alias("value"))
    ranked_df = with_global_position(df, [asc_nulls_last("value")], "position")
    sorted_values = sorted(
        (value for (value,) in df.collect()), key=lambda value: (value is None, value)
    )
    assert sorted(ranked_df.select("position", "value").collect()) == list(
        enumerate(sorted_values)
    )
    assert max_partition_row_count(ranked_df) < 1500
    assert with_global_position(df.limit(0), ["value"], "position").collect() == []


def test_aqe_splits_skewed_key_in_aggregate_self_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    joined_df = skew_safe_join(
        df, df.groupBy("key").agg(F.min("value").alias("lowest")), ["key"]
    )
    above_min_count = count_if(col("value") > col("lowest")).alias("above")
    aggregated_df = joined_df.groupBy("key").agg(above_min_count).where("above > 0")
    assert aggregated_df.collect() == [(-1, 19_999)]
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out
