"""Test sampling, holdout splits and sketches, checking approximate results against error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from bidlane.operators import sampling
from bidlane.operators.sampling import sample_exactly, with_exact_holdout
from bidlane.plans import exploration, market
from bidlane.plans.sql import load_sql_statements
from tests.builders import offer, order, write_tables
from tests.comparison import row_multiset, run_sql, to_pandas

SQL_STATEMENTS = load_sql_statements()


def query_population(query_name: str, data_dir: str, columns: list[str]):
    return row_multiset(
        row.values()
        for row in run_sql(SQL_STATEMENTS[query_name], data_dir)
        .select(columns)
        .to_pylist()
    )


def test_duplicates_are_sampled_individually_regardless_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(6000).select(nullif(col("id") % 3, lit(0)).alias("value"))
    sample_counts = row_multiset(sample_exactly(df, 600))
    assert [sample_counts[value,] for value in (None, 1, 2)] == pytest.approx(
        [200] * 3, abs=60
    ) and sample_counts.total() == 600
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 300)
    assert (
        row_multiset(sample_exactly(df.repartition(5), 600))
        == sample_counts
        != row_multiset(sample_exactly(df, 600, seed=1))
    )
    assert sample_exactly(df.limit(4), 90).count() == 4


def test_duplicate_lines_are_sampled_individually_regardless_of_source(
    spark, configure, tmp_path
):
    offers = [*[offer(["a"])] * 2000, offer(["b"] * 2000), offer(["c"])]
    orders = [*map(order, "ab" + "c" * 2000)]
    data_dir = write_tables(tmp_path, offers, orders)

    def get_sample_counts(**options):
        return row_multiset(
            exploration.sample_line_fraction(
                spark, data_dir, fraction=0.1, **options
            ).select("order_ref")
        )

    baseline_counts = get_sample_counts()
    assert [baseline_counts[order_ref,] for order_ref in "abc"] == pytest.approx(
        [200] * 3, abs=60
    )
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 5}
    )
    assert get_sample_counts() == baseline_counts != get_sample_counts(seed=1)


@pytest.mark.parametrize("size, test_size", [(0, 0), (1, 1), (10, 3), (1001, 301)])
def test_exact_holdout_size_is_rounded_up(spark, size, test_size):
    split = dict(with_exact_holdout(spark.range(size), ["id"]).collect())
    assert (len(split), sum(split.values())) == (size, test_size)
    assert (
        dict(with_exact_holdout(spark.range(size).repartition(3), ["id"]).collect())
        == split
    )


def test_fraction_sample_size_is_within_tolerance(spark, medium_data):
    sample_df = exploration.sample_line_fraction(spark, medium_data)
    sample_counts = row_multiset(sample_df)
    population_counts = query_population("all_lines", medium_data, sample_df.columns)
    expected = 0.005 * population_counts.total()
    assert (
        sample_counts <= population_counts
        and sample_counts.total()
        == pytest.approx(expected, abs=4 * math.sqrt(expected))
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = to_pandas(run_sql(SQL_STATEMENTS["prorated_lines"], data_dir)).dropna(
        subset="rate"
    )
    lines = lines[(lines.feet < 60) & lines.offer_type.isin(["quote", "pool"])]
    rates_by_group = {
        key: np.sort(group.rate)
        for key, group in lines.groupby(["offer_type", lines.feet // 5 * 5])
    }
    result = market.approx_rate_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in result} == {
        key: len(rates) for key, rates in rates_by_group.items()
    }
    for row in result:
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            assert (
                np.quantile(
                    rates_by_group[row[:2]], probability - 0.005, method="lower"
                )
                <= value
            )
            assert value <= np.quantile(
                rates_by_group[row[:2]], probability + 0.005, method="higher"
            )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_approx_distinct_counts_are_within_three_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines_by_origin = to_pandas(run_sql(SQL_STATEMENTS["all_lines"], data_dir)).groupby(
        "origin_zip"
    )
    result = market.approx_carriers_per_origin(spark, data_dir).collect()
    assert {row.origin_zip: (row.line_count, row[2:]) for row in result} == {
        origin: (
            len(lines),
            pytest.approx(
                (lines.carrier_id.nunique(), lines.order_ref.nunique()), rel=0.03
            ),
        )
        for origin, lines in lines_by_origin
    }
