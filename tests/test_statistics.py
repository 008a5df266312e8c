import numpy as np
import pytest
from bidlane.operators.outliers import find_anomalies, drop_outliers
from bidlane.operators.quantiles import (
    QuartileFences,
    exact_quantiles,
    compute_quartile_fences,
    filter_within_fences,
)
from bidlane.operators.statistics import (
    bucket_rare_values,
    correlations,
    describe,
    histogram,
)
from bidlane.operators.windows import SKEW_THRESHOLD_SETTING
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset


def make_numbers_df(spark, values):
    return create_small_dataframe(spark, zip(values), "number double")


@pytest.mark.parametrize("method", ["linear", "midpoint"])
def test_quantiles_match_numpy_for_large_and_small_groups(spark, configure, method):
    configure(
        {
            SKEW_THRESHOLD_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = np.random.default_rng(5)
    groups = {
        "large": rng.normal(size=2000),
        "repeats": rng.integers(0, 4, 502),
        "one": [7],
        None: [1, 2],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("blank", None)]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    df = create_small_dataframe(spark, rows, "key string, number double")
    result = exact_quantiles(
        df, ["key"], ["number"], probabilities, midpoint=method == "midpoint"
    ).collect()
    assert {row.key: list(row[2:]) for row in result} == {
        key: pytest.approx(
            np.quantile(values, list(probabilities.values()), method=method)
        )
        for key, values in groups.items()
    }


def test_quartile_fences_are_exclusive(spark):
    assert compute_quartile_fences(
        make_numbers_df(spark, [1, 2, 4, 8, None]), "number"
    ) == QuartileFences(1.5, 6, -5.25, 12.75)
    assert row_multiset(
        filter_within_fences(make_numbers_df(spark, [-1, 2, 3, 4, 7]), "number")
    ) == row_multiset(zip([2, 3, 4]))
    assert (
        filter_within_fences(make_numbers_df(spark, [None]), "number").collect() == []
    )


def test_boundary_values_are_not_anomalies(spark):
    assert (
        find_anomalies(make_numbers_df(spark, [2, 4]), "number", deviations=1).collect()
        == []
    )
    assert find_anomalies(make_numbers_df(spark, [0.1] * 3), "number").collect() == []
    assert find_anomalies(make_numbers_df(spark, []), "number").collect() == []
    assert find_anomalies(
        make_numbers_df(spark, [-1, 3, None]), "number"
    ).collect() == [(-1, "low", 0, 6)]


@pytest.mark.parametrize("legacy, kept_lines", [(False, 39), (True, 40)])
def test_outlier_rate_in_normal_order_is_kept_only_in_legacy_mode(
    spark, legacy, kept_lines
):
    rows = [(f"o{i // 2}", i, 10**6 if i == 0 else 100, 48, 20) for i in range(40)]
    rows += [
        ("too long", 0, 100, 48, 500),
        ("too long", 1, 100, 48, 500),
        ("o1", 9, None, 48, 20),
    ]
    lines_df = create_small_dataframe(
        spark,
        rows,
        "order_ref string, created_at int, rate double, given_hours int, feet double",
    )
    assert drop_outliers(lines_df, legacy=legacy).count() == kept_lines


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_columns(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2, 0.1), (2, 1, 0.1), (4, 5, 0.1), (9, None, 0.1)],
        "a int, b int, same double",
    )
    stats_by_pair = {
        (row[0], row[1]): row[2:] for row in correlations(df, df.columns).collect()
    }
    assert (
        stats_by_pair["a", "b"]
        == stats_by_pair["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 5])[0, 1]))
    )
    assert (
        stats_by_pair["a", "a"],
        stats_by_pair["a", "same"],
        stats_by_pair["same", "same"],
    ) == ((4, 1), (4, None), (4, None))


def test_describe_handles_single_value_and_all_null_columns(spark):
    df = create_small_dataframe(spark, [(3, None)], "single int, blank int")
    assert row_multiset(describe(df, df.columns)) == row_multiset(
        [("blank", 0, *[None] * 7), ("single", 1, 3, None, *[3] * 5)]
    )


def test_histogram_bin_edges(spark):
    histogram_df = histogram(make_numbers_df(spark, [0, 1, 4, 4, None]), "number", 4)
    assert sorted(histogram_df.collect()) == [
        (0, 0, 1, 1, 0.25),
        (1, 1, 2, 1, 0.25),
        (2, 2, 3, 0, 0),
        (3, 3, 4, 2, 0.5),
    ]
    assert sorted(histogram(make_numbers_df(spark, [5, 5]), "number", 2).collect()) == [
        (0, 4.5, 5, 0, 0),
        (1, 5, 5.5, 2, 2),
    ]
    assert histogram(make_numbers_df(spark, []), "number", 2).collect() == []


def test_value_at_frequency_threshold_is_not_rare(spark):
    cities_df = create_small_dataframe(
        spark, zip(["A"] * 7 + ["B"] * 6 + [""] * 40 + [None] * 47), "city string"
    )
    bucketed_df = bucket_rare_values(cities_df, {"city": "bucket"}, share=0.07)
    assert dict(bucketed_df.collect()) == {
        "A": "A",
        "B": "Other",
        "": "Other",
        None: None,
    }
