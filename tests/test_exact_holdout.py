"""Tests for the efficiency of the exact holdout split."""

from bidlane.operators import sampling


def test_exact_holdout_ranks_only_small_fraction_of_keys(spark, monkeypatch):
    ranked_dfs = []
    rank = sampling.with_global_position
    monkeypatch.setattr(
        sampling,
        "with_global_position",
        lambda *args: ranked_dfs.append(args[0]) or rank(*args),
    )
    df = spark.range(20_001)
    test_df = sampling.with_exact_holdout(df, ["id"]).filter("is_test")
    expected_df = df.orderBy(sampling.random_draw(["id"], sampling.SEED)).limit(6_001)
    assert {row.id for row in test_df.collect()} == {
        row.id for row in expected_df.collect()
    }
    assert ranked_dfs[0].count() < 100
