from functools import reduce
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from bidlane.llm.mixing import (
    bounded_knapsack,
    assign_cyclic_weights,
    compute_document_sizes,
    fit_budget,
    mix_sources,
)
from bidlane.llm.queries import read_corpus_table, source_mix
from bidlane.operators.windows import SKEW_THRESHOLD_SETTING
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset, to_pandas
from tests.llm.corpus import with_clashing_columns


@pytest.mark.parametrize("seed", range(30))
def test_knapsack_minimizes_distance_to_budget(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(5, 60, 3)
    counts = rng.integers(0, 7, 3)
    budget = int(rng.integers(0, 300))
    subset_sums = [
        lengths @ selection
        for selection in product(*(range(count + 1) for count in counts))
    ]
    selected_counts = bounded_knapsack(lengths, counts, budget, rng)
    assert (selected_counts <= counts).all() and lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    lengths = np.array([*range(40, 2000, 7), 30_000_000])
    counts = np.array([10**7] * 280 + [1])
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    assert selected_counts[:-1] / counts[:-1] == pytest.approx(1 / 3, abs=1e-3)


def test_caps_targets_at_three_epochs_and_handles_edge_cases(spark):
    rows = [(1, "B", "a\tb"), (2, "a", "a\N{NO-BREAK SPACE}b c\x0bd e f")]
    rows += [*[(3, "b", "x " * 10)] * 4, (None, None, "x " * 13)]
    rows += [(4, "b", None), (5, "é", " \n")]
    sizes_df = compute_document_sizes(
        with_clashing_columns(
            create_small_dataframe(
                spark, rows, "doc_id long, source string, text string"
            )
        )
    )
    weights_df = assign_cyclic_weights(sizes_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    mix_by_source = mix_sources(with_clashing_columns(sizes_df), weights_df).groupBy(
        "source", "source_size", F.round("target", 9)
    )
    assert mix_by_source.agg(sort_array(collect_list("copies"))).orderBy(
        "source"
    ).collect() == [
        (None, 13, 26, [2]),
        ("B", 2, 6, [3]),
        ("a", 5, 15, [3]),
        ("b", 40, 13, [0, 0, 0, 0, 1]),
        ("é", 0, 0, [0]),
    ]
    single_source_df = mix_sources(sizes_df, weights_df.where("source = 'a'"))
    assert single_source_df.where("copies > 0").select(
        "doc_id", "copies"
    ).collect() == [(2, 3)]
    assert (
        mix_sources(
            sizes_df.limit(0), assign_cyclic_weights(sizes_df.limit(0), (1,))
        ).collect()
        == []
    )


def test_sampling_depends_on_seed_but_not_on_query_plan(spark, configure):
    sizes_df = spark.range(900).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "if(id % 3 = 0, id, 7) AS size"
    )
    weights_df = assign_cyclic_weights(sizes_df, (5, 2))
    baseline = row_multiset(mix_sources(sizes_df, weights_df))
    assert row_multiset(mix_sources(sizes_df, weights_df, seed=1)) != baseline
    configure({SKEW_THRESHOLD_SETTING: 50})
    assert row_multiset(mix_sources(sizes_df.repartition(5), weights_df)) == baseline


def test_generated_sources_meet_their_targets(spark, medium_data):
    mixed = to_pandas(source_mix(spark, medium_data))
    docs = to_pandas(read_corpus_table(spark, medium_data, "documents"))
    assert dict(zip(mixed.doc_id, mixed["size"])) == dict(
        zip(docs.doc_id, docs.text.str.split().str.len())
    )
    mix_by_source = mixed.groupby("source")
    for _, group in mix_by_source:
        epochs, remainder = divmod(round(group.target.iloc[0]), group["size"].sum())
        subset_sums = reduce(
            lambda acc, size: acc | {subtotal + size for subtotal in acc},
            group["size"],
            {0},
        )
        assert group.taken.sum() == epochs * group["size"].sum() + min(
            subset_sums, key=lambda total: (abs(total - remainder), total)
        )
    assert mix_by_source.target.first().sum() == pytest.approx(mixed["size"].sum())
    assert (mixed.taken <= 3 * mixed["size"]).all()
