"""Test single-pass binning and joint histograms against naive implementations, using synthetic rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bidlane.models.learners import DecisionTree
from bidlane.models.trees.binning import BLOCK_ROWS_SETTING, Bins, fit_bins
from bidlane.models.trees.coding import bin_and_store
from bidlane.models.trees.columns import (
    Classes,
    Residuals,
    column_block,
    read_columns,
    store_columns,
    aggregate_histograms,
)
from bidlane.models.trees.nodes import BinaryTree
from bidlane.models.trees.shallow import fit_class_tree


def count_binned_rows(blocks) -> Counter:
    decoded_blocks = read_columns(blocks.toArrow().to_batches())
    return Counter(
        row for columns, labels in decoded_blocks for row in zip(*columns, labels)
    )


def test_single_pass_binning_matches_two_pass(spark, configure):
    rng, n_rows = np.random.default_rng(3), 2_000
    special_values = rng.choice([-np.inf, -0.0, 0.0, 0.1, np.inf, np.nan], n_rows)
    values = np.float32(
        [
            rng.normal(size=n_rows),
            np.arange(n_rows) % 256,
            np.full(n_rows, 7),
            special_values,
        ]
    ).T
    df = spark.createDataFrame(
        pa.table({"values": list(values), "label": rng.normal(size=n_rows)})
    ).coalesce(2)
    configure(
        {BLOCK_ROWS_SETTING: 600, "spark.sql.execution.arrow.maxRecordsPerBatch": 200}
    )
    bins, blocks = bin_and_store(df, 16)
    assert repr(bins) == repr(fit_bins(df, 16))
    assert count_binned_rows(blocks) == count_binned_rows(store_columns(df, bins))


def test_tree_training_computes_features_once(spark, written_plans):
    train_df = spark.range(200).selectExpr(
        "array(float(cbrt(id))) AS features", "double(id < 50) AS label"
    )
    fit_class_tree(DecisionTree(max_depth=1), train_df)
    assert (
        sum(
            "cbrt(" in plan.lower()
            for plan in written_plans().split("== Physical Plan ==")
        )
        == 1
    )


@pytest.mark.parametrize(
    "sizes", [[1], [64], [64, 2, 1, 7, 256, 3], [1] * 70 + [2] * 40]
)
@pytest.mark.parametrize(
    "target",
    [Classes(np.arange(3.0)), Residuals([], False)],
    ids=["classes", "residuals"],
)
def test_joint_histograms_match_per_feature_sums(sizes, target):
    rng = np.random.default_rng(4)
    tree = BinaryTree.leaf()
    columns = np.uint8([rng.integers(size, size=900) for size in sizes])
    labels = rng.integers(3, size=900) * 1.0
    leaves, (groups, values) = tree.split(np.arange(1), 0, 20, 1), target.entries(
        columns, labels
    )
    expected = np.zeros((2, target.groups, sum(sizes)), complex)
    for offset, feature_bins in zip(np.cumsum([0, *sizes]), columns):
        np.add.at(
            expected, ((columns[0] > 20) * 1, groups * 1, offset + feature_bins), values
        )
    bins = Bins([list(range(size - 1)) for size in sizes])
    blocks = [column_block(columns, labels)] * 2
    assert np.array_equal(
        aggregate_histograms(blocks, bins, target, tree, leaves), 2 * expected
    )
