"""Test the reuse of bins and splits across a tree hyperparameter search on synthetic data."""

import numpy as np
import pytest

from bidlane.models.trees import deep_tree
from bidlane.models.trees.binning import BLOCK_ROWS_SETTING
from bidlane.models.trees.deep_tree import DeepTree, evaluate_pruned_trees
from bidlane.sources.scratch import create_small_dataframe

_rng = np.random.default_rng(8)
# The last 300 rows have identical features, so no split can separate them.
BINNED_FEATURES = np.vstack(
    [_rng.integers(0, [12, 9, 2], (400, 3)), np.tile([6, 4, 1], (300, 1))]
).astype(np.uint8)
LABELS = (
    BINNED_FEATURES[:, 0] // 4 + _rng.integers(0, 3, len(BINNED_FEATURES))
).astype(float)


def test_reusing_splits_from_finer_tree_produces_identical_nodes():
    finer_tree = None
    for min_leaf_size in (1, 2, 5, 10):
        growth = DeepTree(min_leaf_lines=min_leaf_size).growth
        finer_tree = growth.grow(BINNED_FEATURES, LABELS, finer=finer_tree)
        assert (
            finer_tree.nodes.tobytes()
            == growth.grow(BINNED_FEATURES, LABELS).nodes.tobytes()
        )


@pytest.mark.parametrize("block_rows", [100, 1_000])
def test_search_fits_bins_once_and_matches_independently_trained_trees(
    spark, configure, monkeypatch, block_rows
):
    configure({BLOCK_ROWS_SETTING: block_rows})
    fit_bins_calls = []
    original_fit_bins = deep_tree.fit_bins
    monkeypatch.setattr(
        deep_tree,
        "fit_bins",
        lambda df: fit_bins_calls.append(1) or original_fit_bins(df),
    )
    rows = list(zip(BINNED_FEATURES.astype(float).tolist(), LABELS.tolist()))
    train_test_dfs = (
        create_small_dataframe(
            spark, rows[offset::2], "features array<double>, label double"
        ).coalesce(2)
        for offset in (0, 1)
    )
    accuracies = evaluate_pruned_trees(
        *train_test_dfs,
        DeepTree(),
        [2, 3, 30],
        [(1, 2), (4, 2), (40, 2), (40, 25), (40, 200)],
    )
    assert len(fit_bins_calls) == 1 and len(accuracies) == 15
    for candidate, accuracy in accuracies.items():
        assert accuracy == np.mean(
            candidate.growth.grow(BINNED_FEATURES[::2], LABELS[::2]).predict(
                BINNED_FEATURES[1::2]
            )
            == LABELS[1::2]
        )
