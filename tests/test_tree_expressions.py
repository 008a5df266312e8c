"""Compare column-expression scoring of small trees with traversal over binned features, on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from bidlane.models.encoding import Features
from bidlane.models.large_fits import CACHED_ROWS_SETTING
from bidlane.models.learners import BoostedClassifier, BoostedRegressor, DecisionTree
from bidlane.models.predictor import Output, Task
from bidlane.models.trees import expressions
from bidlane.models.trees.binning import Bins
from bidlane.models.trees.nodes import BinaryTree
from tests.comparison import assert_same_rows

FEATURES = Features(scaled=("size",), one_hot=("city",), max_slots=3)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    size = rng.normal(0, 3, 600)
    city = rng.choice(list("ABCDE"), 600)
    price = 500 + 20 * size + 200 * (city == "A")
    columns = {
        "id": np.arange(600),
        "size": size,
        "city": city,
        "price": price,
        "is_dear": (price > 540) * 1,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


@pytest.mark.parametrize(
    "task",
    [
        Task(
            "price", FEATURES, BoostedRegressor(trees=2, max_depth=2), Output("guess")
        ),
        Task(
            "is_dear",
            FEATURES,
            BoostedClassifier(trees=2, max_depth=2),
            Output("guess", "chance"),
        ),
        Task("is_dear", FEATURES, DecisionTree(max_depth=3), Output("guess", "chance")),
    ],
    ids=lambda task: type(task.learner).__name__,
)
def test_small_trees_score_identically_without_python_udfs(
    rows, configure, monkeypatch, capsys, task
):
    configure({CACHED_ROWS_SETTING: 10})
    predictor = task.fit(rows.filter("city != 'E'"))
    scored_df = predictor.score(rows)
    scored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    monkeypatch.setattr(expressions, "_MOST_NODES", 0)
    assert_same_rows(scored_df, predictor.score(rows), tolerance=0)


def test_split_conditions_match_binning_for_float_edge_cases(spark):
    values = [-np.inf, -1e300, -0.0, 0.0, 0.1, 0.0999999, 1e300, np.inf, np.nan]
    bins = Bins([np.float32([0.0, 0.1, np.inf, np.nan]).tolist()])
    trees = [BinaryTree.leaf() for _ in bins.thresholds[0]]
    for threshold_index, tree in enumerate(trees):
        tree.split(np.arange(1), 0, threshold_index, 1)
    with np.errstate(over="ignore"):
        binned = bins.of(pa.array(list(np.float32(values)[:, None])))
    leaf_exprs = (
        expressions.build_leaf_expression(tree, bins, ["x"], range(3)) for tree in trees
    )
    leaf_ids = (
        spark.createDataFrame(pa.table({"x": values})).select(*leaf_exprs).collect()
    )
    assert np.transpose(leaf_ids).tolist() == [
        tree.reach(binned).tolist() for tree in trees
    ]


def test_large_tree_fit_builds_single_precision_arrays(rows, configure, written_plans):
    configure({CACHED_ROWS_SETTING: 10})
    Task(
        "price", FEATURES, BoostedRegressor(trees=1, max_depth=1), Output("guess")
    ).fit(rows)
    plans = written_plans()
    assert "MapInArrow" in plans and "as array<float>" not in plans
