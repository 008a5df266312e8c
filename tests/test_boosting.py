"""Tests for regularised boosting on synthetic data: split search, brute-force parity, multi-block fits and resuming."""

from collections import Counter
from dataclasses import replace
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from bidlane.models.encoding import Features
from bidlane.models.predictor import Output, Predictor, Task
from bidlane.models.trees import blocks, boosting
from bidlane.models.trees.binning import BLOCK_ROWS_SETTING, fit_bins
from bidlane.models.trees.boosting import PenalisedClassifier, PenalisedRegressor
from bidlane.models.trees.newton import NO_PARENT
from bidlane.sources.scratch import rolling_table, create_small_dataframe
from bidlane.sources.stored import StoredTable
from tests.comparison import to_pandas
from tests.plain_trees import boosted_margins

COLUMNS = ("size", "noise", "week", "same")
PRICE_TASK = Task(
    "price",
    Features(plain=COLUMNS),
    PenalisedRegressor(trees=5, max_depth=3, l1=30, l2=2),
    Output("guess"),
)
IS_EXPENSIVE_TASK = Task(
    "is_dear",
    PRICE_TASK.features,
    PenalisedClassifier(trees=5, max_depth=3, l1=0.5),
    Output("guess", "chance"),
)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(5), 200
    pdf = pd.DataFrame(
        {
            "size": rng.uniform(-80, 50, num_rows),
            "noise": rng.normal(size=num_rows),
            "same": 3.0,
        }
    )
    pdf = pdf.assign(id=pdf.index, week=rng.choice([2, 10, 53], num_rows))
    price = (
        500
        + 4 * pdf["size"].abs()
        + 90 * (pdf.week == 10)
        + rng.normal(0, 60, num_rows)
    )
    return pdf.assign(price=price, is_dear=(price > 700) * 1)


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table)).coalesce(2)


def answers(predictor: Predictor, df, column: str = "guess") -> list[float]:
    return [
        value
        for _, value in sorted(
            predictor.score(df).select("id", column).distinct().collect()
        )
    ]


def nodes(predictor: Predictor) -> list[list[tuple]]:
    return [tree.nodes.tolist() for tree in predictor.model.stages[0].trees]


@pytest.mark.parametrize(
    "l1, l2, feature, expected",
    [
        # The gain is 49 + 49/7 = 56 for splitting off the first row, and 100/4 + 100/4 = 50 for an even split.
        (0, 0, "is_first", [7] + [-1] * 7),
        # With L2 regularisation, the gains are 49/3 + 49/9 = 21.8 and 100/6 + 100/6 = 33.3.
        (0, 2, "is_early", [10 / 6] * 4 + [-10 / 6] * 4),
        # With L1 regularisation, the gains are 16 + 16/7 = 18.3 and 49/4 + 49/4 = 24.5.
        (3, 0, "is_early", [7 / 4] * 4 + [-7 / 4] * 4),
        (10, 0, None, [0] * 8),
    ],
)
def test_regularisation_changes_best_split(spark, l1, l2, feature, expected):
    prices = [7, 1, 1, 1, -2.5, -2.5, -2.5, -2.5]
    df = create_small_dataframe(spark, enumerate(prices), "id int, price double")
    df = df.selectExpr("*", "int(id < 1) AS is_first", "int(id < 4) AS is_early")
    stump = PenalisedRegressor(trees=1, max_depth=1, l1=l1, l2=l2, learning_rate=1)
    predictor = Task(
        "price", Features(plain=("is_first", "is_early")), stump, Output("guess")
    ).fit(df)
    assert answers(predictor, df) == pytest.approx(expected)
    assert (
        predictor.importances()[feature] == 1
        if feature
        else predictor.model.stages[0].trees[0].depth == 0
    )


def test_saved_classifier_applies_weighted_newton_step(spark, folder):
    labels = [(0, int(i < 1)) for i in range(4)] + [(1, int(i < 3)) for i in range(4)]
    df = create_small_dataframe(spark, labels, "id int, is_dear int")
    learner = PenalisedClassifier(
        trees=1, max_depth=1, l2=1, learning_rate=1, positive_weight=3
    )
    Task("is_dear", Features(plain=("id",)), learner, IS_EXPENSIVE_TASK.output).fit(
        df
    ).save(folder)
    # The initial probability is 3/4 for all rows. The total sample weight is 6 for id 0 and 10 for id 1.
    margins = [log(3) - 1.5 / (6 * 3 / 16 + 1), log(3) + 1.5 / (10 * 3 / 16 + 1)]
    assert answers(Predictor.load(folder), df, "chance") == pytest.approx(
        [1 / (1 + exp(-margin)) for margin in margins]
    )


@pytest.mark.parametrize(
    "task", [PRICE_TASK, IS_EXPENSIVE_TASK], ids=lambda task: task.label
)
def test_each_round_matches_brute_force_for_single_and_multiple_blocks(
    rows, table, configure, task
):
    labels = table[task.label].to_numpy()
    margins = np.array(
        boosted_margins(table[list(COLUMNS)].to_numpy(), labels, task.learner)
    )
    expected = margins
    losses = (margins - labels) ** 2
    errors = (margins - labels) ** 2
    if task is IS_EXPENSIVE_TASK:
        expected = 1 / (1 + np.exp(-margins))
        losses = -np.log(np.where(labels, expected, 1 - expected))
        errors = (margins > 0) != labels

    single_block_fit = task.fit(rows)
    assert answers(
        single_block_fit, rows, task.output.probability or "guess"
    ) == pytest.approx(expected[-1], rel=1e-4)
    configure({BLOCK_ROWS_SETTING: 70})
    assert nodes(task.fit(rows.repartition(5))) == nodes(single_block_fit)
    curve = single_block_fit.model.stages[0].learning_curve(
        task.encode(rows, task.learner)[1]
    )
    assert np.allclose(
        curve, np.column_stack([losses.mean(axis=1), errors.mean(axis=1)]), rtol=1e-4
    )


@pytest.mark.parametrize("block_rows", [70, 1_000])
def test_interrupted_fit_resumes_to_same_model(
    rows, folder, configure, monkeypatch, stop_before_commit, block_rows
):
    learner = replace(PRICE_TASK.learner, trees=4, max_depth=2, save_every=2)
    expected_nodes = nodes(PRICE_TASK.fit(rows, learner))
    configure({BLOCK_ROWS_SETTING: block_rows})
    with stop_before_commit(1):
        PRICE_TASK.fit(rows, learner.resumable(folder.path))
    checkpoint = StoredTable(folder / folder.names()[0])
    assert checkpoint.read().count() == 2
    assert (
        nodes(PRICE_TASK.fit(rows.repartition(3), learner.resumable(folder.path)))
        == expected_nodes
    )
    assert (checkpoint.version(), checkpoint.read().count()) == (2, 4)

    for function_name in ("grow_within_block", "grow_across_blocks"):
        monkeypatch.setattr(
            boosting,
            function_name,
            lambda *_: pytest.fail("a finished round was fitted again"),
        )
    assert (
        nodes(PRICE_TASK.fit(rows, replace(learner, trees=3).resumable(folder.path)))
        == expected_nodes[:3]
    )


def test_checkpoint_is_not_reused_for_different_data_or_params(rows, folder):
    learner = replace(PRICE_TASK.learner, trees=1).resumable(folder.path)
    fit_args = [
        (rows, learner),
        (rows.where("id > 0"), learner),
        (rows, replace(learner, l2=50)),
    ]
    baseline, *variants = (nodes(PRICE_TASK.fit(*args)) for args in fit_args)
    assert baseline not in variants and len(folder.names()) == 3


def test_bins_follow_quantiles_and_isolate_frequent_value(spark):
    df = spark.range(1_000).selectExpr(
        "CAST(array(id, id % 3, 7, greatest(id, 599)) AS array<float>) AS values"
    )
    bins = fit_bins(df, max_bins=4)
    assert bins.thresholds == [[250, 500, 750], [1, 2], [], [600, 750]]
    unseen = pa.array([[-5, 1.5, 9, float("nan")]], pa.list_(pa.float32()))
    assert bins.of(unseen).tolist() == [[0, 1, 0, 2]]


def test_constant_label_or_feature_gives_constant_predictions(rows, table):
    single_class_fit = IS_EXPENSIVE_TASK.fit(rows.where("is_dear = 1"))
    assert set(answers(single_class_fit, rows, "chance")) == {1}
    encoded_df = IS_EXPENSIVE_TASK.encode(rows, IS_EXPENSIVE_TASK.learner)[1]
    assert np.isfinite(
        single_class_fit.model.stages[0].learning_curve(encoded_df)
    ).all()
    assert (
        single_class_fit.model.stages[0].learning_curve(encoded_df.limit(0))
        == [(None, None)] * 5
    )
    constant_feature_fit = replace(PRICE_TASK, features=Features(plain=("same",))).fit(
        rows
    )
    assert to_pandas(constant_feature_fit.score(rows)).guess.unique() == pytest.approx(
        [table.price.mean()]
    )


def test_multi_block_fit_builds_histograms_for_smaller_sibling_only(
    rows, configure, monkeypatch
):
    learner = replace(
        PRICE_TASK.learner, trees=1, max_depth=5, l1=0, min_leaf_weight=12
    )
    single_block_fit = PRICE_TASK.fit(rows, learner)
    (tree,) = single_block_fit.model.stages[0].trees
    splits = np.flatnonzero(tree["gain"])
    # Some branches terminate early, and their stored histograms must not be mistaken for parent histograms.
    assert tree["depth"][tree["gain"] == 0].min() < tree.depth

    aggregated_row_counts = Counter()
    original_histograms = blocks._histograms

    def histograms_spy(*args):
        for row in (histograms_df := original_histograms(*args)).collect():
            aggregated_row_counts[row.family] += np.frombuffer(row.histogram, complex)[
                0
            ].imag
        return histograms_df

    configure({BLOCK_ROWS_SETTING: 70})
    monkeypatch.setattr(blocks, "_histograms", histograms_spy)
    assert nodes(PRICE_TASK.fit(rows, learner)) == nodes(single_block_fit)
    smaller_weights = np.minimum(
        tree["weight"][tree["left"][splits]], tree["weight"][tree["left"][splits] + 1]
    )
    assert aggregated_row_counts == {
        NO_PARENT: 200,
        **dict(zip(splits, smaller_weights)),
    }


def test_rolling_table_retains_only_latest_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "bidlane.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    with rolling_table() as store:
        doubled_df = store(store(spark.range(3)).selectExpr("2 * id AS id"))
        assert (
            sorted(doubled_df.collect()) == [(0,), (2,), (4,)]
            and len(list(tmp_path.iterdir())) == 1
        )
    assert not list(tmp_path.iterdir())
