"""Test encodings, learners and hyperparameter searches on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import col, expr, lit

from bidlane.models import penalty_paths
from bidlane.models.encoding import Encoding, Features
from bidlane.models.learners import (
    BoostedClassifier,
    Lasso,
    Logistic,
    Ridge,
    DecisionTree,
    fit_with_convergence_check,
)
from bidlane.models.penalty_paths import compute_moments_by_split
from bidlane.models.predictor import Output, Predictor, Task, score_predictors
from bidlane.models.regions import Regions, find_elbow, fit_regions
from bidlane.sources.schemas import MissingColumnsError
from bidlane.sources.scratch import create_small_dataframe
from tests.brute_force import design_matrix, fitted_values, lasso_weights, ridge_weights
from tests.comparison import assert_same_rows, mse, to_pandas

FEATURES = Features(
    scaled=("size", "noise", "same"), ordinal=("week",), one_hot=("city",)
)
PRICE_TASK = Task("price", FEATURES, Ridge(), Output("guess"))
BIDS_TASK = Task(
    "bids", FEATURES, DecisionTree(max_depth=4, min_leaf_lines=2), Output("guess")
)
IS_EXPENSIVE_TASK = Task(
    "is_dear",
    FEATURES,
    BoostedClassifier(trees=3, max_depth=2),
    Output("guess", probability="chance"),
)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(11), 400
    pdf = pd.DataFrame(
        {"size": rng.uniform(-80, 50, num_rows), "noise": rng.normal(size=num_rows)}
    )
    pdf = pdf.assign(
        same=3.0,
        week=rng.choice([2, 10, 53], num_rows),
        city=rng.choice(["A", "B", None], num_rows),
    )
    price = 500 + 4 * pdf["size"] + 90 * (pdf.city == "A") + rng.normal(0, 40, num_rows)
    return pdf.assign(
        id=pdf.index,
        price=price,
        bids=(price // 200 * 1000).astype(int),
        is_dear=(price > 500) * 1,
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table)).coalesce(2)


def test_scales_and_ordinal_codes_come_from_training_data(spark):
    schema = "size double, zero double, week int"
    train_df = create_small_dataframe(spark, [(-4, 0, 10), (2, 0, 2)], schema)
    encoding = Encoding.fit(
        train_df, Features(scaled=("size", "zero"), ordinal=("week",))
    )
    test_df = create_small_dataframe(spark, [(8, 3, 2), (1, 0, 10), (1, 0, 7)], schema)
    vectors = [list(row.features) for row in encoding.transform(test_df).collect()]
    assert vectors == [[2, 3, 0], [0.25, 0, 1], [0.25, 0, -1]]
    with pytest.raises(Exception, match="week was not seen in training"):
        encoding.transform(test_df, fail_on_unseen=True).collect()


@pytest.mark.parametrize("categories", [29, 30, 31])
def test_rare_categories_share_last_slot_and_unseen_categories_encode_as_zeros(
    spark, categories
):
    cities = [None, *(f"c{i:02}" for i in range(1, categories))]
    encoding = Encoding.fit(
        create_small_dataframe(spark, zip([None, *cities]), "city string"),
        Features(one_hot=("city",)),
    )
    encoded_df = encoding.transform(
        create_small_dataframe(spark, zip([*cities, "unseen"]), "city string")
    )
    vectors, positions = zip(
        *encoding.with_hot_positions(encoded_df, "ones")
        .select("features", "ones")
        .collect()
    )
    slots = [min(rank, 29) for rank in range(categories)]
    assert list(positions) == [*([slot] for slot in slots), []]
    assert [list(np.flatnonzero(vector.toArray())) for vector in vectors] == list(
        positions
    )
    assert {len(vector) for vector in vectors} == {min(categories, 30)}


def test_encoding_supports_high_cardinality_columns(spark, folder):
    train_df = spark.range(200_000).selectExpr(
        "format_string('c%06d', id) AS city", "id * 2 AS week"
    )
    Encoding.fit(train_df, Features(ordinal=("week",), one_hot=("city",))).save(folder)
    encoding = Encoding.load(folder)
    test_df = create_small_dataframe(
        spark,
        [("c000003", 6), ("c199999", 399_998), ("unseen", 399_997)],
        "city string, week long",
    )
    vectors = {
        row.city: row.features.toArray()
        for row in encoding.transform(test_df).collect()
    }
    codes = {
        city: (vector[0], list(np.flatnonzero(vector[1:])))
        for city, vector in vectors.items()
    }
    assert codes == {
        "c000003": (3, [3]),
        "c199999": (199_999, [29]),
        "unseen": (-1, []),
    }
    assert (
        len(encoding.vocabularies["city"]) < 100
        and encoding.slots().where("slot = 29").count() == 200_000 - 29
    )


def test_predictors_share_lookup_join_and_distinguish_rare_from_unseen_values_per_model(
    spark,
):
    lines_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "id", "concat('c', id) AS city", "id % 7 * 1d AS rate"
    )
    tasks = [
        Task(
            "rate",
            Features(scaled=("id",), one_hot=("city",)),
            Ridge(alpha=1),
            Output(name),
        )
        for name in "ab"
    ]
    predictors = [
        task.fit(lines_df.where(predicate))
        for task, predicate in zip(tasks, ["id < 100", "id BETWEEN 70 AND 180"])
    ]
    combined_df = score_predictors(predictors, lines_df)
    sequential_df = predictors[1].score(predictors[0].score(lines_df))
    assert combined_df.columns == sequential_df.columns and sorted(
        combined_df.collect()
    ) == sorted(sequential_df.collect())
    join_counts = [
        str(df._jdf.queryExecution().optimizedPlan()).count("Join ")
        for df in (combined_df, sequential_df)
    ]
    assert join_counts == [1, 2]


def test_solvers_log_convergence_warnings(rows, monkeypatch, caplog):
    fit_with_convergence_check(
        LinearSVC(maxIter=2), IS_EXPENSIVE_TASK.encode(rows, Logistic())[1]
    )
    monkeypatch.setattr(penalty_paths, "_LASSO_MAX_STEPS", 1)
    compute_moments_by_split(rows, Encoding.fit(rows, FEATURES), "price", lit(0), 1)[
        0
    ].lasso([0.01])
    assert (
        "LinearSVC has not converged" in caplog.text
        and "lasso path has not converged" in caplog.text
    )


@pytest.mark.parametrize(
    "learner, solve, margin",
    [(Ridge(7), ridge_weights, 1e-8), (Lasso(3), lasso_weights, 0.01)],
)
def test_linear_models_match_reference_solvers(rows, table, learner, solve, margin):
    matrix = design_matrix(table, FEATURES)
    price = table.price.to_numpy()
    expected = solve(matrix, price, learner.alpha)
    predictor = PRICE_TASK.fit(rows, learner)
    assert predictor.weights() == pytest.approx(expected, abs=margin)
    predictions = to_pandas(predictor.score(rows)).guess
    assert list(predictions) == pytest.approx(
        fitted_values(matrix, price, expected), abs=0.02
    )


def test_regularization_paths_match_row_level_fits(rows, table):
    matrix = design_matrix(table, FEATURES)
    price = table.price.to_numpy()
    is_train = table.id % 2 == 0
    train_moments, test_moments, empty_moments = compute_moments_by_split(
        rows, Encoding.fit(rows, FEATURES), "price", col("id") % 2, 3
    )
    alphas = [0.01, 3, 500]
    for fits, solve in (
        (train_moments.ridge(alphas), ridge_weights),
        (train_moments.lasso(alphas), lasso_weights),
    ):
        weights_per_alpha = [
            solve(matrix[is_train], price[is_train], alpha) for alpha in alphas
        ]
        centred = matrix[~is_train] - matrix[is_train].mean(axis=0)
        expected_mse = np.array(
            [
                mse(price[~is_train], price[is_train].mean() + centred @ weights)
                for weights in weights_per_alpha
            ]
        )
        assert test_moments.mse(fits) == pytest.approx(expected_mse)
        assert test_moments.r2(fits) == pytest.approx(
            1 - expected_mse / price[~is_train].var()
        )
        assert np.isnan(empty_moments.mse(fits)).all()


def test_logistic_fit_has_near_zero_gradient(rows, table):
    predictor = IS_EXPENSIVE_TASK.fit(rows, Logistic())
    residuals = to_pandas(predictor.score(rows)).chance - table.is_dear
    gradient = (
        residuals @ design_matrix(table, FEATURES)
        + predictor.model.stages[0].coefficients.toArray()
    )
    assert np.abs([*gradient, residuals.sum()]).max() < 0.05


def test_tree_predicts_training_labels_regardless_of_magnitude(rows, table):
    predictor = BIDS_TASK.fit(rows)
    predictions = to_pandas(predictor.score(rows)).guess
    assert (
        set(predictions) <= set(table.bids)
        and (predictions == table.bids).mean() > 0.75
    )
    importances = predictor.importances()
    assert next(iter(importances)) == "size" and sum(
        importances.values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("label", ["is_dear", "1 - is_dear"])
def test_tree_scores_positive_class_regardless_of_majority_label(rows, label):
    relabelled_df = rows.withColumn("is_dear", expr(label))
    scored = to_pandas(
        IS_EXPENSIVE_TASK.fit(relabelled_df, DecisionTree()).score(relabelled_df)
    )
    assert (scored.guess == scored.is_dear).mean() > 0.85


@pytest.mark.parametrize(
    "task", [PRICE_TASK, BIDS_TASK, IS_EXPENSIVE_TASK], ids=lambda task: task.label
)
def test_save_and_load_preserve_predictions(rows, folder, task):
    predictor = task.fit(rows)
    predictor.save(folder)
    assert_same_rows(
        Predictor.load(folder).score(rows), predictor.score(rows), tolerance=0
    )


def test_single_class_or_empty_training_data_gives_constant_predictions(rows):
    assert set(
        IS_EXPENSIVE_TASK.fit(rows.where("is_dear = 1"))
        .score(rows)
        .select("chance", "guess")
        .collect()
    ) == {(1, 1)}
    assert set(PRICE_TASK.fit(rows.limit(0)).score(rows).select("guess").collect()) == {
        (0,)
    }


def test_scoring_preserves_input_columns(rows):
    input_df = rows.withColumns({"prediction": lit("own"), "probability": lit("own")})
    scored_df = IS_EXPENSIVE_TASK.fit(rows).score(input_df)
    assert scored_df.columns == [*input_df.columns, "chance", "guess"]
    assert_same_rows(scored_df.select(input_df.columns), input_df)


def test_error_lists_missing_feature_and_label_columns(rows):
    with pytest.raises(MissingColumnsError, match="city, price, size"):
        PRICE_TASK.fit(rows.drop("size", "city", "price"))


def test_regions_recover_separated_clusters_with_weighted_centroids(spark):
    points = [
        (1000.0 * cluster + offset, 0.0, weight)
        for cluster in range(3)
        for offset, weight in ((0, 3), (4, 1))
    ]
    fits = fit_regions(
        create_small_dataframe(spark, points, "x double, y double, point_count bigint"),
        [1, 3, 10],
    )
    assert np.ravel(fits[3].centers) == pytest.approx(
        [1, 0, 1001, 0, 2001, 0]
    ) and fits[3].cost == pytest.approx(36)
    assert fits[1].centers == [[1001, 0]]
    assert fits[10] == Regions([[x, y] for x, y, _ in points], 0)
    schema = (
        "origin_x double, origin_y double, destination_x double, destination_y double"
    )
    unseen_df = create_small_dataframe(spark, [(1900, 50, 700, -50)], schema)
    assert (
        fits[3].attach(unseen_df).first()[4:],
        fits[1].attach(unseen_df).first()[4:],
    ) == ((2, 1, 21), (0, 0, 0))


def test_elbow_is_point_farthest_below_chord():
    assert find_elbow({2: 100, 3: 60, 4: 15, 5: 10}) == 4
    assert find_elbow({2: 0, 3: 0, 4: 0}) == 2
