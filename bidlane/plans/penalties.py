"""Jobs that tune the regularization strength of the linear rate models."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bidlane.models.cost import delivered_pools, delivered_quotes
from bidlane.models.encoding import Encoding
from bidlane.models.parallel import run_in_parallel
from bidlane.models.penalty_paths import Moments, compute_moments_by_split
from bidlane.models.selection import ranking
from bidlane.models.tasks import POOLED_RATE, QUOTE_RATE
from bidlane.operators.cleaning import COST_COLUMNS
from bidlane.operators.lines import LINE_KEY
from bidlane.operators.sampling import fold_number, get_training_set, with_holdout
from bidlane.plans.baselines import SEGMENT_INPUTS, SEGMENT_TASKS, split_lines_by_mode
from bidlane.plans.costs import COST_MODEL_SEED
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import create_small_dataframe

SWEEP_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 20.0, 30.0, 40.0)
QUOTE_RATE_ALPHAS = {
    "ridge": tuple(tenths / 10 for tenths in range(340, 360)),
    "lasso": tuple(hundredths / 100 for hundredths in range(20, 30)),
}
POOLED_RATE_ALPHAS = {
    "lasso": {"tuned": 0.21, "default": 1.0},
    "ridge": {"default": 1.0, "tuned": 2.88},
}

_SOLVERS = {"lasso": Moments.lasso, "ridge": Moments.ridge}


def tune_quote_rate_penalty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alphas: Mapping[str, Sequence[float]] = QUOTE_RATE_ALPHAS,
    folds: int = 8,
) -> DataFrame:
    """Compute the cross-validated R-squared of the quote-rate model for each ridge and lasso alpha.

    Each model is then refitted on the full training set with its best alpha, and its holdout MSE is written to
    `quote_rate_holdout`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    quotes = delivered_quotes(warehouse.cost_lines(*COST_COLUMNS))
    lines = with_holdout(quotes, LINE_KEY, COST_MODEL_SEED)
    encoding = Encoding.fit(get_training_set(lines), QUOTE_RATE.features)
    split_id = when(col("is_test"), folds).otherwise(fold_number(folds))
    *fold_moments, test = compute_moments_by_split(
        lines, encoding, QUOTE_RATE.label, split_id, folds + 1
    )
    train = reduce(operator.add, fold_moments)

    rows, holdout_rows = [], []
    for model, candidates in alphas.items():
        solve = _SOLVERS[model]
        scores = np.ma.masked_invalid(
            [fold.r2(solve(train - fold, candidates)) for fold in fold_moments]
        )
        cv_r2 = dict(zip(candidates, scores.mean(axis=0).tolist()))
        best_alpha = ranking(cv_r2, highest_first=True)[0]
        line_count = train.rows + test.rows
        rows += [
            (model, i, alpha, line_count, cv_r2[alpha], alpha == best_alpha)
            for i, alpha in enumerate(candidates)
        ]
        holdout_rows.append(
            (
                model,
                best_alpha,
                test.rows,
                *_nan_to_none(test.mse(solve(train, [best_alpha]))),
            )
        )

    warehouse.report(
        "quote_rate_holdout",
        holdout_rows,
        "model string, alpha double, test_lines bigint, test_mse double",
    )
    schema = "model string, alpha_no int, alpha double, line_count bigint, cv_r2 double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def compare_pooled_rate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare ridge and lasso pooled-rate models at their default and tuned alphas on a single 30% holdout.

    The best model has the lowest holdout MSE. Ties are broken in favour of lasso, then the lower alpha.
    """
    pools = delivered_pools(
        Warehouse(spark, data_dir, output_dir).cost_lines(*COST_COLUMNS)
    )
    lines = with_holdout(pools, LINE_KEY, COST_MODEL_SEED)
    encoding = Encoding.fit(get_training_set(lines), POOLED_RATE.features)
    train, test = compute_moments_by_split(
        lines, encoding, POOLED_RATE.label, col("is_test").cast("int"), 2
    )

    configs = [
        (model, *setting)
        for model, alphas in POOLED_RATE_ALPHAS.items()
        for setting in alphas.items()
    ]
    coefs = np.vstack([_SOLVERS[model](train, [alpha]) for model, _, alpha in configs])
    train_mse, test_mse = (
        dict(zip(configs, _nan_to_none(split.mse(coefs)))) for split in (train, test)
    )
    (baseline_mse,), best = (
        _nan_to_none(test.mse(train.baseline())),
        ranking(test_mse)[0],
    )
    counts = (train.rows + test.rows, test.rows)
    return create_small_dataframe(
        spark,
        [
            (
                *config,
                *counts,
                train_mse[config],
                test_mse[config],
                baseline_mse,
                config == best,
            )
            for config in configs
        ],
        "model string, setting string, alpha double, line_count bigint, test_lines bigint, "
        "train_mse double, test_mse double, baseline_mse double, is_best boolean",
    )


def regularization_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alphas: Sequence[float] = SWEEP_ALPHAS,
) -> DataFrame:
    """Compute the holdout MSE of ridge and lasso at each alpha, for the full and shared truckload segments."""
    segments = split_lines_by_mode(
        Warehouse(spark, data_dir, output_dir).kept_lines(*SEGMENT_INPUTS)
    )

    def sweep_segment(segment: str) -> list[tuple]:
        lines = segments[segment]
        task = SEGMENT_TASKS[segment]
        encoding = Encoding.fit(get_training_set(lines), task.features)
        train, test = compute_moments_by_split(
            lines, encoding, task.label, col("is_test").cast("int"), 2
        )
        errors = {
            (model, i, alphas[i]): mse
            for model, solve in _SOLVERS.items()
            for i, mse in enumerate(_nan_to_none(test.mse(solve(train, alphas))))
        }
        (baseline_mse,) = _nan_to_none(test.mse(train.baseline()))
        best = ranking(errors)[0]
        return [
            (segment, *key, train.rows + test.rows, mse, baseline_mse, key == best)
            for key, mse in errors.items()
        ]

    ftl_rows, ptl_rows = run_in_parallel(spark, sweep_segment, segments)
    return create_small_dataframe(
        spark,
        ftl_rows + ptl_rows,
        "segment string, model string, alpha_no int, alpha double, line_count bigint, "
        "test_mse double, baseline_mse double, is_best boolean",
    )


def _nan_to_none(scores: np.ndarray) -> list[float | None]:
    """Replace non-finite scores, which occur when there are no rows to evaluate, with None."""
    return np.ma.masked_invalid(scores).tolist()
