"""Gradient-boosted trees with L1 and L2 regularization of splits and leaves, and resumable training.

Each round fits one tree to the residuals of all previous trees, using every row.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from hashlib import sha256
from math import frexp, log
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, exp, stddev_pop, xxhash64

from bidlane.functions.columns import without_codegen
from bidlane.models.learners import LABEL, Learner
from bidlane.models.persistence import StoredModel
from bidlane.models.trees.binning import (
    MAX_BINS,
    Bins,
    block_rows,
    feature_values,
    fit_bins,
)
from bidlane.models.trees.blocks import (
    cached_blocks,
    grow_across_blocks,
    grow_within_block,
    pack_blocks,
    aggregate_totals_by_round,
)
from bidlane.models.trees.expressions import can_inline_trees, build_leaf_expression
from bidlane.models.trees.newton import (
    SplitCandidates,
    GrowthParams,
    LogisticLoss,
    Loss,
    SquaredLoss,
    quantize,
)
from bidlane.models.trees.nodes import (
    TREE_SCHEMA,
    BinaryTree,
    deserialize_trees,
    serialize_trees,
)
from bidlane.sources.folders import Folder
from bidlane.sources.stored import StoredTable

# Log-odds at which the probability rounds to 1 in double precision.
_SATURATED_MARGIN = 40.0


@dataclass(frozen=True)
class Examples:
    """Rows of `values` and `label`, with a `digest` that is independent of row order and partitioning."""

    rows: DataFrame
    count: int
    mean: float
    deviation: float
    digest: str

    @classmethod
    def of(cls, encoded_df: DataFrame) -> "Examples":
        df = encoded_df.select(feature_values(encoded_df), LABEL)
        hash_sum = F.sum(
            xxhash64("values", col(LABEL).cast("float")).cast("decimal(38, 0)")
        )
        count, mean, stddev, digest = df.agg(
            F.count("*"), avg(LABEL), stddev_pop(LABEL), hash_sum
        ).first()
        return cls(df, count, mean, stddev, f"{count}:{digest}")

    @property
    def fit_one_block(self) -> bool:
        return self.count <= block_rows(self.rows.sparkSession)


class Ensemble(StoredModel):
    """Boosted tree model that adds `prediction`, plus `probability` if the margin is the log-odds of a 0/1 label.

    The trees are shipped to every task. Their size is bounded by the hyperparameters, regardless of training set size.
    """

    takes_arrays = True

    def __init__(
        self, bins: Bins, start: float, trees: Sequence[BinaryTree], is_log_odds: bool
    ):
        super().__init__()
        self.bins = bins
        self.start = start
        self.trees = list(trees)
        self.is_log_odds = is_log_odds

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total gain. Named to match MLlib's tree models."""
        gains = sum(
            np.bincount(tree["feature"], tree["gain"], len(self.bins.thresholds))
            for tree in self.trees
        )
        return DenseVector(gains / (gains.sum() or 1))

    @property
    def is_small(self) -> bool:
        return can_inline_trees(self.trees)

    def expression(self, positions: Sequence[str]) -> Column:
        """Build the margin column from `positions`, which holds one SQL expression per feature."""
        leaf_values = (
            build_leaf_expression(tree, self.bins, positions, tree["value"].tolist())
            for tree in self.trees
        )
        return sum(leaf_values, without_codegen(float(self.start)))

    def answers(self, margin: Column) -> tuple[Column, Column | None]:
        """Convert a margin to a prediction and an array of both class probabilities (None for regression)."""
        if not self.is_log_odds:
            return margin, None
        return (margin > 0).cast("double"), array(
            1 / (1 + exp(margin)), 1 / (1 + exp(-margin))
        )

    def learning_curve(
        self, encoded_df: DataFrame
    ) -> list[tuple[float, float] | tuple[None, None]]:
        """Return the mean loss and mean error after each round, evaluated on rows of `features` and `label`.

        For regression, both are the squared error. For binary classification, they are the log loss and the
        misclassification rate. Both are None if the input is empty.
        """
        df = encoded_df.select(self._used_values(encoded_df).alias("values"), LABEL)
        if not (row_count := df.count()):
            return [(None, None)] * len(self.trees)
        loss = LogisticLoss() if self.is_log_odds else SquaredLoss()
        rounds = [[tree] for tree in self.trees]
        (totals,) = aggregate_totals_by_round(
            pack_blocks(df, row_count, self.bins, self.start), rounds, [loss]
        )
        return list(map(tuple, (totals / row_count).tolist()))

    def write_to(self, folder: Folder) -> None:
        trees_df = folder.spark.createDataFrame(
            serialize_trees(dict(enumerate(self.trees)))
        )
        trees_df.write.parquet(folder.path_of("trees"))
        folder.create_json(
            "ensemble.json", [self.bins.thresholds, self.start, self.is_log_odds]
        )

    @classmethod
    def read_from(cls, folder: Folder) -> "Ensemble":
        thresholds, initial_margin, is_log_odds = folder.read_json("ensemble.json")
        trees = deserialize_trees(
            folder.spark.read.parquet(folder.path_of("trees")).toArrow()
        )
        return cls(Bins(thresholds), initial_margin, trees.values(), is_log_odds)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = self.bins
        initial_margin = float(self.start)
        trees = self.trees

        @arrow_udf("double")
        def predict_margin(values: pa.Array) -> pa.Array:
            binned = bins.of(values)
            return pa.array(
                sum(
                    (tree.predict(binned) for tree in trees),
                    np.full(len(values), initial_margin),
                )
            )

        scored_df = dataset.withColumn(
            "prediction", predict_margin(self._used_values(dataset))
        )
        if not self.is_log_odds:
            return scored_df
        prediction, probabilities = self.answers(col("prediction"))
        return scored_df.withColumns(
            {"prediction": prediction, "probability": array_to_vector(probabilities)}
        )

    def _used_values(self, encoded_df: DataFrame) -> Column:
        """Select the feature values that have bins. A constant model has no bins, so its array is empty."""
        return F.slice(feature_values(encoded_df), 1, len(self.bins.thresholds))


@dataclass(frozen=True)
class PenalisedBoosting(Learner):
    """Base learner for regularized boosting. See `GrowthParams` for the tree hyperparameters.

    If `progress_dir` is set, the trees are checkpointed there every `save_every` rounds, keyed by the training data
    and hyperparameters. A later fit with the same key replays them to restore the margins and resumes, producing the
    same model as an uninterrupted run. This can also add rounds to a completed fit.
    """

    is_log_odds: ClassVar[bool]

    trees: int = 100
    max_depth: int = 6
    l1: float = 0.0
    l2: float = 1.0
    min_leaf_weight: float = 1.0
    learning_rate: float = 0.3
    max_bins: int = MAX_BINS
    progress_dir: str | None = field(default=None, compare=False, repr=False)
    save_every: int = field(default=50, compare=False, repr=False)

    def __post_init__(self):
        if (
            min(self.trees, self.max_depth, self.min_leaf_weight, self.save_every) <= 0
            or min(self.l1, self.l2) < 0
        ):
            raise ValueError(
                f"Sizes must be positive and penalties not negative: {self}"
            )

    @abstractmethod
    def objective(self, examples: Examples) -> tuple[Loss, float]:
        """Return the loss function and the constant margin that minimizes it."""

    def growth(self, bins: Bins, loss: Loss) -> GrowthParams:
        return GrowthParams(
            SplitCandidates(bins),
            loss,
            self.max_depth,
            self.l1,
            self.l2,
            self.min_leaf_weight,
            self.learning_rate,
        )

    def fit_key(self, *datasets: Examples) -> str:
        """Return a hash of the hyperparameters and datasets that is independent of the number of rounds."""
        params = replace(self, trees=1, l1=float(self.l1), l2=float(self.l2))
        return sha256(
            f"{params} {[dataset.digest for dataset in datasets]}".encode()
        ).hexdigest()[:32]

    def resumable(self, progress_dir: str) -> "PenalisedBoosting":
        return replace(self, progress_dir=progress_dir)

    def constant(self, value: float) -> list[Transformer]:
        initial_margin = (
            (2 * value - 1) * _SATURATED_MARGIN if self.is_log_odds else value
        )
        return [
            Ensemble(
                Bins([]),
                initial_margin,
                [BinaryTree.leaf()] * self.trees,
                self.is_log_odds,
            )
        ]

    def fit(self, examples: DataFrame) -> list[Transformer]:
        spark = examples.sparkSession
        examples = Examples.of(examples)
        bins, (loss, initial_margin) = fit_bins(
            examples.rows, self.max_bins
        ), self.objective(examples)
        params = self.growth(bins, loss)
        blocks = pack_blocks(examples.rows, examples.count, bins, initial_margin)
        checkpoint = _TrainingCheckpoint(
            Folder(spark, self.progress_dir) / self.fit_key(examples)
            if self.progress_dir
            else None
        )
        trees = new_trees = checkpoint.load()
        with cached_blocks(blocks) as apply_rounds:
            while len(trees) < self.trees:
                blocks_rdd = apply_rounds([[tree] for tree in new_trees])
                rounds_until_save = min(
                    self.save_every - len(trees) % self.save_every,
                    self.trees - len(trees),
                )
                if examples.fit_one_block:
                    new_trees = grow_within_block(blocks_rdd, params, rounds_until_save)
                else:
                    new_trees = grow_across_blocks(blocks_rdd, [params])
                trees = trees + new_trees
                if len(new_trees) == rounds_until_save:
                    checkpoint.save(trees)
        return [Ensemble(bins, initial_margin, trees[: self.trees], self.is_log_odds)]


class PenalisedRegressor(PenalisedBoosting):
    """Boosted regressor that minimizes half the squared error."""

    is_log_odds = False

    def objective(self, examples: Examples) -> tuple[SquaredLoss, float]:
        scale = 2.0 ** frexp(np.float32(examples.deviation))[1]
        return SquaredLoss(scale), float(quantize(examples.mean, scale))


@dataclass(frozen=True)
class PenalisedClassifier(PenalisedBoosting):
    """Boosted classifier that minimizes the log loss of a 0/1 label, weighting positive rows by `positive_weight`."""

    is_log_odds: ClassVar[bool] = True

    positive_weight: float = 1.0

    def objective(self, examples: Examples) -> tuple[LogisticLoss, float]:
        odds = self.positive_weight * examples.mean / (1 - examples.mean)
        return LogisticLoss(self.positive_weight), float(quantize(log(odds)))


class _TrainingCheckpoint:
    """Append-only checkpoint of the trees of one fit. Saves nothing if `folder` is None."""

    def __init__(self, folder: Folder | None):
        self.table = folder and StoredTable(folder)
        self.saved = 0

    def load(self) -> list[BinaryTree]:
        trees = (
            deserialize_trees(self.table.read().toArrow())
            if self.table and self.table.exists()
            else {}
        )
        self.saved = len(trees)
        return list(trees.values())

    def save(self, trees: Sequence[BinaryTree]) -> None:
        if self.table:
            new_trees = serialize_trees(
                dict(enumerate(trees[self.saved :], start=self.saved))
            )
            self.table.append(
                self.table.folder.spark.createDataFrame(
                    new_trees, TREE_SCHEMA
                ).coalesce(1)
            )
            self.saved = len(trees)
