"""Model families and their hyperparameters, each mapped onto MLlib.

A learner fits a DataFrame of `features` and `label`. The fitted stages add `prediction`, plus `probability` for
classifiers that provide one.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorSlicer
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, mode, stddev_pop, when

from bidlane.models.encoding import FEATURES
from bidlane.operators.sampling import SEED
from bidlane.sources.scratch import enable_checkpoints

LABEL = "label"

TREE_BINS = 32
BOOSTED_BINS = 64

# Each boosting iteration extends the lineage, which eventually causes a stack overflow.
_MAX_TREES_WITHOUT_CHECKPOINTS = 50
# Upper bound only: the solvers normally converge much earlier.
_MAX_ITERATIONS = 2_000


class Learner(ABC):
    prediction_type: ClassVar[str] = "double"
    scale_matters: ClassVar[bool] = False

    @abstractmethod
    def fit(self, examples: DataFrame) -> list[Transformer]:
        """Fit on examples that have at least two distinct labels."""

    def resumable(self, checkpoint_dir: str) -> "Learner":
        """Return a learner that checkpoints to this directory, or `self` if resuming is not supported."""
        return self

    def constant(self, value: float) -> list[Transformer]:
        """Return stages that always predict `value`."""
        return [self._answer(f"{float(value)!r}D")]

    def _answer(self, expression: str) -> Transformer:
        prediction = f"CAST({expression} AS {self.prediction_type})"
        return SQLTransformer(
            statement=f"SELECT *, {prediction} AS prediction FROM __THIS__"
        )


class MeanBaseline(Learner):
    """Regression baseline that always predicts the training mean."""

    def fit(self, examples: DataFrame) -> list[Transformer]:
        return self.constant(examples.agg(avg(LABEL)).first()[0])


class MajorityBaseline(Learner):
    """Classification baseline that always predicts the most frequent training label."""

    def fit(self, examples: DataFrame) -> list[Transformer]:
        return self.constant(examples.agg(mode(LABEL, deterministic=True)).first()[0])


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A decision tree that treats each integer label, however large, as a class. MLlib allows a depth up to 30."""

    prediction_type: ClassVar[str] = "bigint"

    max_depth: int = 8
    min_leaf_lines: int = 20

    def fit(self, examples: DataFrame) -> list[Transformer]:
        # Fix the label order, so that the second probability is for label 1 even when 1 is the majority class.
        indexer = StringIndexer(
            inputCol=LABEL, outputCol="class_index", stringOrderType="alphabetAsc"
        ).fit(examples)
        tree = DecisionTreeClassifier(
            labelCol="class_index",
            predictionCol="predicted_index",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_lines,
            maxBins=TREE_BINS,
            seed=SEED,
        ).fit(indexer.transform(examples))
        return [
            tree,
            self._answer(f"array({', '.join(indexer.labels)})[int(predicted_index)]"),
        ]


@dataclass(frozen=True)
class RandomForest(Learner):
    """A random forest for a 0/1 label."""

    trees: int = 30
    max_depth: int = 10

    def fit(self, examples: DataFrame) -> list[Transformer]:
        return [
            RandomForestClassifier(
                numTrees=self.trees, maxDepth=self.max_depth, seed=SEED
            ).fit(examples)
        ]


@dataclass(frozen=True)
class GradientBoostedTrees(Learner):
    """MLlib's gradient-boosted trees, for small, fast models. See `trees.boosting` for regularisation and resuming.

    Rows with label 1 get a sample weight of `positive_weight`.
    """

    family: ClassVar[type[GBTRegressor] | type[GBTClassifier]]

    trees: int = 15
    max_depth: int = 4
    min_leaf_lines: int = 10
    learning_rate: float = 0.3
    positive_weight: float = 1.0

    def weighted(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "weight", when(col(LABEL) == 1, self.positive_weight).otherwise(1.0)
        )

    def fit(self, examples: DataFrame) -> list[Transformer]:
        needs_checkpoints = self.trees > _MAX_TREES_WITHOUT_CHECKPOINTS
        if needs_checkpoints:
            enable_checkpoints(examples.sparkSession)
        estimator = self.family(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_lines,
            stepSize=self.learning_rate,
            maxBins=BOOSTED_BINS,
            weightCol="weight",
            checkpointInterval=10 if needs_checkpoints else -1,
            seed=SEED,
        )
        return [estimator.fit(self.weighted(examples))]


class BoostedRegressor(GradientBoostedTrees):
    family = GBTRegressor


class BoostedClassifier(GradientBoostedTrees):
    family = GBTClassifier


@dataclass(frozen=True)
class LeastSquares(Learner):
    """A linear model with regularisation strength `alpha` on the unstandardised weights, and none on the intercept."""

    scale_matters: ClassVar[bool] = True

    alpha: float = 1.0

    @abstractmethod
    def penalty(self, row_count: int, label_stddev: float) -> dict[str, float]:
        """Convert `alpha` to MLlib's regularisation parameters."""

    def fit(
        self, examples: DataFrame, original_row_count: int | None = None
    ) -> list[Transformer]:
        """Fit the model. If `examples` are moment-matched to a larger dataset, `original_row_count` is its size."""
        min_max = Summarizer.metrics("min", "max").summary(col(FEATURES))
        row_count, mean, stddev, (mins, maxs) = examples.agg(
            count("*"), avg(LABEL), stddev_pop(LABEL), min_max
        ).first()
        # A constant feature has weight 0, but would make MLlib fall back from its exact solver to an iterative one.
        varying_indices = [
            index for index, (low, high) in enumerate(zip(mins, maxs)) if low < high
        ]
        if not varying_indices:
            return self.constant(mean)
        slicer = VectorSlicer(
            inputCol=FEATURES, outputCol="varying", indices=varying_indices
        )
        regression = LinearRegression(
            featuresCol="varying",
            solver="normal",
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-10,
            **self.penalty(original_row_count or row_count, stddev),
        )
        return [
            slicer,
            fit_with_convergence_check(regression, slicer.transform(examples)),
        ]


class Ridge(LeastSquares):
    """Minimises the sum of squared errors plus `alpha` times the sum of squared weights."""

    def penalty(self, row_count: int, label_stddev: float) -> dict[str, float]:
        # MLlib averages the errors, and divides its penalty by the label's standard deviation.
        return {
            "elasticNetParam": 0.0,
            "regParam": self.alpha * label_stddev / row_count,
        }


class Lasso(LeastSquares):
    """Minimises half the mean squared error plus `alpha` times the sum of absolute weights."""

    def penalty(self, row_count: int, label_stddev: float) -> dict[str, float]:
        return {"elasticNetParam": 1.0, "regParam": self.alpha}


class Logistic(Learner):
    """Minimises the summed log loss of a 0/1 label plus half the sum of squared weights."""

    scale_matters = True

    def fit(self, examples: DataFrame) -> list[Transformer]:
        regression = LogisticRegression(
            regParam=1 / examples.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return [fit_with_convergence_check(regression, examples)]


class LinearSvm(Learner):
    """Minimises the summed hinge loss of a 0/1 label plus half the sum of squared weights."""

    scale_matters = True

    def fit(self, examples: DataFrame) -> list[Transformer]:
        svm = LinearSVC(
            regParam=1 / examples.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return [fit_with_convergence_check(svm, examples)]


def fit_with_convergence_check(
    estimator: Estimator, examples: DataFrame
) -> Transformer:
    """Fit the estimator, and log a warning if the solver reached its iteration limit before converging."""
    model = estimator.fit(examples)
    summary = model.summary() if callable(model.summary) else model.summary
    if summary.totalIterations >= estimator.getMaxIter():
        name = type(estimator).__name__
        logging.getLogger(__name__).warning(
            "%s has not converged in %d iterations", name, estimator.getMaxIter()
        )
    return model
