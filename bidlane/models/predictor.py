"""Prediction tasks and fitted models, bundled with their feature encoding for batch or streaming scoring."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidlane.functions.columns import indicator
from bidlane.models.encoding import FEATURES, Encoding, Features, join_category_lookups
from bidlane.models.large_fits import fit_from_aggregates, is_large
from bidlane.models.learners import LABEL, Learner
from bidlane.models.parallel import cached, coalesce_small_partitions
from bidlane.sources.folders import Folder
from bidlane.sources.schemas import require_columns

_MLLIB_COLUMNS = (FEATURES, "prediction", "rawPrediction", "probability")


@dataclass(frozen=True)
class Output:
    """Output column names for the prediction and, for binary labels, the positive-class probability."""

    prediction: str
    probability: str | None = None


@dataclass(frozen=True)
class Task:
    """A prediction task, defined by its label, features, default learner and output columns."""

    label: str
    features: Features
    learner: Learner
    output: Output

    def encode(
        self, train_df: DataFrame, learner: Learner
    ) -> tuple[Encoding, DataFrame]:
        """Return an encoding fitted for `learner`, and `train_df` with `features` and `label` columns added."""
        encoding = self.fit_encoding(train_df, learner)
        return encoding, self.with_label(encoding.transform(train_df))

    def fit_encoding(self, train_df: DataFrame, learner: Learner) -> Encoding:
        require_columns(
            train_df,
            [*self.features.columns, self.label],
            f"the training lines for {self.label}",
        )
        return Encoding.fit(
            train_df,
            self.features if learner.scale_matters else self.features.unscaled(),
        )

    def with_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LABEL, col(self.label).cast("double"))

    def fit(
        self,
        train_df: DataFrame,
        learner: Learner | None = None,
        encoding: Encoding | None = None,
    ) -> "Predictor":
        """Fit on `train_df`. A constant label yields a model that predicts that value; empty input predicts 0.

        Fits on the same data can reuse an `encoding` from `fit_encoding`.
        """
        learner = learner or self.learner
        encoding = encoding or self.fit_encoding(train_df, learner)
        num_rows, min_label, max_label = (
            self.with_label(train_df)
            .agg(count("*"), F.min(LABEL), F.max(LABEL))
            .first()
        )
        stages = learner.constant(min_label or 0) if min_label == max_label else None
        if not stages and is_large(train_df.sparkSession, num_rows):
            # Trees bin their features in single precision.
            encoded_df = encoding.as_arrays(
                train_df, "double" if learner.scale_matters else "float"
            )
            stages = fit_from_aggregates(
                learner, self.with_label(encoded_df).select(FEATURES, LABEL)
            )
        if not stages:
            with cached(
                self.with_label(encoding.transform(train_df)).select(FEATURES, LABEL)
            ) as examples_df:
                stages = learner.fit(
                    coalesce_small_partitions(examples_df, examples_df.count())
                )
        return Predictor(encoding, PipelineModel(stages), self.output)


@dataclass(frozen=True)
class Predictor:
    encoding: Encoding
    model: PipelineModel
    output: Output

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns to `df`."""
        require_columns(
            df,
            self.encoding.position_columns,
            f"the lines to score for {self.output.prediction}",
        )
        if self._is_linear:
            intercept = self.model.stages[-1].intercept
            return self.encoding.with_linear_score(
                df, self.output.prediction, self.weights(), intercept
            )

        temp_names = {
            name: f"_own_{name}" for name in df.columns if name in _MLLIB_COLUMNS
        }
        scored_df, prediction, prob = self._answered(df.withColumnsRenamed(temp_names))
        outputs = {self.output.prediction: prediction}
        if self.output.probability:
            outputs = {
                self.output.probability: prob.cast("double"),
                self.output.prediction: indicator(prob > 0.5),
            }
        scored_df = scored_df.withColumns(
            {f"_new_{name}": value for name, value in outputs.items()}
        )
        passthrough_exprs = (
            f"`{temp_names.get(name, name)}` AS `{name}`"
            for name in df.columns
            if name not in outputs
        )
        return scored_df.selectExpr(
            *passthrough_exprs, *(f"_new_{name} AS {name}" for name in outputs)
        )

    @property
    def has_small_trees(self) -> bool:
        """Whether the model is inlined as a column expression, so scoring costs little more than a scan."""
        return getattr(self.model.stages[0], "is_small", False)

    def importances(self) -> dict[str, float]:
        """Return a tree model's normalised split gain per feature. Importances are uniform if there are no splits."""
        columns = self.encoding.position_columns
        first_stage = self.model.stages[0]
        gains = (
            first_stage.featureImportances.toArray()
            if hasattr(first_stage, "featureImportances")
            else []
        )
        importance_by_column = Counter()
        for name, importance in zip(
            columns, gains if any(gains) else [1 / len(columns)] * len(columns)
        ):
            importance_by_column[name] += float(importance)
        return dict(
            sorted(importance_by_column.items(), key=lambda item: (-item[1], item[0]))
        )

    def weights(self) -> list[float]:
        """Return a ridge or lasso model's coefficient for each index of the feature vector."""
        weight_by_index = {}
        if self._is_linear:
            slicer, regression = self.model.stages
            weight_by_index = dict(
                zip(slicer.getIndices(), regression.coefficients.toArray().tolist())
            )
        return [
            weight_by_index.get(index, 0.0)
            for index in range(len(self.encoding.position_columns))
        ]

    def save(self, folder: Folder) -> None:
        self.model.save(folder.path_of("model"))
        self.encoding.save(folder)
        folder.create_json("output.json", asdict(self.output))

    @classmethod
    def load(cls, folder: Folder) -> "Predictor":
        model = PipelineModel.load(folder.path_of("model"))
        return cls(
            Encoding.load(folder), model, Output(**folder.read_json("output.json"))
        )

    def _answered(self, df: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Return `df` with intermediate columns, plus the prediction and positive-class probability expressions."""
        first_stage = self.model.stages[0]
        prediction = col("prediction")
        if self.has_small_trees:
            encoded_df, feature_exprs = self.encoding.with_positions(df)
            scored_df = encoded_df.withColumn(
                "prediction", first_stage.expression(feature_exprs)
            )
            prediction, class_probs = first_stage.answers(prediction)
        else:
            encode = (
                self.encoding.as_arrays
                if getattr(first_stage, "takes_arrays", False)
                else self.encoding.transform
            )
            scored_df = self.model.transform(encode(df))
            class_probs = (
                vector_to_array(col("probability"))
                if "probability" in scored_df.columns
                else None
            )
        return (
            scored_df,
            prediction,
            prediction if class_probs is None else class_probs[1],
        )

    @property
    def _is_linear(self) -> bool:
        return isinstance(self.model.stages[-1], LinearRegressionModel)


def score_predictors(predictors: Sequence[Predictor], df: DataFrame) -> DataFrame:
    """Score `df` with several models, sharing category lookups. The models must not depend on each other's outputs."""
    for predictor in predictors:
        require_columns(df, predictor.encoding.position_columns, "the lines to score")
    df, encodings = join_category_lookups(
        df, [predictor.encoding for predictor in predictors]
    )
    for predictor, encoding in zip(predictors, encodings):
        df = (
            replace(predictor, encoding=encoding)
            .score(df)
            .drop(*encoding.lookup_columns)
        )
    return df
