"""`pyspark.ml` Pipeline stages for region clustering, feature encoding and the model chain.

These stages compose with built-in MLlib stages and support MLlib's hyperparameter tuning and persistence.
"""

import importlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from bidlane.models.chain import CHAIN, OfferChain
from bidlane.models.encoding import MAX_SLOTS, Encoding, Features
from bidlane.models.learners import Learner
from bidlane.models.persistence import StoredModel
from bidlane.models.predictor import Output, Predictor, Task
from bidlane.models.regions import REGION_COUNT, Regions
from bidlane.operators.geography import aggregate_endpoints
from bidlane.sources.folders import Folder

_FEATURE_PARAMS = ("plainCols", "scaledCols", "ordinalCols", "oneHotCols")


def chain_pipeline(
    tasks: Sequence[Task] = CHAIN,
    learners: Mapping[str, Learner] | None = None,
    num_clusters: int = REGION_COUNT,
) -> Pipeline:
    """Build a pipeline that fits regions, then one model per task. `learners` overrides task defaults by label."""
    estimators = (
        TaskEstimator.of(task, (learners or {}).get(task.label)) for task in tasks
    )
    return Pipeline(stages=[RegionClusterer(k=num_clusters), *estimators])


def as_pipeline_model(chain: OfferChain) -> PipelineModel:
    """Convert a fitted chain, such as one saved by a training job, to the equivalent fitted `chain_pipeline`."""
    return PipelineModel(
        [RegionModel(chain.regions), *map(TaskModel, chain.predictors.values())]
    )


def learner_param(learner: Learner) -> dict:
    """Convert a learner to a JSON-serialisable value for the `TaskEstimator.learner` param."""
    return {
        "class": f"{type(learner).__module__}.{type(learner).__name__}",
        "settings": vars(learner),
    }


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _FittedStage(StoredModel):
    def __post_init__(self):
        super().__init__()


class RegionClusterer(_Stage):
    """Clusters the origins and destinations of geocoded rows."""

    k = _param("k", "the number of regions", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(k=REGION_COUNT)

    def _fit(self, dataset: DataFrame) -> "RegionModel":
        return RegionModel(
            Regions.fit(aggregate_endpoints(dataset), self.getOrDefault(self.k))
        )


@dataclass(eq=False)
class RegionModel(_FittedStage):
    """Adds the `origin_cluster`, `destination_cluster` and `lane_code` columns."""

    regions: Regions

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.regions.attach(dataset)

    def write_to(self, folder: Folder) -> None:
        folder.create_json("regions.json", asdict(self.regions))

    @classmethod
    def read_from(cls, folder: Folder) -> "RegionModel":
        return cls(Regions(**folder.read_json("regions.json")))


class _EncodingStage(_Stage):
    plainCols = _param(
        "plainCols", "columns taken as they are", TypeConverters.toListString
    )
    scaledCols = _param(
        "scaledCols",
        "columns divided by their largest absolute value",
        TypeConverters.toListString,
    )
    ordinalCols = _param(
        "ordinalCols", "columns replaced by their rank", TypeConverters.toListString
    )
    oneHotCols = _param(
        "oneHotCols", "columns replaced by indicators", TypeConverters.toListString
    )
    maxSlots = _param(
        "maxSlots", "the most indicators for one column", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(maxSlots=MAX_SLOTS, **{name: [] for name in _FEATURE_PARAMS})

    def _features(self) -> Features:
        column_groups = (tuple(self.getOrDefault(name)) for name in _FEATURE_PARAMS)
        return Features(*column_groups, self.getOrDefault(self.maxSlots))


class FeatureEncoder(_EncodingStage):
    """Fits scaling, ordinal encoding and one-hot encoding for any estimator that reads a `features` column."""

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        return FeatureEncoderModel(Encoding.fit(dataset, self._features()))


@dataclass(eq=False)
class FeatureEncoderModel(_FittedStage):
    """Adds the `features` vector column."""

    encoding: Encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.transform(dataset)

    def write_to(self, folder: Folder) -> None:
        self.encoding.save(folder)

    @classmethod
    def read_from(cls, folder: Folder) -> "FeatureEncoderModel":
        return cls(Encoding.load(folder))


class TaskEstimator(_EncodingStage, HasLabelCol, HasPredictionCol):
    """Combines feature encoding and a learner. Its model outputs no `features` column, so stages can be chained."""

    learner = _param("learner", "the model family and its settings, from learner_param")
    probabilityCol = _param(
        "probabilityCol", "if not empty, the chance of label 1", TypeConverters.toString
    )

    @classmethod
    def of(cls, task: Task, learner: Learner | None = None) -> "TaskEstimator":
        return cls(
            **dict(zip((*_FEATURE_PARAMS, "maxSlots"), vars(task.features).values())),
            labelCol=task.label,
            learner=learner_param(learner or task.learner),
            predictionCol=task.output.prediction,
            probabilityCol=task.output.probability or "",
        )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(probabilityCol="")

    def _fit(self, dataset: DataFrame) -> "TaskModel":
        learner_spec = self.getOrDefault(self.learner)
        module_name, _, class_name = learner_spec["class"].rpartition(".")
        learner_class = getattr(importlib.import_module(module_name), class_name)
        if not issubclass(learner_class, Learner):
            raise TypeError(f"{learner_spec['class']} is not a learner")
        output = Output(
            self.getPredictionCol(), self.getOrDefault(self.probabilityCol) or None
        )
        task = Task(
            self.getLabelCol(),
            self._features(),
            learner_class(**learner_spec["settings"]),
            output,
        )
        return TaskModel(task.fit(dataset))


@dataclass(eq=False)
class TaskModel(_FittedStage):
    """Adds the prediction column and, if configured, the probability column."""

    predictor: Predictor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predictor.score(dataset)

    def write_to(self, folder: Folder) -> None:
        self.predictor.save(folder)

    @classmethod
    def read_from(cls, folder: Folder) -> "TaskModel":
        return cls(Predictor.load(folder))
