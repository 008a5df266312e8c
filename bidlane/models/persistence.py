"""`pyspark.ml` persistence for models with custom files, either standalone or as `PipelineModel` stages."""

from abc import abstractmethod

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from bidlane.sources.folders import Folder


class StoredModel(Model, MLWritable, MLReadable):
    # Whether the model accepts `features` as a plain array, which is much cheaper to build than a vector.
    takes_arrays = False

    @abstractmethod
    def write_to(self, folder: Folder) -> None:
        """Write the model's data files to `folder`."""

    @classmethod
    @abstractmethod
    def read_from(cls, folder: Folder) -> "StoredModel":
        """Load a model saved by `write_to`."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: StoredModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.write_to(Folder(self.sparkSession, path))


class _Reader(MLReader):
    def __init__(self, model_class: type[StoredModel]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> StoredModel:
        return self.model_class.read_from(Folder(self.sparkSession, path))
