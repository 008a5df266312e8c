"""Chained models that predict the offer count, then the minimum rate, then whether an offer is the cheapest."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from bidlane.models.learners import Learner
from bidlane.models.parallel import run_in_parallel
from bidlane.models.predictor import Predictor, Task
from bidlane.models.regions import REGION_COLUMNS, Regions
from bidlane.models.tasks import IS_MINIMUM, MIN_RATE, OFFER_COUNT
from bidlane.operators.cleaning import COORDINATES, ZONES
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize

CHAIN = (OFFER_COUNT, MIN_RATE, IS_MINIMUM)


def get_chain_input_columns(tasks: Sequence[Task] = CHAIN) -> list[str]:
    """Return the columns of the labelled lines required to fit these tasks and their regions."""
    derived = {*REGION_COLUMNS, *(task.output.prediction for task in tasks)}
    task_columns = [
        name for task in tasks for name in (*task.features.columns, task.label)
    ]
    return [
        name
        for name in dict.fromkeys([*task_columns, *ZONES, *COORDINATES])
        if name not in derived
    ]


@dataclass(frozen=True)
class OfferChain:
    regions: Regions
    predictors: dict[str, Predictor]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        regions: Regions,
        tasks: Sequence[Task] = CHAIN,
        learners: Mapping[str, Learner] | None = None,
    ) -> "OfferChain":
        """Fit the tasks in order. Each trains on the upstream models' predictions, never their true labels.

        `learners` overrides a task's default learner, keyed by label. `train` is scanned many times, so materialize it
        first. It is only materialized again after a model that is expensive to score.
        """
        train, predictors = regions.attach(train), {}
        for task in tasks:
            predictor = predictors[task.label] = task.fit(
                train, (learners or {}).get(task.label)
            )
            if task is not tasks[-1]:
                scored = predictor.score(train)
                train = scored if predictor.has_small_trees else materialize(scored)
        return cls(regions, predictors)

    def score(self, lines: DataFrame) -> DataFrame:
        """Add the region columns and each model's prediction."""
        lines = self.regions.attach(lines)
        for predictor in self.predictors.values():
            lines = predictor.score(lines)
        return lines

    def save(self, folder: Folder) -> None:
        run_in_parallel(
            folder.spark,
            lambda label: self.predictors[label].save(folder / label),
            self.predictors,
        )
        folder.create_json(
            "chain.json",
            {"regions": asdict(self.regions), "labels": list(self.predictors)},
        )

    @classmethod
    def load(cls, folder: Folder) -> "OfferChain":
        saved = folder.read_json("chain.json")
        predictors = run_in_parallel(
            folder.spark, lambda label: Predictor.load(folder / label), saved["labels"]
        )
        return cls(Regions(**saved["regions"]), dict(zip(saved["labels"], predictors)))
