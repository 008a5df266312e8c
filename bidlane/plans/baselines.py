"""Jobs for the standalone baseline models used to benchmark the chain."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bidlane.functions.geometry import round_coordinate
from bidlane.models.encoding import FEATURES, Encoding, Features
from bidlane.models.learners import Ridge
from bidlane.models.parallel import run_in_parallel
from bidlane.models.predictor import Task
from bidlane.models.tasks import DELIVERED_MODE, FTL_RATE, IS_MINIMUM_BASELINE, PTL_RATE
from bidlane.operators.bidding import LABELLED_KEY
from bidlane.operators.cleaning import COORDINATES
from bidlane.operators.lines import LINE_KEY
from bidlane.operators.sampling import get_training_set, with_holdout
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import materialize, create_small_dataframe

SEGMENT_TASKS = {"ftl": FTL_RATE, "ptl": PTL_RATE}
SEGMENT_INPUTS = (
    "order_ref",
    "offer_is_ftl",
    "rate",
    *FTL_RATE.features.columns,
    *PTL_RATE.features.columns,
)

_MATRIX_FEATURES = Features(
    scaled=("miles", "feet", "estimated_cost", "given_hours", "remaining_hours"),
    ordinal=(
        *("is_offer_approved", "estimated_mode_is_ftl"),
        *("order_week", "deadline_month", "deadline_day", "offer_weekday"),
    ),
)


def predict_rate_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each line's rate with one lasso model per mode, as full and partial truckloads are priced differently."""
    segments = split_lines_by_mode(
        Warehouse(spark, data_dir, output_dir).labelled_lines(
            *LABELLED_KEY, *SEGMENT_INPUTS
        )
    )

    def predict_segment(segment: str) -> DataFrame:
        scored_df = (
            SEGMENT_TASKS[segment]
            .fit(get_training_set(segments[segment]))
            .score(segments[segment])
        )
        return scored_df.select(
            *LABELLED_KEY,
            lit(segment).alias("segment"),
            "rate",
            "is_test",
            "predicted_rate",
        )

    ftl_df, ptl_df = run_in_parallel(spark, predict_segment, segments)
    return ftl_df.unionByName(ptl_df)


def coefficient_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feature coefficients of ridge models of FTL and PTL rates, each fitted on all lines of its segment."""
    segments = split_lines_by_mode(
        Warehouse(spark, data_dir, output_dir).kept_lines(*SEGMENT_INPUTS)
    )

    def fit_coefficients(segment: str) -> list[tuple]:
        if segments[segment].isEmpty():
            return []
        task = SEGMENT_TASKS[segment]
        weights = task.fit(segments[segment], Ridge(alpha=1)).weights()
        return [
            (segment, feature, weight, abs(weight))
            for feature, weight in zip(task.features.columns, weights)
        ]

    ftl_rows, ptl_rows = run_in_parallel(spark, fit_coefficients, segments)
    schema = (
        "segment string, feature string, coefficient double, coefficient_size double"
    )
    return create_small_dataframe(spark, ftl_rows + ptl_rows, schema)


def predict_delivered_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each delivered line shipped as a full truckload, without using the rate."""
    labelled_df = _load_labelled_lines(
        Warehouse(spark, data_dir, output_dir), DELIVERED_MODE, "delivered"
    )
    lines_df = with_holdout(
        materialize(labelled_df.filter(col("delivered") == 1)), ["order_ref"]
    )
    scored_df = DELIVERED_MODE.fit(get_training_set(lines_df)).score(lines_df)
    return scored_df.select(
        *LABELLED_KEY, "offer_is_ftl", "is_test", "probability", "predicted_is_ftl"
    )


def logistic_is_minimum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Predict the cheapest offer with a logistic regression that uses neither the rate nor the chain's outputs."""
    labelled_df = _load_labelled_lines(
        Warehouse(spark, data_dir, output_dir), IS_MINIMUM_BASELINE
    )
    lines_df = with_holdout(materialize(labelled_df), ["order_ref"], seed)
    scored_df = IS_MINIMUM_BASELINE.fit(get_training_set(lines_df)).score(lines_df)
    return scored_df.select(
        *LABELLED_KEY, "is_minimum", "is_test", "probability", "predicted_is_minimum"
    )


def ordinal_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: Features = _MATRIX_FEATURES,
) -> DataFrame:
    """Encode `kept_lines` as one column per feature, with scaling and ordinal codes fitted on the delivered lines."""
    lines_df = Warehouse(spark, data_dir, output_dir).kept_lines(
        *LINE_KEY, "delivered", *features.columns
    )
    encoding = Encoding.fit(lines_df.filter(col("delivered") == 1), features)
    vector = vector_to_array(col(FEATURES))
    get_index = encoding.position_columns.index
    return encoding.transform(lines_df).select(
        *LINE_KEY,
        *(vector[get_index(name)].alias(f"{name}_scaled") for name in features.scaled),
        *(
            vector[get_index(name)].cast("int").alias(f"{name}_code")
            for name in features.ordinal
        ),
    )


def split_lines_by_mode(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Add the holdout flag and split the lines into FTL (with rounded coordinates) and PTL segments."""
    lines_df = with_holdout(materialize(lines_df), ["order_ref"])
    is_ftl = col("offer_is_ftl") == 1
    rounded_coordinates = {name: round_coordinate(col(name)) for name in COORDINATES}
    return {
        "ftl": lines_df.filter(is_ftl).withColumns(rounded_coordinates),
        "ptl": lines_df.filter(~is_ftl),
    }


def _load_labelled_lines(
    warehouse: Warehouse, task: Task, *extra_columns: str
) -> DataFrame:
    return warehouse.labelled_lines(
        *LABELLED_KEY, task.label, *task.features.columns, *extra_columns
    )
