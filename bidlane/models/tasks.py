"""Labels, features and hyperparameters for the broker's prediction tasks."""

from dataclasses import replace

from bidlane.models.encoding import Features
from bidlane.models.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Lasso,
    Logistic,
    Ridge,
    DecisionTree,
)
from bidlane.models.predictor import Output, Task
from bidlane.models.regions import REGION_COLUMNS
from bidlane.models.trees.boosting import PenalisedClassifier, PenalisedRegressor
from bidlane.models.trees.deep_tree import DeepTree
from bidlane.operators.cleaning import (
    CLOCK_COLUMNS,
    COORDINATES,
    DATE_COLUMNS,
    ORDER_OPTIONS,
)

# Offer chain: three models predict whether an offer will be its order's cheapest, each using earlier predictions.

OFFER_COUNT = Task(
    label="offer_count",
    features=Features(
        scaled=("rate", "miles", "feet", "given_hours", "remaining_hours"),
        ordinal=(
            *(
                "exclusive_use_requested",
                "reefer_allowed",
                "straight_truck_allowed",
                "load_to_ride_requested",
            ),
            *DATE_COLUMNS,
            *("offer_is_ftl", "estimated_mode_is_ftl"),
            *REGION_COLUMNS,
        ),
    ),
    # All rows of an order share the same label, so a deeper tree mostly overfits to individual orders.
    learner=DecisionTree(max_depth=5),
    output=Output("predicted_offer_count"),
)

MIN_RATE = Task(
    label="min_rate",
    features=Features(
        scaled=(
            "rate",
            "miles",
            "feet",
            "ftl_offer_count",
            "predicted_offer_count",
            "given_hours",
        ),
        ordinal=(
            *("exclusive_use_requested", "load_to_ride_requested"),
            *(
                "order_week",
                "deadline_month",
                "deadline_day",
                "deadline_week",
                "offer_week",
            ),
            *("offer_is_ftl", "estimated_mode_is_ftl", "destination_cluster"),
        ),
    ),
    learner=BoostedRegressor(),
    output=Output("predicted_min_rate"),
)

IS_MINIMUM = Task(
    label="is_minimum",
    features=Features(
        scaled=(
            "rate",
            "miles",
            "feet",
            "given_hours",
            "remaining_hours",
            "predicted_min_rate",
        ),
        ordinal=(
            *("exclusive_use_requested", "reefer_allowed", "straight_truck_allowed"),
            *(
                "order_month",
                "order_week",
                "deadline_month",
                "deadline_day",
                "deadline_weekday",
                "deadline_week",
            ),
            *(
                "offer_month",
                "offer_week",
                "offer_is_ftl",
                "estimated_mode_is_ftl",
                "destination_cluster",
            ),
            *("predicted_offer_count", "n_offer"),
        ),
    ),
    # The classes are imbalanced: only about one row in five is positive. Without weighting, recall would be low.
    learner=BoostedClassifier(positive_weight=1.5),
    output=Output("predicted_is_minimum", probability="probability"),
)

# Order cost models: predict the probability of pooling, and the rate with and without it.

COST_FEATURES = Features(
    scaled=("miles", "feet", "business_hours", "remaining_hours"),
    one_hot=("origin_city", "destination_city", "in_business_hours", *CLOCK_COLUMNS),
)

IS_POOL = Task(
    "is_pool",
    COST_FEATURES,
    BoostedClassifier(),
    Output("predicted_is_pool", "pool_probability"),
)
POOLED_RATE = Task("rate", COST_FEATURES, Lasso(alpha=0.21), Output("pooled_rate"))
QUOTE_RATE = Task("rate", COST_FEATURES, Ridge(alpha=34), Output("quote_rate"))

# Simpler standalone models.

_LOAD_FEATURES = ("miles", "feet", "load_bar_count", "estimated_cost")
_TIMING_FEATURES = ("deadline_on_weekday", "given_hours", "remaining_hours")
_OPTION_AND_DATE_FEATURES = (
    "is_offer_approved",
    *ORDER_OPTIONS,
    *DATE_COLUMNS,
    "estimated_mode_is_ftl",
)

FTL_RATE = Task(
    label="rate",
    features=Features(
        scaled=(*_LOAD_FEATURES, "given_hours", *COORDINATES),
        ordinal=(
            *(
                "is_offer_approved",
                "fd_enabled",
                "hazardous",
                "reefer_allowed",
                "straight_truck_allowed",
            ),
            *("load_to_ride_requested", "deadline_month"),
        ),
    ),
    learner=Lasso(alpha=40),
    output=Output("predicted_rate"),
)

PTL_RATE = Task(
    label="rate",
    features=Features(
        scaled=(*_LOAD_FEATURES, *_TIMING_FEATURES, *COORDINATES),
        ordinal=(
            *("fd_enabled", "exclusive_use_requested", "straight_truck_allowed"),
            *("offer_month", "offer_day", "offer_weekday", "estimated_mode_is_ftl"),
        ),
    ),
    learner=Lasso(alpha=40),
    output=Output("predicted_rate"),
)

DELIVERED_MODE = Task(
    label="offer_is_ftl",
    features=Features(
        scaled=(*_LOAD_FEATURES, *_TIMING_FEATURES, *COORDINATES),
        ordinal=_OPTION_AND_DATE_FEATURES,
    ),
    learner=BoostedClassifier(),
    output=Output("predicted_is_ftl", probability="probability"),
)

IS_MINIMUM_BASELINE = Task(
    label="is_minimum",
    features=Features(
        scaled=(*_LOAD_FEATURES, *_TIMING_FEATURES),
        ordinal=(*_OPTION_AND_DATE_FEATURES, *COORDINATES),
    ),
    learner=Logistic(),
    output=IS_MINIMUM.output,
)

# Production learners, keyed by label. Use these when enough training time and data are available.
LARGE_LEARNERS = {
    "offer_count": DeepTree(max_depth=40, min_leaf_lines=2),
    "min_rate": PenalisedRegressor(trees=500, max_depth=10, l1=1.0, l2=1.0),
    "is_minimum": PenalisedClassifier(trees=500, max_depth=10, l1=1.0, l2=1.0),
    "is_pool": PenalisedClassifier(trees=100, max_depth=7, l1=5.0, l2=0.0),
}


def with_candidate_features(task: Task) -> Task:
    """Return a copy of a chain task with all candidate features, as a starting point for feature selection."""
    scaled = (*task.features.scaled, "rate", *_LOAD_FEATURES, *_TIMING_FEATURES)
    ordinal = (
        *task.features.ordinal,
        *_OPTION_AND_DATE_FEATURES,
        "offer_is_ftl",
        *REGION_COLUMNS,
    )
    return replace(
        task,
        features=Features(
            scaled=tuple(dict.fromkeys(scaled)), ordinal=tuple(dict.fromkeys(ordinal))
        ),
    )
