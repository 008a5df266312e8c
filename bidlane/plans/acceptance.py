"""Jobs that train, evaluate and apply the three-model chain that predicts whether a broker should accept an offer.

Unless a job says otherwise, about 30% of the orders are held out with all their lines, so labels cannot leak between
the training and test sets. The `ftl_offer_count` feature also counts an order's later offers; `train_live_chain`
fits a chain without that look-ahead bias.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, unix_date, when

from bidlane.functions.columns import all_not_null
from bidlane.functions.times import month_start, timestamp_ntz_literal
from bidlane.models.chain import CHAIN, OfferChain, get_chain_input_columns
from bidlane.models.learners import Learner
from bidlane.models.pipeline import chain_pipeline
from bidlane.models.predictor import Task
from bidlane.models.regions import REGION_COUNT, Regions
from bidlane.models.tasks import with_candidate_features
from bidlane.operators.bidding import (
    LABEL_INPUTS,
    LABELLED_KEY,
    LABELS,
    label_without_outliers,
    with_offer_counts,
)
from bidlane.operators.geography import aggregate_endpoints
from bidlane.operators.metrics import (
    as_metric_table,
    confusion_metrics,
    error_distribution,
    mean_squared_error,
)
from bidlane.operators.outliers import OUTLIER_INPUTS
from bidlane.operators.sampling import (
    SEED,
    get_holdout_set,
    get_training_set,
    with_holdout,
)
from bidlane.operators.statistics import build_aggregate_report
from bidlane.operators.windows import Min, with_group_windows
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize, create_small_dataframe

ACCEPTANCE_RUN = "acceptance_run"
CHAIN_PIPELINE = "chain_pipeline"
HISTORY_CHAIN = "history_chain"
LIVE_CHAIN = "live_chain"
OFFER_CHAIN = "offer_chain"

NEW_ORDERS_FROM = datetime(2022, 1, 1)

Learners = Mapping[str, Learner] | None

# Per label: the number of top features to report, and the importance threshold for keeping a feature.
TOP_FEATURE_COUNTS = {"offer_count": 10, "min_rate": 15, "is_minimum": 20}
IMPORTANCE_THRESHOLDS = {"offer_count": 0.009, "min_rate": 0.009, "is_minimum": 0.01}


def offer_acceptance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
    clusters: int = REGION_COUNT,
    seed: int = SEED,
    legacy: bool = False,
) -> DataFrame:
    """Clean and label raw offers and orders, fit the chain, and evaluate its predictions of the cheapest offers.

    Publishes the test set's `predictions` (CSV), their `metrics` (JSON) and the `chain` together as `acceptance_run`.
    Stored tables are not used. With `legacy`, all legacy definitions apply, including the use of a single region.
    """
    lines_df, regions = prepare_chain_lines(
        Warehouse(spark, data_dir, legacy=legacy), clusters=clusters, seed=seed
    )
    chain = OfferChain.fit(get_training_set(lines_df), regions, learners=learners)
    prediction_columns = [task.output.prediction for task in CHAIN]
    label_columns = [task.label for task in CHAIN]
    scored_df = materialize(
        chain.score(lines_df).select(
            *LABELLED_KEY, "rate", *label_columns, "is_test", *prediction_columns
        )
    )

    test_df = get_holdout_set(scored_df)
    metrics_df = test_df.agg(
        *confusion_metrics(col("is_minimum"), col("predicted_is_minimum"), legacy)
    )
    with Warehouse(spark, data_dir, output_dir, legacy).publication(
        ACCEPTANCE_RUN
    ).publish() as folder:
        test_df.select(*LABELLED_KEY, "predicted_is_minimum").write.csv(
            folder.path_of("predictions"), header=True
        )
        as_metric_table(metrics_df).write.json(folder.path_of("metrics"))
        chain.save(folder / "chain")
    return scored_df


def offer_acceptance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
    legacy: bool = False,
) -> DataFrame:
    """Compare how well the chain and the broker predict the cheapest offer and its rate on the training and test sets.

    Stores the test metrics as `acceptance_metrics`. With `legacy`, the legacy definitions apply, which measure the
    model's error against the broker's estimate.
    """
    warehouse = Warehouse(spark, data_dir, output_dir, legacy)
    scored_df = score_chain_lines(
        warehouse, CHAIN, learners, "delivered", "estimated_cost"
    )

    def build_split_metrics(is_test: bool) -> list[Column]:
        is_minimum, min_rate, estimate = (
            when(col("is_test") == is_test, col(name))
            for name in ("is_minimum", "min_rate", "estimated_cost")
        )
        broker_hits = count_if((is_minimum == 1) & (col("delivered") == 1))
        return [
            count(is_minimum).alias("line_count"),
            *confusion_metrics(is_minimum, col("predicted_is_minimum"), legacy),
            broker_hits.alias("broker_hits"),
            try_divide(broker_hits, F.sum(is_minimum)).alias("broker_hit_rate"),
            mean_squared_error(min_rate, estimate).alias("broker_mse"),
            mean_squared_error(
                estimate if legacy else min_rate, col("predicted_min_rate")
            ).alias("model_mse"),
        ]

    report_df = materialize(
        build_aggregate_report(
            scored_df,
            ["side"],
            {
                ("train",): build_split_metrics(False),
                ("test",): build_split_metrics(True),
            },
        )
    )
    warehouse.table("acceptance_metrics").replace(
        as_metric_table(report_df.filter(col("side") == "test").drop("side"))
    )
    return report_df


def predict_offer_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
) -> DataFrame:
    """Predict the total number of offers for each line's order (the chain's first stage)."""
    scored_df = score_chain_lines(
        Warehouse(spark, data_dir, output_dir), CHAIN[:1], learners
    )
    return scored_df.select(
        *LABELLED_KEY, "offer_count", "is_test", "predicted_offer_count"
    )


def predict_min_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
) -> DataFrame:
    """Predict the lowest rate offered for each line's order (the chain's second stage)."""
    scored_df = score_chain_lines(
        Warehouse(spark, data_dir, output_dir), CHAIN[:2], learners
    )
    return scored_df.select(
        *LABELLED_KEY, "rate", "min_rate", "is_test", "predicted_min_rate"
    )


def predict_is_minimum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
) -> DataFrame:
    """Predict the probability that each line has the lowest rate for its order (the chain's final stage)."""
    scored_df = score_chain_lines(
        Warehouse(spark, data_dir, output_dir), CHAIN, learners
    )
    return scored_df.select(
        *LABELLED_KEY, "is_minimum", "is_test", "probability", "predicted_is_minimum"
    )


def offer_count_error_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distribution of offer count prediction errors on the test set."""
    test_df = get_holdout_set(predict_offer_count(spark, data_dir, output_dir))
    return error_distribution(test_df, "offer_count", "predicted_offer_count")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
) -> DataFrame:
    """Rank the top features of each model in the chain and flag those above the importance threshold."""
    lines_df, regions = prepare_chain_lines(Warehouse(spark, data_dir, output_dir))
    chain = OfferChain.fit(get_training_set(lines_df), regions, learners=learners)
    rows = [
        (target, rank, feature, importance, importance > IMPORTANCE_THRESHOLDS[target])
        for target, predictor in chain.predictors.items()
        for rank, (feature, importance) in enumerate(
            predictor.importances().items(), start=1
        )
        if rank <= TOP_FEATURE_COUNTS[target]
    ]
    schema = "target string, importance_rank int, feature string, importance double, worth_keeping boolean"
    return create_small_dataframe(spark, rows, schema)


def score_latest_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
    refit: bool = True,
) -> DataFrame:
    """Score the latest month's orders with a chain fitted on all earlier orders, and store `latest_month_scores`.

    The chain is saved as `history_chain` and loaded for scoring. If `refit` is false, the last saved chain is reused.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    history_df, latest_df = _split_at_latest_month(warehouse)
    publication = warehouse.publication(HISTORY_CHAIN)
    if refit:
        with publication.publish() as folder:
            OfferChain.fit(
                history_df,
                Regions.fit(aggregate_endpoints(history_df)),
                learners=learners,
            ).save(folder)

    chain = OfferChain.load(publication.current())
    has_training_data = lit(bool(chain.regions.centers))
    scores_df = chain.score(latest_df.filter(has_training_data)).select(
        *(*LABELLED_KEY, "rate", "min_rate", "is_minimum"),
        *(
            "predicted_offer_count",
            "predicted_min_rate",
            "probability",
            "predicted_is_minimum",
        ),
    )
    return warehouse.table("latest_month_scores").replace(scores_df)


def score_new_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = NEW_ORDERS_FROM,
    learners: Learners = None,
    refit: bool = False,
) -> DataFrame:
    """Score all offers, including outliers, for orders first placed on or after `cutoff`, and store `new_offer_scores`.

    Uses the saved `offer_chain`, in which case the input needs no earlier orders. If none is saved or `refit` is true,
    a new chain is first fitted with `learners` on the earlier orders and saved under that name.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    clean_df = warehouse.clean_lines(
        *_get_scoring_columns(), *OUTLIER_INPUTS, "ordered_at"
    )
    before_cutoff_df = clean_df.filter(
        col("ordered_at") < timestamp_ntz_literal(cutoff)
    )
    prior_orders_df = warehouse.materialize_lines(
        before_cutoff_df.select("order_ref").distinct()
    )
    publication = warehouse.publication(OFFER_CHAIN)
    if refit or not publication.exists():
        labelled_df = label_without_outliers(clean_df).select(
            "order_ref", *get_chain_input_columns()
        )
        history_df = materialize(
            warehouse.join_by_order(labelled_df, prior_orders_df, "left_semi")
        )
        with publication.publish() as folder:
            OfferChain.fit(
                history_df,
                Regions.fit(aggregate_endpoints(history_df)),
                learners=learners,
            ).save(folder)
    scores_df = _score_unlabelled(
        publication.current(),
        warehouse.join_by_order(clean_df, prior_orders_df, "left_anti"),
    )
    return warehouse.table("new_offer_scores").replace(scores_df)


def score_offers(chain_folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Score all raw offers and orders in a warehouse with any saved chain, without labels or fitting."""
    return _score_unlabelled(
        chain_folder, warehouse.clean_lines(*_get_scoring_columns())
    )


def export_chain_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learners: Learners = None,
) -> DataFrame:
    """Save the chain as a single `PipelineModel` named `chain_pipeline`, reload it and return the scored test set.

    Tools that support only `pyspark.ml` can serve it. All stages, including the regions, use only the training set.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    labelled_df = warehouse.labelled_lines(*LABELLED_KEY, *get_chain_input_columns())
    lines_df = with_holdout(warehouse.materialize_lines(labelled_df), ["order_ref"])
    with warehouse.publication(CHAIN_PIPELINE).publish() as folder:
        chain_pipeline(learners=learners).fit(get_training_set(lines_df)).save(
            folder.path_of("model")
        )
    scored_df = PipelineModel.load(folder.path_of("model")).transform(
        get_holdout_set(lines_df)
    )
    output_columns = (
        name for task in CHAIN for name in (task.label, task.output.prediction)
    )
    return scored_df.select(*LABELLED_KEY, "rate", *output_columns, "probability")


def train_live_chain(
    spark: SparkSession, data_dir: str, output_dir: str, *, learners: Learners = None
) -> None:
    """Fit and save `live_chain` on all lines, using point-in-time offer counts as of each line's arrival."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines_df = materialize(warehouse.lines_on_arrival(*get_chain_input_columns()))
    with warehouse.publication(LIVE_CHAIN).publish() as folder:
        OfferChain.fit(
            lines_df, Regions.fit(aggregate_endpoints(lines_df)), learners=learners
        ).save(folder)


def prepare_chain_lines(
    warehouse: Warehouse,
    tasks: Sequence[Task] = CHAIN,
    *extra_columns: str,
    clusters: int = REGION_COUNT,
    seed: int = SEED,
    on_arrival: bool = False,
) -> tuple[DataFrame, Regions]:
    """Return the labelled lines (inputs for `tasks`, `extra_columns` and the holdout flag) and their fitted regions.

    With `on_arrival`, each line has point-in-time offer counts as of its arrival.
    """
    read_lines = warehouse.lines_on_arrival if on_arrival else warehouse.labelled_lines
    lines_df = warehouse.materialize_lines(
        read_lines(*LABELLED_KEY, *get_chain_input_columns(tasks), *extra_columns)
    )
    regions = Regions.fit(
        aggregate_endpoints(lines_df), 1 if warehouse.legacy else clusters
    )
    return (
        with_holdout(
            lines_df, LABELLED_KEY if warehouse.legacy else ["order_ref"], seed
        ),
        regions,
    )


def score_chain_lines(
    warehouse: Warehouse, tasks: Sequence[Task], learners: Learners, *extra_columns: str
) -> DataFrame:
    """Fit the tasks' models on the training set and score all lines from `prepare_chain_lines`."""
    lines_df, regions = prepare_chain_lines(warehouse, tasks, *extra_columns)
    return OfferChain.fit(get_training_set(lines_df), regions, tasks, learners).score(
        lines_df
    )


def _get_scoring_columns() -> list[str]:
    """Return the clean-line columns any saved chain may need, including candidates from feature selection studies."""
    candidates = get_chain_input_columns(
        [with_candidate_features(task) for task in CHAIN]
    )
    return [name for name in (*LABEL_INPUTS, *candidates) if name not in LABELS]


def _score_unlabelled(chain_folder: Folder, clean_df: DataFrame) -> DataFrame:
    """Score the lines with a non-null rate. The result is empty if the chain had no training data."""
    chain = OfferChain.load(chain_folder)
    lines_df = with_offer_counts(
        clean_df.filter(all_not_null("rate") & lit(bool(chain.regions.centers)))
    )
    return chain.score(lines_df).select(
        *(*LABELLED_KEY, "carrier_id", "created_at", "rate", "ftl_offer_count"),
        *(
            "predicted_offer_count",
            "predicted_min_rate",
            "probability",
            "predicted_is_minimum",
        ),
    )


def _split_at_latest_month(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Split the lines into earlier orders and the latest month's orders, by each order's earliest `ordered_at`."""
    labelled_df = warehouse.labelled_lines(
        *LABELLED_KEY, "ordered_at", *get_chain_input_columns()
    )
    if warehouse.buckets:
        # Materialize the month with the lines so each split is a filter; a join would sort them on every scan.
        measures = {"month": Min(unix_date(month_start(col("ordered_at"))))}
        lines_df = warehouse.materialize_lines(
            with_group_windows(
                labelled_df, ["order_ref"], whole=measures, hot_hashes=[]
            )
        )
        is_latest = col("month") == lines_df.agg(F.max("month")).first()[0]
        return lines_df.filter(~is_latest).drop("month"), lines_df.filter(
            is_latest
        ).drop("month")
    lines_df = materialize(labelled_df)
    months_df = lines_df.groupBy("order_ref").agg(
        month_start(F.min("ordered_at")).alias("month")
    )
    latest_orders_df = materialize(
        months_df.filter(col("month") == months_df.agg(F.max("month")).scalar()).select(
            "order_ref"
        )
    )
    history_df, latest_df = (
        warehouse.join_by_order(lines_df, latest_orders_df, how)
        for how in ("left_anti", "left_semi")
    )
    return history_df, latest_df
