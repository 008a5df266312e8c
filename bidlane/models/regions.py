"""Cluster load origins and destinations into geographic regions using k-means."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, expr, get, zeroifnull

from bidlane.functions.columns import constant_array, without_codegen
from bidlane.functions.geometry import lane_code
from bidlane.models.parallel import run_in_parallel
from bidlane.operators.geography import ENDS
from bidlane.operators.sampling import SEED
from bidlane.sources.scratch import materialize, create_small_dataframe

REGION_COUNT = 10
REGION_COLUMNS = ("origin_cluster", "destination_cluster", "lane_code")

# About one in eight initialisations converges to more than 1.5 times the best cost.
RESTARTS = 5

_TARGET_REPLICA_COUNT = 3_000


@dataclass(frozen=True)
class Regions:
    """Cluster centres, ordered from west to east, and the weighted within-cluster sum of squares."""

    centers: list[list[float]]
    cost: float

    @classmethod
    def fit(cls, points_df: DataFrame, num_clusters: int = REGION_COUNT) -> "Regions":
        return fit_regions(points_df, [num_clusters])[num_clusters]

    def nearest(self, x_col: str, y_col: str) -> Column:
        """Return the index of the nearest cluster centre, including for points not seen in training."""

        def distance_sql(center_x: float, center_y: float) -> str:
            dx = f"({x_col} - {center_x!r}D)"
            dy = f"({y_col} - {center_y!r}D)"
            return f"{dx} * {dx} + {dy} * {dy}"

        # Inline the distances to allow codegen; a higher-order function would be interpreted for every row.
        sq_dists = expr(
            f"array({', '.join(distance_sql(*center) for center in self.centers)})"
        ).cast("array<double>")
        return zeroifnull(
            array_position(sq_dists, array_min(sq_dists)) - without_codegen(1)
        ).cast("int")

    def center(self, cluster: Column) -> Column:
        """Return the centre of a region as an [x, y] array."""
        return get(constant_array(self.centers, "array<double>"), cluster)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the origin and destination cluster columns and the `lane_code` that combines them."""
        clusters = {
            f"{end}_cluster": self.nearest(f"{end}_x", f"{end}_y") for end in ENDS
        }
        return df.withColumns(clusters).withColumn(
            "lane_code", lane_code(*map(col, clusters), len(self.centers))
        )


def fit_regions(
    points_df: DataFrame, cluster_counts: Sequence[int]
) -> dict[int, Regions]:
    """Run k-means on the output of `aggregate_endpoints` for each cluster count, keeping the best of several restarts.

    Clustering at most 1,000 weighted zones is equivalent to clustering every origin and destination, but the runtime
    does not grow with the row count. If there are no more distinct points than clusters, each point becomes a centre.
    """
    spark = points_df.sparkSession
    # MLlib samples its initial centres by row position, so sort the points for reproducible clusters.
    weighted_points = np.array(
        sorted(points_df.groupBy("x", "y").agg(F.sum("point_count")).collect())
    ).reshape(-1, 3)
    coords = weighted_points[:, :2]
    weights = weighted_points[:, 2]
    replicas_df = _replicate_by_weight(spark, coords, weights)

    def fit_once(k: int, restart: int) -> Regions:
        if len(coords) <= k:
            return Regions(coords.tolist(), 0.0)
        if k == 1:
            # MLlib's KMeans requires k >= 2.
            centers = [np.average(coords, axis=0, weights=weights)]
        else:
            k_means = KMeans(k=k, weightCol="weight", seed=SEED + restart, maxIter=300)
            centers = k_means.fit(replicas_df).clusterCenters()
        return _drop_empty_clusters(np.array(centers), coords, weights)

    runs = list(product(cluster_counts, range(RESTARTS)))
    fits = dict(zip(runs, run_in_parallel(spark, lambda run: fit_once(*run), runs)))
    return {
        k: min(
            (fits[k, restart] for restart in range(RESTARTS)),
            key=lambda fit: (-len(fit.centers), fit.cost),
        )
        for k in cluster_counts
    }


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the cluster count whose cost lies farthest below the line joining the ends of the cost curve."""
    min_k, max_k = min(costs), max(costs)
    slope = (costs[max_k] - costs[min_k]) / max(max_k - min_k, 1)
    return max(
        sorted(costs)[:-1] or [min_k],
        key=lambda k: costs[min_k] + slope * (k - min_k) - costs[k],
    )


def _replicate_by_weight(
    spark: SparkSession, coords: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Split high-weight points into lower-weight replicas, since MLlib ignores weights when initialising centres."""
    repeats = np.ceil(_TARGET_REPLICA_COUNT * weights / weights.sum()).astype(int)
    rows = zip(
        np.repeat(coords, repeats, axis=0).tolist(),
        np.repeat(weights / repeats, repeats).tolist(),
    )
    # Materialise to a file to avoid serialising the rows into the task on every iteration.
    replicas_df = materialize(
        create_small_dataframe(
            spark, rows, "point array<double>, weight double"
        ).coalesce(1)
    )
    features = array_to_vector(col("point")).alias(
        "features", metadata={"ml_attr": {"num_attrs": 2}}
    )
    return replicas_df.select(features, "weight")


def _drop_empty_clusters(
    centers: np.ndarray, coords: np.ndarray, weights: np.ndarray
) -> Regions:
    """Build `Regions` from the centres that have at least one assigned point."""
    sq_dists = np.square(coords[:, None] - centers).sum(axis=2)
    nonempty_centers = centers[np.unique(sq_dists.argmin(axis=1))]
    return Regions(
        sorted(nonempty_centers.tolist()), float(weights @ sq_dists.min(axis=1))
    )
