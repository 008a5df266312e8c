"""Jobs that cluster zones into the regions that the offer models use as features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidlane.models.regions import (
    REGION_COLUMNS,
    REGION_COUNT,
    Regions,
    find_elbow,
    fit_regions,
)
from bidlane.operators.cleaning import COORDINATES, ZONES
from bidlane.operators.geography import aggregate_endpoints
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.scratch import materialize, create_small_dataframe


def cluster_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = REGION_COUNT
) -> DataFrame:
    """Cluster origin and destination zones into regions, weighted by line count after outlier removal."""
    points = _load_zone_points(Warehouse(spark, data_dir, output_dir))
    regions = Regions.fit(points, clusters)
    center = regions.center(col("cluster"))
    assignments = points.withColumn("cluster", regions.nearest("x", "y"))
    return assignments.withColumns({"center_x": center[0], "center_y": center[1]})


def cluster_lanes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = REGION_COUNT
) -> DataFrame:
    """Return each directed zone pair's line count after outlier removal, its two regions and their combined code."""
    lines = Warehouse(spark, data_dir, output_dir).kept_lines(*ZONES, *COORDINATES)
    lanes = materialize(
        lines.groupBy(*lines.columns).agg(count("*").alias("line_count"))
    )
    regions = Regions.fit(aggregate_endpoints(lanes, weight="line_count"), clusters)
    return regions.attach(lanes).select(*ZONES, "line_count", *REGION_COLUMNS)


def cluster_elbow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cluster_counts: Sequence[int] = range(2, 10)
) -> DataFrame:
    """Compute the clustering cost for each cluster count and flag the elbow, the point of diminishing returns."""
    points = _load_zone_points(Warehouse(spark, data_dir, output_dir))
    point_count = points.agg(F.sum("point_count")).first()[0] or 0
    costs = {
        k: regions.cost for k, regions in fit_regions(points, cluster_counts).items()
    }
    rows = [(k, point_count, cost, k == find_elbow(costs)) for k, cost in costs.items()]
    return create_small_dataframe(
        spark, rows, "k int, point_count bigint, cost double, is_elbow boolean"
    )


def _load_zone_points(warehouse: Warehouse) -> DataFrame:
    return materialize(aggregate_endpoints(warehouse.kept_lines(*ZONES, *COORDINATES)))
