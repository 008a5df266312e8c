"""Origin and destination enrichment: zone centroids, city names and mileage between cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    inline,
    isnull,
    lead,
    lit,
    signum,
    struct,
    trim,
    when,
)

from bidlane.functions.columns import all_not_null, null_as_false
from bidlane.functions.geometry import (
    mercator_x,
    mercator_y,
    zone_code,
    zone_prefix_variants,
)
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.buckets import Buckets

ENDS = ("origin", "destination")
CITY_PAIR = ("origin_city", "destination_city")

# The mainland excludes these states, and centroids west or south of these limits (in World Mercator metres).
OFFSHORE_STATES = ("HI", "AK", "PR")
WESTERN_LIMIT = -14_000_000
SOUTHERN_LIMIT = 2_500_000

SAME_CITY_MILES = 10.0


def compute_centroids(vertices: DataFrame) -> DataFrame:
    """Return one row per zone, with the centroid of its projected area and whether it is on the mainland.

    Each ring is fan-triangulated from its first vertex, which keeps the cross products small and needs no
    closing edge. Exterior rings (ring 0) add area and holes subtract it, regardless of winding order. The zone
    geometry does not grow with order volume, so a plain window per ring is enough.
    """
    ring_key = ("zip3", "polygon_no", "ring_no")
    ring_window = Window.partitionBy(*ring_key).orderBy("vertex_no")
    edges = vertices.withColumns(
        {"x": mercator_x(col("lon")), "y": mercator_y(col("lat"))}
    ).select(
        *ring_key,
        "state_code",
        *(first(axis).over(ring_window).alias(f"apex_{axis}") for axis in "xy"),
        *(
            (col(axis) - first(axis).over(ring_window)).alias(f"from_{axis}")
            for axis in "xy"
        ),
        *(
            (lead(axis).over(ring_window) - first(axis).over(ring_window)).alias(
                f"to_{axis}"
            )
            for axis in "xy"
        ),
    )
    triangle_area = (col("from_x") * col("to_y") - col("to_x") * col("from_y")) / 2
    triangle_centroid = {
        axis: col(f"apex_{axis}") + (col(f"from_{axis}") + col(f"to_{axis}")) / 3
        for axis in "xy"
    }
    rings = edges.groupBy(*ring_key).agg(
        F.min("state_code").alias("state_code"),
        F.sum(triangle_area).alias("area"),
        *(
            F.sum(triangle_area * triangle_centroid[axis]).alias(f"moment_{axis}")
            for axis in "xy"
        ),
    )
    sign = signum("area") * when(col("ring_no") == 0, 1).otherwise(-1)
    zone_area = F.sum(sign * col("area"))
    zones = rings.groupBy("zip3").agg(
        F.min("state_code").alias("state_code"),
        *(
            when(zone_area > 0, F.sum(sign * col(f"moment_{axis}")) / zone_area).alias(
                axis
            )
            for axis in "xy"
        ),
    )
    within_limits = null_as_false(
        (col("x") > WESTERN_LIMIT) & (col("y") > SOUTHERN_LIMIT)
    )
    return zones.withColumn(
        "continental",
        within_limits & ~null_as_false(col("state_code").isin(*OFFSHORE_STATES)),
    )


def with_coordinates(df: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add `<endpoint>_zone`, `<endpoint>_x` and `<endpoint>_y` per endpoint. An inner join drops non-mainland rows."""
    # Enumerating the prefix variants avoids a per-row regex. There are at most 1,110 to broadcast.
    mainland = zones.filter("continental").select(
        explode(zone_prefix_variants(col("zip3"))), "zip3", "x", "y"
    )
    for endpoint in ENDS:
        prefix = col(f"{endpoint}_zip")
        lookup = mainland.toDF(
            "_spelling", f"{endpoint}_zone", f"{endpoint}_x", f"{endpoint}_y"
        )
        df = df.withColumn("_spelling", trim(prefix)).join(
            broadcast(lookup), "_spelling", how
        )
        if how != "inner":
            df = df.withColumn(f"{endpoint}_zone", zone_code(prefix))
    return df.drop("_spelling")


def with_cities(df: DataFrame, us_places: DataFrame, ca_places: DataFrame) -> DataFrame:
    """Add `origin_city` and `destination_city` by exact postal prefix match, preferring US over Canadian places."""
    us_cities = us_places.select(
        col("zip3").alias("prefix"),
        concat_ws(" ", "city_name", "state_code").alias("us"),
    )
    ca_cities = ca_places.select(
        col("postal_prefix").alias("prefix"),
        concat_ws(" ", "place_name", "province_name").alias("ca"),
    )
    cities = (
        us_cities.unionByName(ca_cities, allowMissingColumns=True)
        .groupBy("prefix")
        .agg(coalesce(F.min("us"), F.min("ca")))
    )
    for endpoint in ENDS:
        df = skew_safe_join(
            df,
            cities.toDF(f"{endpoint}_zip", f"{endpoint}_city"),
            [f"{endpoint}_zip"],
            "left",
        )
    return df


def fill_miles(lines: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Impute null `miles` from the same lane or the same-city default, recording the source in `miles_source`.

    A lane is a directed city pair. Its latest non-null mileage is used, with ties broken by the highest value.
    Only lines with null `miles` are joined, and they are then rebucketed if `buckets` is given. The input is scanned
    three times, so materialize it first.
    """
    lines_with_miles = lines.filter(all_not_null("miles"))
    # The first groupBy can use hash aggregation, leaving few rows for the second, which needs a sort.
    lanes = (
        lines_with_miles.groupBy(*CITY_PAIR, "miles")
        .agg(F.max("created_at").alias("last_seen"))
        .groupBy(*CITY_PAIR)
        .agg(F.max(struct("last_seen", "miles"))["miles"].alias("lane_miles"))
    )
    is_same_city = col("origin_city") == col("destination_city")
    imputed = skew_safe_join(
        lines.filter(isnull("miles")), lanes, CITY_PAIR, "left"
    ).withColumns(
        {
            "miles": coalesce("lane_miles", when(is_same_city, SAME_CITY_MILES)),
            "miles_source": when(all_not_null("lane_miles"), "lane")
            .when(is_same_city, "same_city")
            .otherwise("unknown"),
        }
    )
    if buckets:
        imputed = buckets.materialize(imputed)
    return lines_with_miles.withColumn("miles_source", lit("given")).unionByName(
        imputed.drop("lane_miles")
    )


def aggregate_endpoints(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate geocoded origins and destinations into weighted points, one row per zone (at most 1,000).

    Each row contributes 1 to each of its endpoints, or the value of the `weight` column if given.
    """
    endpoint_structs = (
        struct(
            col(f"{endpoint}_zone").alias("zip3"),
            col(f"{endpoint}_x").alias("x"),
            col(f"{endpoint}_y").alias("y"),
        )
        for endpoint in ENDS
    )
    points = lines.select("*", inline(array(*endpoint_structs)))
    return points.groupBy("zip3", "x", "y").agg(
        (F.sum(weight) if weight else count("*")).alias("point_count")
    )
