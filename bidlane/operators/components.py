"""Connected components by iterative randomized contraction.

Each node is merged into its leader: the first of itself and its neighbours in a random ordering. Edges are then
rewritten to connect the leaders. The graph shrinks by a constant factor per iteration, so a chain of n nodes takes
about log n iterations, each smaller than the last. Based on Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020).
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize, create_small_dataframe

# At or below this many edges, finish on the driver, since the overhead of further Spark jobs would dominate.
MAX_DRIVER_EDGES = 1_000


def find_connected_components(
    df: DataFrame, column: str, max_driver_edges: int = MAX_DRIVER_EDGES
) -> DataFrame:
    """Group strings that are connected, directly or transitively, by sharing an array in `column`.

    Returns one row per distinct `member`, with its component's `lowest_member` and `group_size`. Each array is
    expanded to a star graph around one of its elements, rather than to all pairs.
    """
    with_centers = df.withColumn("other", array_min(column))
    star_edges = materialize(
        with_centers.select(explode(column).alias("node"), "other").distinct()
    )
    edges = star_edges.filter(col("node") != col("other"))
    leader_mappings = [
        star_edges.select("node", col("node").alias("leader")).distinct()
    ]
    for seed in count():
        leader_mappings.append(materialize(_select_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        remaining_edges = edges.take(max_driver_edges + 1)
        if len(remaining_edges) <= max_driver_edges:
            break
    leader_mappings.append(
        create_small_dataframe(
            df.sparkSession,
            _resolve_leaders_locally(remaining_edges).items(),
            "node string, leader string",
        )
    )

    # Later mappings are smaller, so composing in reverse bounds each join by the size of its own mapping.
    members = materialize(
        reduce(
            lambda acc, mapping: _map_to_leaders(mapping, "leader", acc),
            reversed(leader_mappings),
        )
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("lowest_member"), F.count("*").alias("group_size")
    )
    joined = skew_safe_join(members, components, ["leader"])
    return joined.select(col("node").alias("member"), "lowest_member", "group_size")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select a `leader` for each `node` in `edges`: whichever of itself and its neighbours has the lowest hash."""
    endpoints = ("node", "other")
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
            for name in endpoints
        )
    )
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), min_endpoint.alias("vote")
    )
    return candidates.groupBy("node").agg(F.min("vote")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    remapped = _map_to_leaders(
        _map_to_leaders(edges, "node", leaders), "other", leaders
    ).filter(col("node") != col("other"))
    return remapped.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    ).distinct()


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    return (
        skew_safe_join(df, lookup, [column], "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )


def _resolve_leaders_locally(edges: list[Row]) -> dict[str, str]:
    components = {node: {node} for edge in edges for node in edge}
    for node, neighbour in edges:
        merged = components[node] | components[neighbour]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
