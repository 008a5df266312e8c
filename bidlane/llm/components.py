"""Distributed connected components over numeric node ids, without collecting edges to the Spark driver.

Alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014). Each step is a partial aggregation and a skew-safe join, so a high-degree node never overloads one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `id` to a smaller `root`, return one row per such `id` with its component's minimum as `root`."""
    edges = materialize(edges.select("id", "root").filter(col("root") < col("id")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("id"), col("id").alias("root"))
    return edges.select(inline(array(struct("id", "root"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.min("root").alias("lowest"), count("*").alias("links"))
    )
    return nodes.filter((col("lowest") < col("id")) & (col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("id")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("id", "root")
    )
    return skew_safe_join(edges, min_neighbours, ["root"], "left").select(
        "id", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("id").agg(F.min("root").alias("lowest"))
    source_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
    return (
        skew_safe_join(edges, min_neighbours, ["id"])
        .select(source_id.alias("id"), col("lowest").alias("root"))
        .distinct()
    )
