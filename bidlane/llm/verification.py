"""Exact Jaccard verification of the sets that share a bucket, without materializing the candidate pairs.

Sets that collide often are grouped into blocks of bounded size. Two blocks that share a bucket form a tile, which
receives only their colliding sets. A task compares a tile's sets with a matrix product and returns one row per set.
Each pair belongs to exactly one tile, however many buckets it shares, so link counts can be summed across tiles.
"""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from bidlane.llm.text_arrays import sizes_to_bounds, bounds_to_group_ids, run_bounds
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

SETS_PER_BLOCK = 1_024

# A set takes up one slot of its block per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 512
_MIN_BLOCK_SIZE = 128
_CELLS_PER_BATCH = 1 << 22


def verify_candidate_pairs(
    members: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link the sets that share a bucket and have a Jaccard similarity of at least `threshold`.

    `members` is a materialized DataFrame of `bucket`, set `id` and approximate set `size`. `load_sets` takes a
    DataFrame of the colliding ids and returns the `id`, `weight` and `shingles` of each. The result has one row per
    linked set and tile: its `id`, the total weight of its neighbours in the tile as `partners`, and the lowest id of
    its connected component in the tile as `root`.
    """
    buckets = members.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("id").alias("leader")
    )
    colliding = materialize(
        skew_safe_join(members, buckets.filter(col("crowd") > 1), ["bucket"])
    )
    blocks = materialize(_blocks(colliding, block_size))
    assigned = colliding.select("bucket", "id").join(blocks, "id")
    groups = assigned.groupBy("bucket", col("leader").alias("host"), "parts").agg(
        count("*").alias("sets")
    )
    candidates = skew_safe_join(assigned.drop("parts"), groups, ["bucket"]).filter(
        "leader != host OR sets > 1"
    )
    peer_block = xxhash64("host", "part")
    tile_members = (
        candidates.select("id", "block", "host", "parts")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            "id",
            "block",
            least("block", peer_block).alias("low"),
            greatest("block", peer_block).alias("high"),
        )
    )
    tiles = tile_members.join(load_sets(blocks.select("id")), "id").repartition(
        "low", "high"
    )
    verified = tiles.sortWithinPartitions("low", "high", "id").mapInArrow(
        lambda batches: _compare_tiles(batches, threshold),
        "id long, partners long, root long",
    )
    return materialize(verified)


def _blocks(colliding: DataFrame, block_size: int) -> DataFrame:
    """Group the sets by the `leader` of their largest bucket, and hash-partition each group into `parts` blocks.

    Each extra block replicates the sets once more, so `parts` is the smallest number that both respects the block
    size and yields enough tiles to keep all tasks busy.
    """
    set_leaders = colliding.groupBy("id").agg(
        F.min(struct(-col("crowd"), "leader"))["leader"].alias("leader"),
        greatest(F.max("size") / _SHINGLES_PER_SLOT, lit(1.0)).alias("places"),
    )
    num_tasks = int(colliding.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = F.sum("places")
    min_parts = least(ceil(count("*") / _MIN_BLOCK_SIZE), lit(isqrt(2 * num_tasks)))
    part_counts = set_leaders.groupBy("leader").agg(
        greatest(ceil(slots / block_size), min_parts).alias("parts")
    )
    block = xxhash64("leader", pmod(xxhash64("id"), "parts"))
    return skew_safe_join(set_leaders, part_counts, ["leader"]).select(
        "id", "leader", "parts", block.alias("block")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for table, tile_bounds in _iter_complete_tiles(batches):
        ids = table["id"].to_numpy()
        weights = table["weight"].to_numpy()
        blocks, lows, highs = (
            table[name].to_numpy() for name in ("block", "low", "high")
        )
        shingles = table["shingles"]
        results = [np.empty((3, 0), np.int64)]
        sizes = pc.list_value_length(shingles).to_numpy()
        for tile in map(slice, tile_bounds, tile_bounds[1:]):
            left = np.flatnonzero(blocks[tile] == lows[tile])
            right = np.flatnonzero(blocks[tile] == highs[tile])
            values = pc.list_flatten(shingles[tile]).to_numpy()
            similar = _are_similar(
                values,
                bounds_to_group_ids(sizes_to_bounds(sizes[tile])),
                left,
                right,
                threshold,
            )
            linked = np.zeros((tile.stop - tile.start,) * 2, bool)
            linked[left[:, None], right] = similar & (left[:, None] != right)
            if linked.any():
                linked |= linked.T
                degrees = np.einsum("ij,j->i", linked, weights[tile])
                results.append(
                    np.stack(
                        [ids[tile], degrees, ids[tile][_find_component_roots(linked)]]
                    )[:, degrees > 0]
                )
        yield pa.record_batch(list(np.hstack(results)), ["id", "partners", "root"])


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables, yielding each with the bounds of its complete tiles."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        bounds = np.union1d(
            run_bounds(table["low"].to_numpy()), run_bounds(table["high"].to_numpy())
        )
        yield table, bounds[:-1]
        pending = table[bounds[-2] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])


def _are_similar(
    shingles: np.ndarray,
    set_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a `left` by `right` mask of Jaccard similarity >= `threshold`. `set_ids` maps each shingle to its set."""
    num_sets = set_ids[-1] + 1
    shingle_ids = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    entries = np.sort(shingle_ids * num_sets + set_ids)
    shingle_ids, set_ids = np.divmod(entries[run_bounds(entries)[:-1]], num_sets)
    sizes = np.bincount(set_ids, minlength=num_sets)

    # A shingle in one set adds to no intersection, and a shingle in all sets to every one. Both skip the product.
    frequencies = np.bincount(shingle_ids)
    intersections = np.full(
        (len(left), len(right)), float(np.count_nonzero(frequencies == num_sets))
    )
    is_informative = (frequencies > 1) & (frequencies < num_sets)
    set_ids = set_ids[is_informative[shingle_ids]]
    bounds = sizes_to_bounds(frequencies[is_informative])
    chunk_size = max(_CELLS_PER_BATCH // num_sets, 1)
    for start in range(0, len(bounds) - 1, chunk_size):
        chunk_bounds = bounds[start : start + chunk_size + 1]
        incidence = np.zeros((num_sets, len(chunk_bounds) - 1), np.float32)
        incidence[
            set_ids[chunk_bounds[0] : chunk_bounds[-1]],
            bounds_to_group_ids(chunk_bounds),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
