"""Binned block storage for gradient boosting, and the Spark jobs that scan it.

Multiple fits on the same rows can share one table and every scan of it. In that case each block stores the margins of
every fit, and a boosting round is a list with one tree per fit.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row

from bidlane.models.learners import LABEL
from bidlane.models.trees.binning import Bins, block_rows
from bidlane.models.trees.newton import Block, GrowingTree, GrowthParams, Loss
from bidlane.models.trees.nodes import BinaryTree, deserialize_trees, serialize_trees
from bidlane.sources.scratch import rolling_table

BLOCK_SCHEMA = "binned binary, labels binary, margins binary"
# Parquet buffers a hundred rows or more at a time, which for rows of this size would be gigabytes.
BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": 1}

BoostingRound = Sequence[BinaryTree]

# Rows per histogram update, sized so that the working arrays fit in the CPU cache.
_ROWS_PER_BATCH = 24_576
# Limits the number of rounds to recompute when a cached block is lost.
_CHECKPOINT_INTERVAL = 20
# Maximum histogram cells (80 MB) to collect to the driver unmerged. Above this, a shuffle merges them first.
_MAX_UNMERGED_CELLS = 4 << 20


def pack_blocks(df: DataFrame, row_count: int, bins: Bins, start: float) -> DataFrame:
    """Bin rows of `values` and `label` and pack them into as few blocks as possible, one output row per block.

    Rows are distributed evenly across blocks, including duplicates.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [
            (bins.of(batch["values"]), batch[LABEL].to_numpy().copy())
            for batch in batches
        ]:
            binned, labels = map(np.concatenate, zip(*chunks))
            # Sort the rows so that floating-point loss sums are exactly reproducible across runs.
            order = np.lexsort([*binned.T, labels])
            yield _to_record_batch(
                [
                    Block(
                        binned[order], labels[order], np.full(len(labels), float(start))
                    )
                ]
            )

    return df.repartition(
        ceil(row_count / block_rows(df.sparkSession)) or 1
    ).mapInArrow(pack_partition, BLOCK_SCHEMA)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Block]]:
    """Deserialize each stored block into one `Block` per fit, with shared rows and separate margins."""
    for batch in batches:
        for binned, labels, margins in zip(
            batch["binned"], batch["labels"], batch["margins"]
        ):
            yield _build_blocks_by_fit(
                binned.as_buffer(), labels.as_py(), margins.as_py()
            )


def with_initial_margins(
    blocks: DataFrame, initial_margins: Sequence[float]
) -> DataFrame:
    """Reset the blocks' margins to start one new fit per initial margin on the same rows."""

    def reset_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, *_ in read_blocks(batches):
            yield _to_record_batch(
                [
                    replace(block, margins=np.full(len(block.labels), float(margin)))
                    for margin in initial_margins
                ]
            )

    return blocks.mapInArrow(reset_margins, BLOCK_SCHEMA)


def apply_boosting_rounds(
    blocks: DataFrame, rounds: Sequence[BoostingRound]
) -> DataFrame:
    def apply_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_blocks in read_blocks(batches):
            yield _to_record_batch(_update_margins(fit_blocks, rounds))

    return blocks.mapInArrow(apply_rounds, BLOCK_SCHEMA) if rounds else blocks


@contextmanager
def cached_blocks(
    blocks: DataFrame,
) -> Iterator[Callable[[Sequence[BoostingRound]], RDD]]:
    """Yield a function that applies further boosting rounds to the blocks and returns them as a cached RDD.

    A fit runs thousands of short scans, so an RDD is used to avoid query planning. The blocks are only written to a
    table to truncate the lineage.
    """
    spark = blocks.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    cached_rdds, broadcasts, pending_rounds = [], [], []

    def release_resources() -> None:
        while cached_rdds:
            cached_rdds.pop().unpersist()
        while broadcasts:
            broadcasts.pop().destroy()

    def apply_rounds(rounds: Sequence[BoostingRound]) -> RDD:
        nonlocal blocks, pending_rounds
        pending_rounds = [*pending_rounds, *rounds]
        if cached_rdds and len(pending_rounds) < _CHECKPOINT_INTERVAL:
            # Broadcast raw node arrays: unlike task closures, broadcasts cannot ship this package's classes.
            broadcasts.append(
                spark.sparkContext.broadcast(
                    [[tree.nodes for tree in trees] for trees in rounds]
                )
            )
            rdd = _apply_round_nodes(cached_rdds[-1], broadcasts[-1])
        else:
            release_resources()
            blocks, pending_rounds = (
                checkpoint(apply_boosting_rounds(blocks, pending_rounds)),
                [],
            )
            rdd = blocks.coalesce(num_partitions).rdd.map(tuple)
        cached_rdds.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if len(cached_rdds) > 2:
            cached_rdds.pop(0).unpersist()
        return rdd

    with rolling_table(**BLOCK_WRITE_OPTIONS) as checkpoint:
        try:
            yield apply_rounds
        finally:
            release_resources()


def totals_by_round(
    block: Block, trees: Sequence[BinaryTree], loss: Loss
) -> np.ndarray:
    """Apply the trees to the block in order and return its total loss and error after each one."""
    return np.array([loss.totals(block.labels, block.add(tree)) for tree in trees])


def aggregate_totals_by_round(
    blocks: DataFrame, rounds: Sequence[BoostingRound], losses: Sequence[Loss]
) -> np.ndarray:
    """Sum `totals_by_round` over all blocks for each fit in a single scan."""

    def compute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_blocks in read_blocks(batches):
            block_totals = np.concatenate(
                list(map(totals_by_round, fit_blocks, zip(*rounds), losses))
            )
            yield pa.record_batch(
                [np.arange(len(block_totals)), *block_totals.T],
                ["tree", "loss", "error"],
            )

    totals_df = (
        blocks.mapInArrow(compute_totals, "tree long, loss double, error double")
        .groupBy("tree")
        .sum("loss", "error")
    )
    return np.array(sorted(totals_df.collect()))[:, 1:].reshape(
        len(losses), len(rounds), 2
    )


def grow_within_block(
    blocks: RDD, params: GrowthParams, num_rounds: int
) -> list[BinaryTree]:
    """Grow the next trees in one task. The `cached_blocks` RDD must hold a single block, so no merging is needed."""

    def grow_trees(row: tuple) -> pa.Table:
        (block,) = _build_blocks_by_fit(*row)
        return serialize_trees(dict(enumerate(block.boost(params, num_rounds))))

    (serialized_trees,) = blocks.map(grow_trees).collect()
    return list(deserialize_trees(serialized_trees).values())


def grow_across_blocks(
    blocks: RDD, params_by_fit: Sequence[GrowthParams]
) -> list[BinaryTree]:
    """Grow the next tree for each fit, sharing one scan of the `cached_blocks` RDD per tree level.

    Rows are never shuffled. Only each level's histograms are collected, and their size is bounded by the number of
    nodes and split candidates.
    """
    growing = [GrowingTree(params) for params in params_by_fit]
    sums_by_fit = {}
    while unfinished := {
        fit: builder for fit, builder in enumerate(growing) if len(builder.level)
    }:
        partials = {fit: [] for fit in unfinished}
        for fit, _, cells, histogram in _histograms(blocks, unfinished).collect():
            partials[fit].append((cells, histogram))
        for fit, builder in unfinished.items():
            histograms = np.zeros(
                (len(builder.summed), builder.growth.cuts.count), complex
            )
            np.add.at(histograms.ravel(), *_concat_histogram_entries(partials.pop(fit)))
            sums_by_fit[fit] = builder.extend(histograms, sums_by_fit.get(fit))
    return [builder.tree for builder in growing]


def _histograms(blocks: RDD, growing: Mapping[int, GrowingTree]) -> RDD:
    """Compute sparse partial histograms for the current level, by `fit` and `family` (parent node).

    In each output row, `cells` holds the nonzero cell indices and `histogram` holds their sums. Blocks are
    pre-aggregated per partition, so the output scales with the number of cores rather than the number of rows.
    """
    candidates = next(iter(growing.values())).growth.cuts

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[Row]:
        sums = {
            fit: np.zeros((len(builder.summed), candidates.bin_count), complex)
            for fit, builder in growing.items()
        }
        for row in rows:
            fit_blocks = _build_blocks_by_fit(*row)
            for fit, builder in growing.items():
                for offset in range(0, len(fit_blocks[fit].labels), _ROWS_PER_BATCH):
                    builder.add_rows(
                        sums[fit],
                        fit_blocks[fit].part(slice(offset, offset + _ROWS_PER_BATCH)),
                    )
        for fit, builder in growing.items():
            yield from _split_histograms(
                fit, builder.parents, candidates.histograms(sums.pop(fit))
            )

    partials = blocks.mapPartitions(aggregate_partition)
    num_partitions = blocks.getNumPartitions()
    if (
        num_partitions
        * candidates.count
        * sum(len(builder.summed) for builder in growing.values())
        <= _MAX_UNMERGED_CELLS
    ):
        return partials
    num_reducers = min(num_partitions, blocks.context.defaultParallelism)
    return (
        partials.keyBy(lambda row: (row.fit, row.family))
        .reduceByKey(_merge_histograms, num_reducers)
        .values()
    )


def _split_histograms(
    fit: int, parents: np.ndarray, histograms: np.ndarray
) -> Iterator[Row]:
    cells = np.flatnonzero(histograms != 0)
    bounds = cells.searchsorted(
        np.arange(len(parents) + 1) * histograms.shape[1]
    ).tolist()
    cells, sums = cells.astype(np.uint32), histograms.take(cells)
    for parent, start, end in zip(parents.tolist(), bounds, bounds[1:]):
        if start < end:
            yield Row(
                fit=fit,
                family=parent,
                cells=cells[start:end].tobytes(),
                histogram=sums[start:end].tobytes(),
            )


def _concat_histogram_entries(
    parts: Sequence[tuple[bytes, bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate serialized partial histograms into arrays of cell indices and their partial sums."""
    cells, sums = (b"".join(part[field] for part in parts) for field in (0, 1))
    return np.frombuffer(cells, np.uint32), np.frombuffer(sums, complex)


def _merge_histograms(one: Row, other: Row) -> Row:
    cells, values = _concat_histogram_entries(
        [(part.cells, part.histogram) for part in (one, other)]
    )
    cells, inverse_indices = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(cells), complex)
    np.add.at(sums, inverse_indices, values)
    return Row(
        fit=one.fit, family=one.family, cells=cells.tobytes(), histogram=sums.tobytes()
    )


def _apply_round_nodes(blocks: RDD, nodes_by_round: Broadcast) -> RDD:
    def apply_rounds(row: tuple) -> tuple:
        rounds = [list(map(BinaryTree, nodes)) for nodes in nodes_by_round.value]
        return _serialize_block(_update_margins(_build_blocks_by_fit(*row), rounds))

    return blocks.map(apply_rounds)


def _update_margins(
    fit_blocks: list[Block], rounds: Sequence[BoostingRound]
) -> list[Block]:
    for trees in rounds:
        for block, tree in zip(fit_blocks, trees, strict=True):
            block.add(tree)
    return fit_blocks


def _build_blocks_by_fit(
    binned: bytes | pa.Buffer, labels: bytes, margins: bytes
) -> list[Block]:
    labels = np.frombuffer(labels)
    binned = np.frombuffer(binned, np.uint8).reshape(len(labels), -1)
    return [
        Block(binned, labels, fit_margins)
        for fit_margins in np.frombuffer(margins).reshape(-1, len(labels))
    ]


def _serialize_block(fit_blocks: Sequence[Block]) -> tuple[bytes, bytes, bytes]:
    return (
        fit_blocks[0].binned.tobytes(),
        fit_blocks[0].labels.tobytes(),
        b"".join(block.margins.tobytes() for block in fit_blocks),
    )


def _to_record_batch(fit_blocks: Sequence[Block]) -> pa.RecordBatch:
    return pa.record_batch(
        [[field] for field in _serialize_block(fit_blocks)],
        ["binned", "labels", "margins"],
    )
