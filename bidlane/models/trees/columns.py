"""Columnar storage of binned rows, for tree learners that scan them repeatedly without modifying them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlane.models.learners import LABEL
from bidlane.models.trees.binning import Bins, block_rows
from bidlane.models.trees.blocks import BLOCK_WRITE_OPTIONS
from bidlane.models.trees.nodes import BinaryTree
from bidlane.sources.scratch import materialize

COLUMN_BLOCK_SCHEMA = "columns binary, labels binary"

# One array of bin indices per feature, and the corresponding labels.
ColumnChunk = tuple[np.ndarray, np.ndarray]

_BLOCKS_PER_TASK = 16
# A joint histogram of this size fits in the CPU cache. It has one axis per feature, and NumPy limits the axis count.
_MAX_JOINT_CELLS = 32_768
_MAX_BUNDLE_SIZE = 16


@dataclass(frozen=True)
class Classes:
    """Histogram target for a classification tree: row counts per class. `labels` is sorted in ascending order."""

    labels: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame) -> "Classes":
        return cls(
            np.sort(examples.select(LABEL).distinct().toArrow()[LABEL].to_numpy())
        )

    @property
    def groups(self) -> int:
        return len(self.labels)

    def entries(
        self, columns: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return each row's group index and the value it contributes to the histogram."""
        return np.searchsorted(self.labels, labels), 1.0


@dataclass(frozen=True)
class Residuals:
    """Histogram target for a boosted tree: the negative gradient of MLlib's squared or log loss after `trees`.

    The first tree fits the label itself, mapped to -1 or 1 for a classifier. Row counts are stored in the imaginary
    part. Rows with label 1 form a separate group so that they can be weighted.
    """

    trees: Sequence[BinaryTree]
    is_classifier: bool
    groups = 2

    def entries(
        self, columns: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        targets = 2 * labels - 1 if self.is_classifier else labels
        if self.trees:
            margins = sum(
                tree["value"].take(assign_leaves(tree, columns)) for tree in self.trees
            )
            targets = 2 * (
                targets - (np.tanh(margins) if self.is_classifier else margins)
            )
        return labels == 1, targets + 1j


def store_columns(df: DataFrame, bins: Bins) -> DataFrame:
    """Bin rows of `values` and `label` without a shuffle, and store them as `COLUMN_BLOCK_SCHEMA` rows."""
    rows_per_block = block_rows(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (bins.of(batch["values"]).T, batch[LABEL].to_numpy().copy())
            for batch in batches
        )
        return starmap(column_block, concat_chunks(chunks, rows_per_block))

    return store_blocks(df.mapInArrow(pack_partition, COLUMN_BLOCK_SCHEMA))


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize `COLUMN_BLOCK_SCHEMA` rows and coalesce them for scanning.

    Every scan task returns a histogram, so each partition holds multiple blocks, up to a limit.
    """
    stored_df = materialize(blocks, **BLOCK_WRITE_OPTIONS)
    min_partitions = ceil(len(stored_df.inputFiles()) / _BLOCKS_PER_TASK)
    return stored_df.coalesce(
        max(min_partitions, 2 * blocks.sparkSession.sparkContext.defaultParallelism)
    )


def concat_chunks(
    chunks: Iterable[ColumnChunk], target_rows: float = np.inf
) -> Iterator[ColumnChunk]:
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (row_count := row_count + len(chunk[1])) >= target_rows:
            yield tuple(map(np.hstack, zip(*buffer)))
            buffer, row_count = [], 0
    if buffer:
        yield tuple(map(np.hstack, zip(*buffer)))


def column_block(
    columns: np.ndarray, labels: np.ndarray, **keys: int
) -> pa.RecordBatch:
    fields = {"columns": columns.tobytes(), "labels": labels.tobytes(), **keys}
    return pa.record_batch({name: [value] for name, value in fields.items()})


def read_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnChunk]:
    for batch in batches:
        for columns, labels in zip(batch["columns"], batch["labels"]):
            labels = np.frombuffer(labels.as_py())
            yield np.frombuffer(columns.as_buffer(), np.uint8).reshape(
                -1, len(labels)
            ), labels


def assign_leaves(tree: BinaryTree, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf ID. If node IDs fit in a byte, whole-column comparisons are faster than row lookups."""
    if len(tree.nodes) > 256:
        return tree.reach(np.ascontiguousarray(columns.T))
    nodes = np.zeros(columns.shape[1], np.uint8)
    for node, (feature, edge, left) in enumerate(
        tree.nodes[["feature", "edge", "left"]].tolist()
    ):
        if left != node:
            nodes += (nodes == node).view(np.uint8) * (
                (columns[feature] > edge).view(np.uint8) + (left - node)
            )
    return nodes


def aggregate_histograms(
    batches: Iterable[pa.RecordBatch],
    bins: Bins,
    target: Classes | Residuals,
    tree: BinaryTree,
    leaves: np.ndarray,
) -> np.ndarray | None:
    """Sum the target by leaf, group and used bin for the given `leaves`. Return None if there are no blocks.

    Adjacent features are bundled into a joint histogram, so each row needs only one update per bundle. Per-feature
    histograms are then recovered as marginals.
    """
    bin_counts, joint_hists = bins.used.sum(axis=1).tolist(), None
    slot_by_node = np.full(len(tree.nodes), -1)
    slot_count = len(leaves) * target.groups
    slot_by_node[leaves] = np.arange(0, slot_count, target.groups)
    bundles = bundle_features(bin_counts, _MAX_JOINT_CELLS // slot_count)
    for columns, labels in read_columns(batches):
        slots = slot_by_node.take(assign_leaves(tree, columns))
        if len(row_indices := np.flatnonzero(slots >= 0)) < len(slots):
            columns = columns.take(row_indices, axis=1)
            labels = labels.take(row_indices)
            slots = slots.take(row_indices)
        groups, values = target.entries(columns, labels)
        joint_hists = joint_hists or [
            np.zeros((slot_count, *bin_counts[bundle]), np.result_type(values))
            for bundle in bundles
        ]
        slots = (slots + groups).astype(
            np.min_scalar_type(max(joint_hist.size for joint_hist in joint_hists))
        )
        for joint_hist, bundle in zip(joint_hists, bundles):
            cells = slots
            for bin_count, bin_indices in zip(bin_counts[bundle], columns[bundle]):
                cells = cells * bin_count + bin_indices
            np.add.at(joint_hist.ravel(), cells.astype(np.intp), values)
    if joint_hists is None:
        return None
    sums = np.hstack(
        [
            marginal
            for joint_hist in joint_hists
            for marginal in _compute_marginals(joint_hist)
        ]
    )
    return sums.reshape(len(leaves), target.groups, -1)


def bundle_features(bin_counts: Sequence[int], max_cells: int) -> list[slice]:
    """Group consecutive features into bundles whose bin counts multiply to at most `max_cells`.

    A feature that exceeds the limit by itself gets its own bundle.
    """
    starts = [0]
    for feature in range(1, len(bin_counts)):
        bundle_shape = bin_counts[starts[-1] : feature + 1]
        if prod(bundle_shape) > max_cells or len(bundle_shape) > _MAX_BUNDLE_SIZE:
            starts.append(feature)
    return list(map(slice, starts, [*starts[1:], len(bin_counts)]))


def _compute_marginals(joint_hist: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the marginal histogram of each axis after the first, keeping the first axis."""
    while joint_hist.ndim > 1:
        yield joint_hist.reshape(*joint_hist.shape[:2], -1).sum(axis=2)
        joint_hist = joint_hist.sum(axis=1)
