"""A classification tree of arbitrary depth whose nodes are stored in a table.

With only a few rows per leaf, a tree is about as large as its training data. MLlib assembles all nodes on the driver
and limits depth to 30. Here the driver holds only the top tree (`crown`): nodes with more than one block of rows,
which are split level by level using counts aggregated by Spark. Its leaves are the roots of subtrees (branches) that
each cover at most one block of rows. Each branch is grown by a single task and stored as one row. At prediction time,
rows are shuffled to their branch.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, product
from math import ceil
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from bidlane.models.learners import LABEL, Learner
from bidlane.models.persistence import StoredModel
from bidlane.models.trees.binning import Bins, block_rows, feature_values, fit_bins
from bidlane.models.trees.columns import (
    COLUMN_BLOCK_SCHEMA,
    Classes,
    ColumnChunk,
    column_block,
    concat_chunks,
    assign_leaves,
    read_columns,
    store_columns,
    aggregate_histograms,
)
from bidlane.models.trees.gini import ClassCounts, GiniTreeBuilder, Splits
from bidlane.models.trees.nodes import (
    TREE_SCHEMA,
    BinaryTree,
    deserialize_trees,
    serialize_trees,
)
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize

# A (`max_depth`, `min_split_lines`) pair.
PruningLimit = tuple[int, int]

# Histogram memory budget per task for one scan: 128 MB.
_CELLS_PER_SCAN = 16 << 20


@dataclass(frozen=True)
class DeepTree(Learner):
    """Decision tree learner that treats each integer label as a class. See `GiniTreeBuilder` for hyperparameters."""

    prediction_type: ClassVar[str] = "bigint"

    max_depth: int = 40
    min_leaf_lines: int = 2
    min_split_lines: int = 2

    @property
    def growth(self) -> GiniTreeBuilder:
        return GiniTreeBuilder(
            self.max_depth, self.min_leaf_lines, self.min_split_lines
        )

    def fit(self, examples: DataFrame) -> list[Transformer]:
        training = _Training.of(examples)
        builder = self.growth
        top_tree = training.crown(builder)

        def grow_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, leaf, chunks in _iter_branch_chunks(batches):
                ((columns, labels),) = concat_chunks(chunks)
                yield from serialize_trees(
                    {
                        leaf: builder.grow(
                            columns.T.copy(), labels, top_tree["depth"][leaf]
                        )
                    }
                ).to_batches()

        branches_df = _partition_by_branch(top_tree, training.blocks).mapInArrow(
            grow_branch, TREE_SCHEMA
        )
        return [DeepTreeModel(training.bins, top_tree, materialize(branches_df))]


def evaluate_pruned_trees(
    train_df: DataFrame,
    validation_df: DataFrame,
    base_learner: DeepTree,
    leaf_sizes: Sequence[int],
    limits: Sequence[PruningLimit],
) -> dict[DeepTree, float]:
    """Return the validation accuracy of `base_learner` for each combination of `min_leaf_lines` and pruning limit.

    All leaf sizes share the same bins. Sizes that allow every split of a top tree also share that tree and its shuffle.
    """
    training, remaining_sizes, accuracies = (
        _Training.of(train_df),
        sorted(set(leaf_sizes)),
        {},
    )
    validation_blocks = store_columns(
        validation_df.select(feature_values(validation_df), LABEL), training.bins
    )
    row_count = validation_df.count()
    while remaining_sizes:
        top_tree = training.crown(
            replace(base_learner, min_leaf_lines=remaining_sizes[0]).growth
        )
        sizes = [
            size
            for size in remaining_sizes
            if size <= top_tree["weight"][1:].min(initial=np.inf)
        ]
        builders = [replace(base_learner, min_leaf_lines=size).growth for size in sizes]
        correct_counts = _count_correct_predictions(
            top_tree,
            _partition_by_branch(top_tree, training.blocks, validation_blocks),
            builders,
            limits,
        )
        for (size, (depth, min_split_rows)), correct_count in zip(
            product(sizes, limits), correct_counts, strict=True
        ):
            accuracies[DeepTree(depth, size, min_split_rows)] = (
                correct_count / row_count
            )
        remaining_sizes = remaining_sizes[len(sizes) :]
    return accuracies


class DeepTreeModel(StoredModel):
    """Decision tree model that adds `prediction` to a batch DataFrame.

    `branches` has one `TREE_SCHEMA` row per branch, keyed by its leaf ID in the top tree (`crown`).
    """

    takes_arrays = True

    def __init__(self, bins: Bins, top_tree: BinaryTree, branches_df: DataFrame):
        super().__init__()
        self.bins = bins
        self.crown = top_tree
        self.branches = branches_df

    @property
    def depth(self) -> int:
        return max(
            self.crown.depth,
            self.branches.agg(F.max(array_max("depth"))).first()[0] or 0,
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total gain. Named to match MLlib's tree models."""
        gains = np.bincount(
            self.crown["feature"], self.crown["gain"], len(self.bins.thresholds)
        )
        nodes_df = self.branches.select(inline(arrays_zip("feature", "gain")))
        for feature, gain in nodes_df.groupBy("feature").sum("gain").collect():
            gains[feature] += gain
        return DenseVector(gains / (gains.sum() or 1))

    def with_pruned_answers(
        self, df: DataFrame, limits: Sequence[PruningLimit], name: str
    ) -> DataFrame:
        """Add an array column `name` with one prediction per (`max_depth`, `min_split_lines`) pruning limit.

        Lowering `max_depth` or raising `min_split_lines` leaves the remaining splits unchanged, so the predictions
        match those of trees trained with these hyperparameters.
        """
        bins, top_tree = self.bins, self.crown

        def predict_group(rows: pa.Table, serialized_branches: pa.Table) -> pa.Table:
            binned = bins.of(rows["values"].combine_chunks())
            predictions = np.empty((len(rows), len(limits)), np.int64)
            branches = deserialize_trees(serialized_branches)
            for i, limit in enumerate(limits):
                leaves = top_tree.pruned(*limit).reach(binned)
                predictions[:, i] = top_tree["value"][leaves]
                for leaf, branch in branches.items():
                    predictions[leaves == leaf, i] = branch.pruned(*limit).predict(
                        binned[leaves == leaf]
                    )
            prediction_lists = pa.FixedSizeListArray.from_arrays(
                predictions.ravel(), len(limits)
            ).cast(pa.list_(pa.int64()))
            return pa.table({"_row": rows["_row"], name: prediction_lists})

        key_columns = {
            "_branch": _predict_leaf(top_tree, bins, feature_values(df)),
            "_row": monotonically_increasing_id(),
        }
        keyed_df = materialize(df.withColumns(key_columns))
        # Salt the branch key so that each group holds about one block of rows at most, regardless of skew.
        salt_counts_df = keyed_df.groupBy("_branch").agg(
            F.ceil(count("*") / block_rows(df.sparkSession)).alias("pieces")
        )
        salted_rows = skew_safe_join(
            keyed_df.select("_branch", "_row", feature_values(df)),
            salt_counts_df,
            ["_branch"],
        )
        salted_rows = salted_rows.withColumn(
            "piece", pmod(xxhash64("_row"), "pieces")
        ).groupBy("_branch", "piece")
        branches_df = self.branches.join(
            salt_counts_df.withColumnRenamed("_branch", "tree"), "tree"
        )
        branches_df = branches_df.withColumn(
            "copy", explode(sequence(lit(0), col("pieces") - 1))
        ).drop("pieces")
        predictions_df = salted_rows.cogroup(
            branches_df.groupBy("tree", "copy")
        ).applyInArrow(predict_group, f"_row long, {name} array<long>")
        return keyed_df.join(predictions_df, "_row").drop(*key_columns)

    def write_to(self, folder: Folder) -> None:
        folder.spark.createDataFrame(serialize_trees({0: self.crown})).write.parquet(
            folder.path_of("crown")
        )
        self.branches.write.parquet(folder.path_of("branches"))
        folder.create_json("thresholds.json", self.bins.thresholds)

    @classmethod
    def read_from(cls, folder: Folder) -> "DeepTreeModel":
        top_tree_df, branches_df = (
            folder.spark.read.parquet(folder.path_of(name))
            for name in ("crown", "branches")
        )
        return cls(
            Bins(folder.read_json("thresholds.json")),
            deserialize_trees(top_tree_df.toArrow())[0],
            branches_df,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.with_pruned_answers(dataset, [(np.inf, 0)], "prediction")
        return scored_df.withColumn("prediction", col("prediction")[0])


def _predict_leaf(top_tree: BinaryTree, bins: Bins, values: Column) -> Column:
    @arrow_udf("long")
    def find_leaf(batch: pa.Array) -> pa.Array:
        return pa.array(top_tree.reach(bins.of(batch)))

    return find_leaf(values)


@dataclass(frozen=True)
class _Training:
    examples: DataFrame
    bins: Bins
    blocks: DataFrame

    @classmethod
    def of(cls, examples: DataFrame) -> "_Training":
        df = examples.select(feature_values(examples), LABEL)
        bins = fit_bins(df)
        return cls(examples, bins, store_columns(df, bins))

    @cached_property
    def classes(self) -> Classes:
        return Classes.of(self.examples)

    def crown(self, builder: GiniTreeBuilder) -> BinaryTree:
        top_tree, level = BinaryTree.leaf(), np.arange(1)
        top_tree["weight"][0] = self.examples.count()
        while len(
            level := level[
                top_tree["weight"][level] > block_rows(self.blocks.sparkSession)
            ]
        ):
            num_scans = min(
                ceil(
                    len(level)
                    * self.classes.groups
                    * self.bins.used.size
                    / _CELLS_PER_SCAN
                ),
                len(level),
            )
            splits = np.hstack(
                [
                    self._best_splits(top_tree, nodes, builder)
                    for nodes in np.array_split(level, num_scans)
                ]
            )
            level = builder.extend(top_tree, level, Splits(*splits))
        return top_tree

    def _best_splits(
        self, top_tree: BinaryTree, nodes: np.ndarray, builder: GiniTreeBuilder
    ) -> np.ndarray:
        """Find the best `Splits` for the given top tree leaves. Each node's group holds one histogram per task."""
        bins, classes = self.bins, self.classes

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (
                histograms := aggregate_histograms(
                    batches, bins, classes, top_tree, nodes
                )
            ) is not None:
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "lines": [histogram.tobytes() for histogram in histograms],
                    }
                )

        def to_sparse_counts(counts: np.ndarray) -> ClassCounts:
            class_ids, bin_ids = np.nonzero(counts)
            return ClassCounts(
                np.zeros_like(class_ids),
                classes.labels[class_ids],
                bin_ids,
                counts[class_ids, bin_ids],
            )

        def choose_split(partials: pa.Table) -> pa.Table:
            counts = sum(
                np.frombuffer(partial.as_py()) for partial in partials["lines"]
            ).reshape(classes.groups, -1)
            best_split = builder.best_splits(
                map(to_sparse_counts, bins.spread(counts).transpose(1, 0, 2))
            )
            return pa.table(
                {
                    "node": partials["node"][:1],
                    "split": [np.array(best_split, float).ravel()],
                }
            )

        histograms_df = self.blocks.mapInArrow(
            aggregate_partition, "node long, lines binary"
        )
        splits_df = histograms_df.groupBy("node").applyInArrow(
            choose_split, "node long, split array<double>"
        )
        return np.transpose([split for _, split in sorted(splits_df.collect())])


def _partition_by_branch(
    top_tree: BinaryTree,
    train_blocks: DataFrame,
    validation_blocks: DataFrame | None = None,
) -> DataFrame:
    """Split column blocks into one partition per `branch`, with training rows before validation (`is_asked`) rows.

    A leaf that is still oversized, for example because of many duplicate rows, cannot be split and needs no branch.
    Its training rows are dropped and its validation rows are spread across all partitions.
    """
    is_leaf = top_tree["left"] == np.arange(len(top_tree.nodes))
    branches = np.flatnonzero(
        is_leaf & (top_tree["weight"] <= block_rows(train_blocks.sparkSession))
    )
    # Schedule the largest branches first to avoid straggler tasks.
    partition_by_leaf = {
        int(leaf): i
        for i, leaf in enumerate(branches[np.argsort(-top_tree["weight"][branches])])
    }

    def split_blocks(blocks: DataFrame, is_validation: bool) -> DataFrame:
        def split_by_leaf(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns, labels in read_columns(batches):
                leaves = assign_leaves(top_tree, columns)
                order = np.argsort(leaves, kind="stable")
                for row_indices in np.split(
                    order, np.flatnonzero(np.diff(leaves[order])) + 1
                ):
                    if (
                        leaf := int(leaves[row_indices[0]])
                    ) in partition_by_leaf or is_validation:
                        partition_id = partition_by_leaf.get(
                            leaf, TaskContext.get().partitionId()
                        )
                        yield column_block(
                            columns.take(row_indices, axis=1),
                            labels[row_indices],
                            branch=leaf,
                            task=partition_id,
                        )

        chunks_df = blocks.mapInArrow(
            split_by_leaf, f"{COLUMN_BLOCK_SCHEMA}, branch long, task long"
        )
        return chunks_df.withColumn("is_asked", lit(is_validation))

    combined_df = (
        split_blocks(train_blocks, False)
        if validation_blocks is None
        else split_blocks(train_blocks, False).union(
            split_blocks(validation_blocks, True)
        )
    )
    return combined_df.repartitionById(
        len(partition_by_leaf) or 1, col("task").cast("int")
    ).sortWithinPartitions("is_asked", "branch")


def _iter_branch_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, int, Iterator[ColumnChunk]]]:
    """Yield (`is_asked`, `branch`, chunks) for each group in one partition of the `_partition_by_branch` output."""
    keyed_chunks = (
        row
        for batch in batches
        for row in zip(
            batch["is_asked"].to_pylist(),
            batch["branch"].to_pylist(),
            read_columns([batch]),
        )
    )
    for key, group in groupby(keyed_chunks, lambda row: row[:2]):
        yield *key, (chunk for *_, chunk in group)


def _count_correct_predictions(
    top_tree: BinaryTree,
    partitioned_df: DataFrame,
    builders: list[GiniTreeBuilder],
    limits: Sequence[PruningLimit],
) -> list[int]:
    """Count correct validation predictions per builder and pruning limit, given the `_partition_by_branch` output.

    Each branch is grown and evaluated in the same task, so it is never shuffled or collected.
    """
    rows_per_block = block_rows(partitioned_df.sparkSession)

    def grow_and_evaluate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct_counts = np.zeros((len(builders), len(limits)), np.int64)
        branches = {}
        for is_validation, leaf, chunks in _iter_branch_chunks(batches):
            trees = branches.setdefault(leaf, [])
            for columns, labels in concat_chunks(
                chunks, rows_per_block if is_validation else np.inf
            ):
                binned = columns.T.copy()
                if is_validation:
                    correct_counts += _count_correct_in_branch(
                        top_tree, leaf, trees, binned, labels, limits
                    )
                    continue
                for builder in builders:
                    trees.append(
                        builder.grow(
                            binned, labels, top_tree["depth"][leaf], *trees[-1:]
                        )
                    )
        yield pa.record_batch(
            {"setting": np.arange(correct_counts.size), "hits": correct_counts.ravel()}
        )

    totals_df = (
        partitioned_df.mapInArrow(grow_and_evaluate, "setting long, hits long")
        .groupBy("setting")
        .sum("hits")
    )
    return [correct_count for _, correct_count in sorted(totals_df.collect())]


def _count_correct_in_branch(
    top_tree: BinaryTree,
    leaf: int,
    trees: Sequence[BinaryTree],
    binned: np.ndarray,
    labels: np.ndarray,
    limits: Sequence[PruningLimit],
) -> np.ndarray:
    """Count correct predictions per tree and pruning limit, for rows that all reach `leaf` in the top tree.

    `trees` is empty for an oversized leaf, which has no branch.
    """
    pruned_leaves = np.concatenate(
        [top_tree.pruned(*limit).reach(binned[:1]) for limit in limits]
    )
    top_counts = [
        np.count_nonzero(labels == prediction)
        for prediction in top_tree["value"][pruned_leaves]
    ]
    branch_counts = []
    for tree in trees:
        nodes, node_counts = np.zeros(len(labels), np.int64), np.zeros(
            len(tree.nodes), np.int64
        )
        for _ in range(tree.depth + 1):
            # Rows stay in their leaf on later steps, so take the maximum to avoid double counting.
            node_counts = np.maximum(
                node_counts,
                np.bincount(
                    nodes[tree["value"][nodes] == labels], minlength=len(node_counts)
                ),
            )
            nodes = tree.step(binned, nodes)
        branch_counts.append(
            [node_counts[tree.leaves_when_pruned(*limit)].sum() for limit in limits]
        )
    return np.where(pruned_leaves == leaf, branch_counts or top_counts, top_counts)
