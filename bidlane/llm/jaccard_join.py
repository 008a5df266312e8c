"""Self-join documents on the Jaccard similarity of their word shingles using a MinHash LSH forest.

Each tree labels a document with a string of MinHash digits. The sorted labels form an implicit trie, where a node is
a run of adjacent labels with a common prefix. Prefixes are shortened until the target recall is reached, and documents
that share a node become candidate pairs for exact verification (Bawa, Condie and Ganesan, "LSH forest", 2005).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from bidlane.llm.components import find_connected_components
from bidlane.llm.minhash import (
    collision_probability,
    split_lowercase_words,
    build_shingles,
)
from bidlane.llm.tables import (
    prepare_texts,
    broadcast_if_small,
    configure_arrow_batch_size,
)
from bidlane.llm.text_arrays import (
    matrix_to_binary_array,
    to_list_array,
    splitmix64_finalize,
    iter_text_slices,
)
from bidlane.llm.verification import SETS_PER_BLOCK, verify_candidate_pairs
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize


@dataclass(frozen=True)
class LshForest:
    """Configuration for an LSH forest of `trees` tries, each `depth` digits deep.

    A pair at the similarity threshold collides with probability at least `recall`; more similar pairs are more likely
    to collide. Nodes with at most `few` documents target `sparse_recall` instead, because a single missed edge there
    would split a cluster and extra candidates are cheap to verify.
    """

    trees: int = 24
    depth: int = 6
    recall: float = 0.9999
    sparse_recall: float = 0.99999
    few: int = 4


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    forest: LshForest = LshForest(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: `doc_id`, `class_id`, `n_links` and `copy_of`.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`. Words are
    split on whitespace and lowercased; a text with fewer than `shingle_size` words is a single shingle. `n_links` is
    the document's number of neighbours, `class_id` is the minimum id in its connected component, and `copy_of` is the
    minimum id with identical words. Such exact duplicates are collapsed into one document for the join.

    Null texts and texts without words have no edges. Signatures and verification use all of a text's shingles,
    regardless of length. Documents are deduplicated as in `tables.deduplicate_by_id`.
    """
    if (
        not 0 < threshold <= 1
        or collision_probability(threshold, 1, forest.trees) < forest.recall
    ):
        raise ValueError(
            f"{forest.trees} trees cannot reach a recall of {forest.recall} at similarity {threshold}"
        )
    configure_arrow_batch_size(documents.sparkSession)
    texts = prepare_texts(documents)
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, shingle_size, forest),
            "doc_id long, content binary, size long, labels array<binary>",
        )
    )
    content_groups = signatures.groupBy("content").agg(
        F.min("doc_id").alias("id"), count("*").alias("weight")
    )
    canonical_ids = materialize(
        skew_safe_join(
            signatures.select("doc_id", "content"), content_groups, ["content"]
        ).drop("content")
    )
    duplicate_ids = broadcast_if_small(
        canonical_ids.filter("doc_id != id").select("doc_id")
    )

    leaves = signatures.join(duplicate_ids, "doc_id", "left_anti").select(
        explode("labels").alias("label"), col("doc_id").alias("id"), "size"
    )
    sorted_leaves = leaves.repartitionByRange("label", "id").sortWithinPartitions(
        "label"
    )
    buckets = sorted_leaves.mapInArrow(
        lambda batches: _assign_prefix_nodes(batches, threshold, forest),
        "bucket long, id long, size long",
    )

    def load_shingle_sets(ids: DataFrame) -> DataFrame:
        weights = canonical_ids.select("doc_id", "weight").join(
            ids.withColumnRenamed("id", "doc_id"), "doc_id"
        )
        return texts.join(broadcast_if_small(weights), "doc_id").mapInArrow(
            lambda batches: _compute_shingle_batches(batches, shingle_size),
            "id long, weight long, shingles array<long>",
        )

    edges = verify_candidate_pairs(
        materialize(buckets), load_shingle_sets, threshold, block_sets
    )
    components = (
        edges.groupBy("id")
        .agg(F.sum("partners").alias("partners"))
        .join(find_connected_components(edges), "id", "left")
    )
    clusters = texts.select("doc_id").join(
        skew_safe_join(canonical_ids, components, ["id"], "left"), "doc_id", "left"
    )
    return clusters.select(
        "doc_id",
        coalesce("root", "id", "doc_id").alias("class_id"),
        (coalesce("weight", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
            "n_links"
        ),
        coalesce("id", "doc_id").alias("copy_of"),
    )


def _iter_shingled_slices(batches: Iterator[pa.RecordBatch], shingle_size: int):
    """Yield each batch slice with its shingles, dropping rows that have no words."""
    for batch in iter_text_slices(batches):
        words = split_lowercase_words(batch["text"])
        nonempty_rows = np.flatnonzero(np.diff(words.bounds))
        shingles = build_shingles(
            words.hashes(),
            words.bounds[nonempty_rows],
            words.bounds[nonempty_rows + 1],
            shingle_size,
        )
        yield batch.drop_columns("text").take(nonempty_rows), shingles


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_size: int, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit content hash and one label per tree: the tree index, then 16-bit MinHash digits."""
    for batch, shingles in _iter_shingled_slices(batches, shingle_size):
        labels = np.empty((len(batch), forest.trees, 1 + forest.depth), np.uint16)
        labels[:, :, 0] = np.arange(forest.trees)
        digits = splitmix64_finalize(
            shingles.signatures(forest.trees * forest.depth).astype(np.uint64)
        )
        labels[:, :, 1:] = digits.reshape(len(batch), forest.trees, forest.depth)
        doc_slices = map(slice, shingles.bounds, shingles.bounds[1:])
        columns = {
            "doc_id": batch["doc_id"],
            "content": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.hashes[doc_slice])
                    for doc_slice in doc_slices
                ],
                pa.binary(),
            ),
            "size": np.diff(shingles.bounds),
            "labels": to_list_array(
                np.arange(len(batch) + 1) * forest.trees,
                matrix_to_binary_array(labels.reshape(-1, 1 + forest.depth)),
            ),
        }
        yield pa.record_batch(columns)


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    for batch, shingles in _iter_shingled_slices(batches, shingle_size):
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "weight": batch["weight"],
                "shingles": shingles.as_lists(),
            }
        )


def _assign_prefix_nodes(
    batches: Iterator[pa.RecordBatch], threshold: float, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Assign each sorted label to a trie node by shortening its prefix to meet the target recall, dropping singletons.

    A node at a batch boundary may continue in another batch or task, so it is treated as large. The bucket id is the
    hash of the prefix, so the parts of such a node end up in the same bucket.
    """
    for batch in batches:
        labels = np.frombuffer(
            b"".join(batch["label"].to_numpy(zero_copy_only=False)), np.uint16
        )
        labels = labels.reshape(len(batch), 1 + forest.depth)
        prefix_matches = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1)
        depths = np.full(len(batch), forest.depth)
        node_sizes = _node_sizes(prefix_matches[:, forest.depth])
        for depth in range(forest.depth, 1, -1):
            recall = collision_probability(threshold, depth, forest.trees)
            parent_sizes = _node_sizes(prefix_matches[:, depth - 1])
            target_recall = np.where(
                parent_sizes <= forest.few,
                max(forest.sparse_recall, forest.recall),
                forest.recall,
            )
            use_parent = (depths == depth) & (recall < target_recall)
            depths[use_parent], node_sizes[use_parent] = (
                depth - 1,
                parent_sizes[use_parent],
            )

        candidate_rows = np.flatnonzero(node_sizes > 1)
        bucket_ids = np.zeros(len(candidate_rows), np.uint64)
        for depth, digits in enumerate(labels[candidate_rows].T):
            bucket_ids = np.where(
                depth <= depths[candidate_rows],
                splitmix64_finalize(bucket_ids + digits + np.uint64(1)),
                bucket_ids,
            )
        yield batch.select(["id", "size"]).take(candidate_rows).add_column(
            0, "bucket", pa.array(bucket_ids.view(np.int64))
        )


def _node_sizes(matches_next: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(
        np.flatnonzero(np.concatenate(([True], ~matches_next, [True])))
    )
    sizes = run_lengths.astype(float)
    sizes[[0, -1]] = np.inf
    return np.repeat(sizes, run_lengths)
