"""Mix sources to target weights by sampling whole documents with subset-sum fitting.

Each source is repeated in full as many times as its target allows. To fill the remaining budget, documents are
counted by exact length; a bounded knapsack sets a quota for each length, and a seeded ordering selects the documents.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from bidlane.llm.tables import broadcast_if_small, sanitize_text
from bidlane.operators.joins import skew_safe_join
from bidlane.operators.windows import (
    row_count,
    with_global_position,
    with_group_windows,
)
from bidlane.sources.scratch import materialize

# Budget reserved for the knapsack, in average-length documents. This leaves ample slack for an exact fit.
_KNAPSACK_DOCUMENTS = 32
_MIN_DOCUMENTS_TO_SPLIT = 500


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size`, the word count of `text` split on ASCII whitespace (0 for null)."""
    word_count = regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return materialize(
        documents_df.select(
            "doc_id", col("source").cast("string"), word_count.alias("size")
        )
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources_df = with_global_position(
        sizes_df.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources_df.select(
        "source",
        get(weights, (col("place") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample to match the source weights.

    Returns one row per row of `sizes_df`, with `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    The budget, `budget_fraction` of the total size, is allocated to sources by `weight`. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed. Sampled sizes sum to the rounded target, or
    as close to it as the document lengths allow. Null is treated as a regular source, and a source without a weight
    gets no budget. Duplicate rows count as separate documents. Documents of size 0 or null are never sampled. A very
    long document is included whole or skipped, whichever leaves its source closer to the target.
    """
    keyed_df = sizes_df.select(
        "doc_id",
        "source",
        _source_key(),
        coalesce("size", lit(0)).cast("long").alias("size"),
    )
    histogram_df = materialize(
        keyed_df.groupBy("key", "size").agg(F.count("*").alias("documents"))
    )
    source_weights_df = weights_df.groupBy(_source_key()).agg(
        F.max("weight").alias("weight")
    )
    sources_df = histogram_df.groupBy("key").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    sources_df = materialize(
        sources_df.join(source_weights_df, "key", "left").fillna({"weight": 0})
    )
    targets_df = sources_df.select(
        "key",
        "source_size",
        _target_size(sources_df, budget_fraction, max_copies).alias("target"),
    )

    def plan_source(histogram: pa.Table) -> pa.Table:
        return _plan_source(histogram, seed)

    # Groups stay small: a source of n words has fewer than sqrt(2n) + 1 distinct lengths, whatever its document count.
    quotas_df = (
        skew_safe_join(histogram_df, targets_df, ["key"])
        .groupBy("key")
        .applyInArrow(
            plan_source,
            "key string, size long, source_size long, target double, passes long, quota long",
        )
    )
    randomized_df = keyed_df.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    ranked_df = with_group_windows(
        randomized_df,
        ["key", "size"],
        ["draw", "doc_id"],
        preceding={"place": row_count()},
        hot_hashes=_find_skewed_keys(histogram_df),
    )
    copies = col("passes") + (col("place") < col("quota")).cast("long")
    plan_df = skew_safe_join(ranked_df, quotas_df, ["key", "size"])
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def replicate_documents(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Explode each document into one row per copy, numbered from 1 in `copy_no`. Document ids must be unique.

    An existing `copy_no` column is preserved; underscores are appended to the new column's name until it is unique.
    """
    copy_col = "copy_no"
    while copy_col in map(str.lower, documents_df.columns):
        copy_col += "_"
    copies_df = plan_df.filter(col("copies") > 0).select(
        "doc_id", col("copies").alias(copy_col)
    )
    return documents_df.join(broadcast_if_small(copies_df), "doc_id").withColumn(
        copy_col, explode(sequence(lit(1), copy_col))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to select so their total size is at or near `budget`.

    All but a small reserve of the budget is allocated proportionally across lengths. This preserves the length
    distribution and keeps the size of the knapsack table independent of the budget.
    """
    reserve = _KNAPSACK_DOCUMENTS * int(lengths @ counts) // max(int(counts.sum()), 1)
    selected = np.zeros_like(counts)
    while (capacity := budget - int(lengths @ selected) - reserve) > reserve:
        allocation = _allocate_proportionally(
            lengths, np.where(lengths <= capacity, counts - selected, 0), capacity, rng
        )
        if not allocation.any():
            break
        selected += allocation
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-length counts, up to `counts`, whose total is closest to `budget`. Ties go to the lower total."""
    max_total = 2 * budget
    # Binary decomposition: bundles of 1, 2, 4, ... documents can represent any count.
    bundles = []
    for length_idx, count in enumerate(
        np.minimum(counts, max_total // lengths).tolist()
    ):
        bundles += [
            (length_idx, min(1 << bit, count + 1 - (1 << bit)))
            for bit in range(count.bit_length())
        ]

    is_reachable = np.arange(max_total + 1) == 0
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if is_reachable[budget]:
            break
        length_idx, num_documents = bundles[bundle_idx]
        num_words = lengths[length_idx] * num_documents
        new_sums = num_words + np.flatnonzero(
            is_reachable[:-num_words] & ~is_reachable[num_words:]
        )
        is_reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, num_documents = bundles[last_bundle[total]]
        selected[length_idx] += num_documents
        total -= lengths[length_idx] * num_documents
    return selected


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _find_skewed_keys(histogram_df: DataFrame) -> list[int]:
    """Return the hashes of the (`key`, `size`) groups with more documents than an average shuffle partition.

    There are fewer such groups than partitions, so they are safe to collect.
    """
    num_partitions = int(
        histogram_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = greatest(
        histogram_df.agg(F.sum("documents") / num_partitions).scalar(),
        lit(_MIN_DOCUMENTS_TO_SPLIT),
    )
    skewed_df = histogram_df.filter(col("documents") > skew_threshold).select(
        xxhash64("key", "size")
    )
    return [key_hash for (key_hash,) in skewed_df.collect()]


def _target_size(
    sources_df: DataFrame, budget_fraction: float, max_copies: int
) -> Column:
    """Compute each source's target size by water-filling.

    The level, in words per unit of weight, rises until the excess from capped sources is fully redistributed.
    """
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum(
            budget_fraction * col("source_size") - when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return least(weight * level, cap)
        level = next_level


def _plan_source(histogram: pa.Table, seed: int) -> pa.Table:
    """For each length in one source, compute the full `passes` and the `quota` of documents that get an extra copy."""
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    passes, budget = divmod(
        round(histogram["target"][0].as_py()),
        max(histogram["source_size"][0].as_py(), 1),
    )
    rng = np.random.default_rng(
        [seed, zlib.crc32(histogram["key"][0].as_py().encode())]
    )
    has_words = lengths > 0
    quotas = np.zeros_like(counts)
    quotas[has_words] = fit_budget(lengths[has_words], counts[has_words], budget, rng)
    passthrough_columns = {
        name: histogram[name] for name in ("key", "size", "source_size", "target")
    }
    return pa.table(
        {
            **passthrough_columns,
            "passes": passes * has_words.astype(np.int64),
            "quota": quotas,
        }
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """Scale `counts`, with stochastic rounding, by the largest fraction whose total word count fits in `capacity`."""
    rounding_offsets = rng.random(len(counts))
    low = 0.0
    high = 1.0
    for _ in range(53):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if lengths @ np.floor(counts * mid + rounding_offsets) <= capacity
            else (low, mid)
        )
    return np.minimum(
        np.floor(counts * low + rounding_offsets).astype(np.int64), counts
    )
