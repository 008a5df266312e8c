"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Each dimension is treated as a term. A block is a short range of vectors whose per-dimension minima and maxima give an
upper bound on their scores. A query visits blocks in descending order of bound and stops once the bounds fall below its
k-th score (Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning", 2024). Queries are
processed in lockstep, so all queries that reach a block are scored against it in a single matrix multiplication.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from bidlane.llm.tables import is_finite_vector

# Small tables are still split into one shard per core, down to this shard size.
_MIN_SHARD_ROWS = 256
# Number of upper bounds (one per query and block) held in memory at once.
_BOUNDS_PER_BATCH = 1 << 22
_NO_SCORE = np.iinfo(np.int64).min
_OVERFLOW = np.iinfo(np.int64).max
# Integer addition and multiplication are exact in float32 up to this value.
_MAX_EXACT_FLOAT32_INT = 2.0**24


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Vectors are never dropped for
    their magnitude: a component that overflows 64 bits raises an error, as does an overflowing score in a ranking.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow = raise_error(
            format_string("A component of vector %s overflows 64 bits", "vec_id")
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow)

    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite_vector("embedding")
    )
    return valid_rows.select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("vector"),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_size: int = 16,
    shard_rows: int = 32_768,
    batch_queries: int = 8_192,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the output schema of `quantize`. A query never matches its own id, and ties go to the lower
    `vec_id`. Shorter vectors are zero-padded. Duplicate rows in `vectors` are separate candidates; queries with the
    same id share one ranking. Each batch of about `batch_queries` queries is cogrouped with each shard of about
    `shard_rows` vectors, so neither input is broadcast and task memory is independent of their sizes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "vector").distinct()
    vectors = vectors.select("vec_id", "vector")
    spark = vectors.sparkSession
    n_rows = vectors.count()
    n_batches = ceil(queries.count() / batch_queries) or 1
    n_shards = max(
        ceil(n_rows / shard_rows),
        min(n_rows // _MIN_SHARD_ROWS + 1, spark.sparkContext.defaultParallelism),
    )
    # Set the partition count explicitly, since AQE would coalesce these groups by byte size rather than compute cost.
    n_partitions = min(
        4 * n_shards * n_batches, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_shard_and_batch(
        df: DataFrame, shard: Column, batch: Column
    ) -> GroupedData:
        keyed = df.select(
            "vec_id", "vector", shard.alias("shard"), batch.alias("batch")
        )
        return keyed.repartition(n_partitions, "shard", "batch").groupBy(
            "shard", "batch"
        )

    def search(query_batch: pa.Table, vector_shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, vector_shard, k, block_size)

    shard_top_k = (
        group_by_shard_and_batch(
            queries, _explode_partition_ids(n_shards), _hash_partition_id(n_batches)
        )
        .cogroup(
            group_by_shard_and_batch(
                vectors, _hash_partition_id(n_shards), _explode_partition_ids(n_batches)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
    overflow = raise_error(
        format_string("The score of %s and %s overflows 64 bits", "query_id", "vec_id")
    )
    return ranked.withColumn(
        "score", when(F.abs("score") < _OVERFLOW, col("score")).otherwise(overflow)
    )


class TopKAccumulator:
    """The `ids` and `scores` of each query's top `k` candidates, in rank order. Empty slots hold `_NO_SCORE`."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.own_ids, self.k = query_ids, k
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), _NO_SCORE)
        self._waiting, self._waiting_count = [], 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the candidates that outrank their query's k-th result. `scores` is a query-by-id matrix."""
        rows, columns = np.divmod(
            np.flatnonzero(scores >= self.scores[queries, -1:]), len(ids)
        )
        queries = queries[rows]
        ids = ids[columns]
        scores = scores[rows, columns].astype(np.int64)
        mask = ((scores > self.scores[queries, -1]) | (ids < self.ids[queries, -1])) & (
            ids != self.own_ids[queries]
        )
        self._waiting.append((queries[mask], ids[mask], scores[mask]))
        self._waiting_count += np.count_nonzero(mask)
        if self._waiting_count > self.scores.size:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top-k lists."""
        all_queries = np.arange(len(self.own_ids))
        current = (all_queries.repeat(self.k), self.ids.ravel(), self.scores.ravel())
        queries, ids, scores = map(np.concatenate, zip(current, *self._waiting))
        order = np.lexsort((ids, ~scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], all_queries)[:, None] + np.arange(self.k)
        ]
        self.ids, self.scores, self._waiting, self._waiting_count = (
            ids[top_indices],
            scores[top_indices],
            [],
            0,
        )


class BlockIndex:
    """A shard's vectors split into blocks, each with a forward index and per-dimension minima and maxima."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, block_size: int):
        order = _order_by_similarity(matrix, block_size)
        starts = np.arange(0, len(matrix), block_size)
        ids, matrix = ids[order], matrix[order]
        self.ids = np.split(ids, starts[1:])
        self.forward = np.split(matrix, starts[1:])
        self.highest = np.maximum.reduceat(matrix, starts).astype(float)
        self.lowest = np.minimum.reduceat(matrix, starts).astype(float)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a block-by-query matrix of upper bounds on the scores of each block's vectors."""
        rounding_margin = 1e-12 * (
            np.abs(queries) @ np.maximum(self.highest, -self.lowest).max(axis=0)
        )
        signed_components = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return (
            np.hstack([self.highest, self.lowest]) @ signed_components.T
            + rounding_margin
        )

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[TopKAccumulator, np.ndarray]:
        """Return the top `k` vectors and the number of blocks scored for each query."""
        bounds = self.bounds(queries)
        top_k = TopKAccumulator(query_ids, k)
        n_scored = np.zeros(len(queries), np.int64)
        sorted_bounds = np.sort(bounds, axis=0)[::-1]
        n_visited = 0
        prev_thresholds = np.inf
        while (
            n_visited < len(bounds)
            and (sorted_bounds[n_visited] >= top_k.scores[:, -1]).any()
        ):
            # Each query visits its next blocks in bound order. The range grows geometrically to limit the pass count.
            n_visited = min(8 * n_visited + 4, len(bounds))
            thresholds = sorted_bounds[n_visited - 1]
            should_score = (bounds < prev_thresholds) & (
                bounds >= np.maximum(thresholds, top_k.scores[:, -1])
            )
            for block in np.flatnonzero(should_score.any(axis=1)):
                active = np.flatnonzero(should_score[block])
                top_k.offer(
                    active,
                    self.ids[block],
                    _compute_inner_products(
                        queries.take(active, axis=0), self.forward[block]
                    ),
                )
            top_k.settle()
            prev_thresholds = thresholds
            n_scored = n_scored + should_score.sum(axis=0)
        return top_k, n_scored


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the inner product of each query with each vector.

    NumPy integers overflow silently, so if overflow is possible, use Python integers and clip to +/-`_OVERFLOW`.
    """
    if (
        queries.dtype == np.int64
        and (np.abs(queries, dtype=float) @ np.abs(vectors, dtype=float).T).max()
        >= 2.0**62
    ):
        return (
            (queries.astype(object) @ vectors.astype(object).T)
            .clip(-_OVERFLOW, _OVERFLOW)
            .astype(np.int64)
        )
    return queries @ vectors.T


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, block_size: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(vectors):
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, vectors)
            ),
        )
        query_matrix = _to_matrix(queries["vector"], n_dims)
        shard_matrix = _to_matrix(vectors["vector"], n_dims)
        if (
            np.linalg.norm(query_matrix, axis=1).max()
            * np.linalg.norm(shard_matrix, axis=1).max()
            < _MAX_EXACT_FLOAT32_INT
        ):
            query_matrix = query_matrix.astype(np.float32)
            shard_matrix = shard_matrix.astype(np.float32)
        index = BlockIndex(vectors["vec_id"].to_numpy(), shard_matrix, block_size)
        query_ids = queries["vec_id"].to_numpy()
        step = max(_BOUNDS_PER_BATCH // len(index.ids), 1)
        for i in range(0, len(query_matrix), step):
            top_k, _ = index.search(
                query_matrix[i : i + step],
                query_ids[i : i + step],
                min(k, len(shard_matrix)),
            )
            rows, ranks = np.nonzero(top_k.scores != _NO_SCORE)
            results.append(
                np.stack(
                    [
                        top_k.own_ids[rows],
                        top_k.ids[rows, ranks],
                        top_k.scores[rows, ranks],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _order_by_similarity(matrix: np.ndarray, block_size: int) -> np.ndarray:
    """Return a row order that tightens block bounds by recursively bisecting on the highest-variance dimension."""

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= block_size:
            return rows
        rows = rows[np.argsort(matrix[rows, matrix[rows].var(axis=0).argmax()])]
        mid = ceil(len(rows) / block_size) // 2 * block_size
        return np.concatenate([bisect_rows(rows[:mid]), bisect_rows(rows[mid:])])

    return bisect_rows(np.arange(len(matrix)))
