"""Helpers to filter, sample and annotate documents with minimal shuffling of their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from bidlane.sources.scratch import materialize

# Broadcast a join side with at most this many numeric values (tens of megabytes as a hash table).
BROADCAST_VALUES = 2_000_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def sanitize_text(name: str = "text") -> Column:
    """Make a column safe to decode in Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def is_finite_vector(name: str = "vector") -> Column:
    """Return a predicate that filters out null arrays and arrays with a null, NaN or infinite element."""
    return forall(name, lambda x: F.abs(x.cast("double")) < float("inf"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap. With long texts and Spark's default batch size, this adds up
    to hundreds of megabytes and gets executors killed for exceeding their memory limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a numeric table for a join with texts, and broadcast it if it has at most `BROADCAST_VALUES` values.

    Larger tables fall back to a shuffle join with the same result. Pass `values_per_row` if the rows contain arrays.
    """
    materialized = materialize(df)
    row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
    num_values = materialized.agg(F.sum(row_size)).first()[0] or 0
    return broadcast(materialized) if num_values <= BROADCAST_VALUES else materialized


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the lowest `count` threshold that at most `max_rows` rows reach, so they can be collected safely.

    Only the distinct counts are fetched to the driver; there are fewer of them than the square root of twice their sum.
    """
    total_rows = 0
    for count, num_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > max_rows:
            return count + 1
    return 0


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` with `rejected` on `doc_id`, preserving column order."""
    ids = broadcast_if_small(rejected.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest, keeping the row whose text sorts last for each id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    rows_with_id = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return rows_with_id
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = struct("*")
    ranked = rows_with_id.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank")
    )
    ranked = ranked.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )
    return deduplicated.unionByName(
        rows_with_id.join(duplicate_ids, "doc_id", "left_anti")
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return the unique `doc_id` and non-null `text` of each document; see `deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), sanitize_text())
    )


def deterministic_rand(seed: int, *columns: str) -> Column:
    """Hash `seed` and `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(lit(seed), *columns), lit(1 << 53)) / float(1 << 53)


def sample_training_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample about `size` rows by hashing `key`, or return all rows if there are at most `size`."""
    return df.filter(deterministic_rand(seed, key) < size / max(df.count(), 1))
