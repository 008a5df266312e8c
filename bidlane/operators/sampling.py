"""Deterministic sampling, holdout splits and cross-validation folds.

Randomness comes from hashing a seed with a row's values, never its position, so results do not depend
on partitioning, row order or task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from bidlane.functions.columns import sort_key
from bidlane.operators.joins import skew_safe_join
from bidlane.operators.windows import with_global_position
from bidlane.sources.scratch import materialize

SEED = 44
TEST_FRACTION = 0.3

_COPIES_PER_TASK = 1_000_000
_DRAW_BUCKETS = 1_024


def random_draw(keys: Sequence[str | Column], seed: int) -> Column:
    """Return a pseudorandom value in [0, 1), uniform over distinct keys and identical for equal keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def sample_fraction(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability `fraction`, using only a filter. `keys` must uniquely identify a row."""
    return df.filter(random_draw(keys, seed) < fraction)


def sample_exactly(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows without replacement, or all rows if there are fewer. Duplicates count as separate rows.

    Only a hash of each distinct row is shuffled to count duplicates. A second pass then fetches the sampled rows.
    """
    hashed = df.withColumn("_hash", xxhash64(sort_key(*df.columns)))
    counts = hashed.groupBy("_hash").agg(count("*").alias("_copies"))
    chunks = counts.withColumn(
        "first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_TASK)))
    )
    is_first_chunk = col("first") == 1
    chunks = chunks.filter(is_first_chunk).unionByName(
        chunks.filter(~is_first_chunk).repartition("_hash", "first")
    )
    copy_no = explode(
        sequence("first", least("_copies", col("first") + _COPIES_PER_TASK - 1))
    )
    sampled_hashes = (
        chunks.withColumn("copy_no", copy_no)
        .orderBy(random_draw(["_hash", "copy_no"], seed))
        .limit(size)
    )
    sample_counts = materialize(
        sampled_hashes.groupBy("_hash").agg(count("*").alias("_copies"))
    )
    sampled_rows = skew_safe_join(hashed, sample_counts, ["_hash"]).dropDuplicates(
        ["_hash"]
    )
    return sampled_rows.withColumn(
        "_copies", explode(sequence(lit(1), "_copies"))
    ).select(df.columns)


def with_holdout(
    df: DataFrame, keys: Sequence[str], seed: int = SEED, share: float = TEST_FRACTION
) -> DataFrame:
    """Add `draw` and `is_test`, assigning rows with equal `keys` to the same split."""
    return df.withColumn("draw", random_draw(keys, seed)).withColumn(
        "is_test", col("draw") < share
    )


def fold_number(num_folds: int) -> Column:
    """Assign a cross-validation fold to each row of `with_holdout` output. Rows with equal keys share a fold."""
    return pmod(xxhash64("draw"), lit(num_folds)).cast("int")


def get_training_set(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_test"))


def get_holdout_set(df: DataFrame) -> DataFrame:
    return df.filter(col("is_test"))


def with_exact_holdout(
    df: DataFrame, keys: Sequence[str], seed: int = SEED, share: float = TEST_FRACTION
) -> DataFrame:
    """Add `is_test`, true for exactly the fraction `share` of rows, rounded up. `keys` must uniquely identify a row.

    A histogram of the random draws locates the bin containing the last test row, and only that bin's keys are ranked
    to find the cutoff. Full rows are compared against the cutoff and never shuffled.
    """
    with_draws = df.withColumn("_draw", random_draw(keys, seed))
    sort_columns = ["_draw", *keys]
    draw_bin = floor(col("_draw") * _DRAW_BUCKETS)
    bin_counts = dict(with_draws.groupBy(draw_bin).count().collect())
    bin_offsets = list(
        accumulate(
            (bin_counts.get(bin_index, 0) for bin_index in range(_DRAW_BUCKETS)),
            initial=0,
        )
    )
    test_count = math.ceil(Fraction(str(share)) * bin_offsets[-1])
    cutoff_bin = max(bisect_left(bin_offsets, test_count) - 1, 0)
    ranked = with_global_position(
        with_draws.filter(draw_bin == cutoff_bin).select(*sort_columns),
        sort_columns,
        "_position",
    )
    cutoff = ranked.filter(
        col("_position") == test_count - 1 - bin_offsets[cutoff_bin]
    ).select(struct(*sort_columns))
    return with_draws.withColumn(
        "is_test", struct(*sort_columns) <= cutoff.scalar()
    ).drop("_draw")
