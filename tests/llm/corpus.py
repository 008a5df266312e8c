"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidlane.sources.scratch import create_small_dataframe

# Column names that the operators also use internally.
CLASHING_NAMES = "id key size count score spans start end first weight rate row rank place label copies".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words with a negligible probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7)) for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, -1 - seed)[::-1],
    ):
        tokens[index] = word.upper()[::-1]
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
