"""Round-trip audit that formatted conversations contain every turn and include each answer in the loss exactly once."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    size,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bidlane.llm.chat_template import parse_turns, unescape

_BATCH_SIZE = 1_000
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SUM_COLUMNS = [field.name for field in _AUDIT_SCHEMA if field.type == pa.int64()][1:]


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation from `build_chat_windows`, using only formatted text and loss spans.

    `turns_sha256` hashes the role and text of each of the `n_turns` turns, each followed by a newline.
    `loss_chars` and `loss_sha256` cover all unescaped text under the loss mask. `formatted_chars` and `n_tokens`
    are summed over the `n_windows` windows, including repeated turns. Hashing is sequential, so a conversation's
    windows stream through one task in order, without all being held in memory.
    """
    turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("repeated_turns")
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span.start + 1, span.end - span.start)),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_df = windows_df.withColumns(
        {"turns": turns, "loss": array_join(targets, "")}
    ).select(
        "conv_id",
        "first_turn",
        array_join(lines, "").alias("read"),
        "loss",
        size("turns").alias("n_turns"),
        length("loss").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        lit(1).alias("n_windows"),
        size("input_ids").alias("n_tokens"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        _audit_conversation(conv_id, windows)
        for conv_id, windows in groupby(rows, itemgetter("conv_id"))
    )
    while audit_batch := list(islice(audits, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(audit_batch, _AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash, totals = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_SUM_COLUMNS, 0),
    )
    for window in windows:
        turns_hash.update(window["read"].encode())
        loss_hash.update(window["loss"].encode())
        totals = {name: total + window[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
