"""Single-pass binning for rows that are expensive to compute, such as those containing other models' predictions.

Bin thresholds are only known after all rows have been counted. Until then, each block stores its features
dictionary-encoded: the distinct values plus a compact code per row.
"""

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlane.models.learners import LABEL
from bidlane.models.trees.binning import (
    VALUE_COUNTS_SCHEMA,
    Bins,
    fit_bins_from_counts,
    block_rows,
)
from bidlane.models.trees.blocks import BLOCK_WRITE_OPTIONS
from bidlane.models.trees.columns import (
    COLUMN_BLOCK_SCHEMA,
    column_block,
    concat_chunks,
    store_blocks,
)
from bidlane.sources.scratch import rolling_table

_ENCODED_BLOCK_SCHEMA = (
    "uniques array<binary>, counts array<binary>, codes array<binary>, labels binary"
)


def bin_and_store(df: DataFrame, max_bins: int) -> tuple[Bins, DataFrame]:
    """Bin and store rows of `values` and `label`, like `fit_bins` then `store_columns` but evaluating `df` once."""
    rows_per_block = block_rows(df.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).T.copy(),
                batch[LABEL].to_numpy().copy(),
            )
            for batch in batches
        )
        return starmap(_dictionary_encode_block, concat_chunks(chunks, rows_per_block))

    with rolling_table(**BLOCK_WRITE_OPTIONS, compression="zstd") as checkpoint:
        encoded_df = checkpoint(df.mapInArrow(encode_partition, _ENCODED_BLOCK_SCHEMA))
        bins = fit_bins_from_counts(
            encoded_df.select("uniques", "counts").mapInArrow(
                _extract_value_counts, VALUE_COUNTS_SCHEMA
            ),
            max_bins,
        )
        return bins, store_blocks(
            encoded_df.mapInArrow(
                lambda batches: _bin_encoded_blocks(batches, bins), COLUMN_BLOCK_SCHEMA
            )
        )


def _dictionary_encode_block(columns: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    uniques, counts, codes = [], [], []
    for column in columns:
        encoded = pa.array(column).dictionary_encode()
        uniques.append(encoded.dictionary.to_numpy().tobytes())
        counts.append(np.bincount(encoded.indices.to_numpy()).tobytes())
        codes.append(
            encoded.indices.to_numpy()
            .astype(np.min_scalar_type(len(encoded.dictionary)))
            .tobytes()
        )
    return pa.record_batch(
        {
            "uniques": [uniques],
            "counts": [counts],
            "codes": [codes],
            "labels": [labels.tobytes()],
        }
    )


def _extract_value_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        uniques = [np.frombuffer(buffer, np.float32) for buffer in block["uniques"]]
        feature_indices = np.arange(len(uniques), dtype=np.int32).repeat(
            list(map(len, uniques))
        )
        counts = np.frombuffer(b"".join(block["counts"]), np.int64)
        yield pa.record_batch(
            {"pos": feature_indices, "col": np.concatenate(uniques), "count": counts}
        )


def _bin_encoded_blocks(
    batches: Iterator[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        columns = []
        for thresholds, uniques, codes in zip(
            bins.thresholds, block["uniques"], block["codes"], strict=True
        ):
            bin_by_code = np.searchsorted(
                np.float32(thresholds), np.frombuffer(uniques, np.float32), "right"
            )
            columns.append(
                bin_by_code.astype(np.uint8).take(
                    np.frombuffer(codes, np.min_scalar_type(len(bin_by_code)))
                )
            )
        yield column_block(np.array(columns), np.frombuffer(block["labels"]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (block.as_py() for batch in batches for block in batch.to_struct_array())
