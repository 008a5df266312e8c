"""Byte-level BPE tokenization: frequent words are looked up in a compiled lexicon, and the rest go through BPE merges.

The lexicon is only an optimization. Regardless of its contents, the ids match those of the tokenizers library.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8

from bidlane.llm.byte_bpe import Vocabulary
from bidlane.llm.lexicon import Lexicon, compile_transducer
from bidlane.llm.pretokens import chunk_texts, word_starts
from bidlane.llm.tables import (
    find_count_threshold,
    configure_arrow_batch_size,
    sanitize_text,
)
from bidlane.llm.text_arrays import (
    to_binary_array,
    concatenated_ranges,
    flat_bytes,
    concat_lists_by_group,
    iter_text_slices,
)
from bidlane.sources.folders import Folder, ManagedFolder
from bidlane.sources.scratch import materialize, scratch_scope, shared_folder

# Bytes of text per slice. Each distinct word is encoded once per slice.
SLICE_BYTES = 2 << 20

_MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class LexiconFile:
    """A compiled lexicon that Spark distributes to every executor, including those added later."""

    name: str
    vocabulary_digest: str

    @classmethod
    def shared(
        cls, spark: SparkSession, transducer: bytes, vocabulary_digest: str
    ) -> "LexiconFile":
        # Executors can fetch added files until the application exits, so this folder must outlive any scratch scope.
        folder = ManagedFolder(Folder(spark, shared_folder(spark)), "lexicon")
        folder.remove_at_exit()
        folder.create_file(folder.name, transducer)
        spark.sparkContext.addFile((folder / folder.name).uri())
        return cls(folder.name, vocabulary_digest)

    def open(self) -> Lexicon:
        return Lexicon.mapped(SparkFiles.get(self.name))

    def save(self, folder: Folder) -> None:
        """Save the lexicon so that later runs can skip the word count and read their input only once."""
        folder.create_file(
            "transducer.bin", Path(SparkFiles.get(self.name)).read_bytes()
        )
        folder.create_json("vocabulary.json", self.vocabulary_digest)

    @classmethod
    def load(cls, folder: Folder) -> "LexiconFile":
        transducer = (
            folder.spark.read.load(folder.path_of("transducer.bin"), "binaryFile")
            .first()
            .content
        )
        return cls.shared(
            folder.spark, bytes(transducer), folder.read_json("vocabulary.json")
        )


def build_lexicon(
    documents: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> LexiconFile:
    """Compile a lexicon that maps up to `max_words` of the most frequent words in `text` to their token ids.

    Words that occur only once or exceed 64 bytes are not worth caching. Empty input produces an empty lexicon.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            for chunks in chunk_texts(batch["text"], SLICE_BYTES)[0]:
                words, counts = _words(chunks, {})[0].value_counts().flatten()
                yield pa.record_batch(
                    [words.cast(pa.binary()), counts], ["word", "count"]
                )

    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_words, "word binary, count long"
    )
    totals = (
        partial_counts.filter(length("word") <= _MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_scope():
        repeated_words = materialize(totals.filter(col("count") > 1))
        frequent_words = repeated_words.filter(
            col("count") >= find_count_threshold(repeated_words, max_words)
        )
        words = frequent_words.select("word").toArrow()["word"].combine_chunks()
    transducer = compile_transducer(
        dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    )
    return LexiconFile.shared(spark, transducer.tobytes(), vocabulary.digest)


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    lexicon: LexiconFile,
    special_tokens: bool = True,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full `text`, without a shuffle.

    Special tokens map to their ids, or are treated as ordinary text if `special_tokens` is false. Null or empty texts
    have no ids. Each input row produces one output row, including duplicates and rows with a null id. A very long text
    is encoded by a single task, in chunks split at word boundaries; a word of n bytes takes O(n log n) time. Raises
    ValueError if the lexicon was compiled for a different vocabulary.
    """
    if lexicon.vocabulary_digest != vocabulary.digest:
        raise ValueError("The lexicon was compiled for another vocabulary")
    configure_arrow_batch_size(documents.sparkSession)
    special_ids = vocabulary.special_ids if special_tokens else {}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_lexicon = lexicon.open()
        for batch in iter_text_slices(batches, SLICE_BYTES):
            ids = encode_in_chunks(
                batch["text"], vocabulary, mapped_lexicon, special_ids
            )
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into `text`, including special tokens. Other columns are preserved.

    Null lists and null or unknown ids decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    decoder = vocabulary.spelling

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decoder.spell(ids)[0].cast(pa.binary())

    return encoded.withColumn("text", make_valid_utf8(decode_udf("ids").cast("string")))


def encode_in_chunks(
    texts: pa.Array,
    vocabulary: Vocabulary,
    lexicon: Lexicon,
    special_ids: Mapping[bytes, int],
    size: int = SLICE_BYTES,
) -> pa.ListArray:
    """Run `encode` on chunks of about `size` bytes to limit the size of intermediate arrays.

    Chunking is skipped if any special token contains a space, since the token could be split there.
    """
    if any(b" " in token for token in special_ids):
        return encode(texts, vocabulary, lexicon, special_ids)
    batches, bounds = chunk_texts(texts, size)
    return concat_lists_by_group(
        pa.concat_arrays(
            [encode(batch, vocabulary, lexicon, special_ids) for batch in batches]
        ),
        bounds,
    )


def encode(
    texts: pa.Array,
    vocabulary: Vocabulary,
    lexicon: Lexicon,
    special_ids: Mapping[bytes, int],
) -> pa.ListArray:
    """Return the token ids of each text in a batch."""
    words, bounds = _words(texts, special_ids)
    words = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
    miss_indices = np.flatnonzero(~in_lexicon)
    id_arrays = [lexicon_ids, vocabulary.merge(words.dictionary.take(miss_indices))]
    row_indices = np.arange(len(lexicon_ids))
    row_indices[miss_indices] = len(lexicon_ids) + np.arange(len(miss_indices))
    for token, token_id in special_ids.items():
        if (word_index := words.dictionary.index(token).as_py()) >= 0:
            row_indices[word_index] = sum(map(len, id_arrays))
            id_arrays.append(pa.array([[token_id]], lexicon_ids.type))
    return concat_lists_by_group(
        pa.concat_arrays(id_arrays).take(row_indices[words.indices.to_numpy()]), bounds
    )


def _words(
    texts: pa.Array, special_ids: Mapping[bytes, int]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's bounds in it. A special token counts as one word."""
    data, bounds = flat_bytes(texts)
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
    )
    spans = [
        match.span()
        for span in pairwise(bounds)
        if special_ids
        for match in pattern.finditer(data.data, *span)
    ]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    is_start = word_starts(data, np.concatenate([bounds, starts, ends]))
    is_start[concatenated_ranges(starts + 1, ends - starts - 1)] = False
    word_bounds = np.flatnonzero(is_start)
    return to_binary_array(data, word_bounds), np.searchsorted(word_bounds, bounds)
