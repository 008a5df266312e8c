"""Align the tokens that a byte-level BPE (A) and a SentencePiece BPE (B) produce for the same text.

Both tokenizers receive the text with a leading space. Their shared token end offsets split the two id sequences into
groups, and a link is a pair of A and B tokens whose byte ranges overlap. Link counts aggregated over a corpus form a
translation table between the vocabularies, which is needed to transfer embeddings or logits between models.

Neither tokenizer merges across a space that follows a non-whitespace character. Texts are split into segments at those
positions, and each distinct segment in a batch is encoded and aligned once. This dominates the cost, so `align_tokens`
packs each text's links into a column that `count_links` and `score_links` reuse without re-encoding the text.

Each input row produces one output row, including duplicates and rows with a null id. A text has no tokens if it is
null or empty, or if either tokenizer fails to round-trip it. A very long text is aligned in full by a single task, in
time and memory linear in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from bidlane.llm.byte_bpe import Spelling, Vocabulary, pair_keys
from bidlane.llm.lexicon import Lexicon, compile_transducer
from bidlane.llm.pretokens import WHITE_SPACE, character_kinds
from bidlane.llm.tables import (
    find_count_threshold,
    configure_arrow_batch_size,
    sanitize_text,
)
from bidlane.llm.text_arrays import (
    sizes_to_bounds,
    to_binary_array,
    concatenated_ranges,
    flat_bytes,
    group_sums,
    concat_lists_by_group,
    list_bounds,
    to_list_array,
    bounds_to_group_ids,
    iter_text_slices,
)
from bidlane.llm.tokenization import SLICE_BYTES, encode
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

# Parquet is written, and usually read, one row group at a time, and links are several times larger than their text.
LINK_WRITE_OPTIONS = {"parquet.block.size": 4 << 20}

# Segments per batch, sized so that the intermediate arrays (encode) and dictionaries (split) fit in the CPU cache.
_ENCODE_BATCH_SIZE = 8_192
_SPLIT_BATCH_SIZE = 512

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


@dataclass(frozen=True)
class TokenizerPair:
    a: Vocabulary
    b_model: bytes
    b_spelling: Spelling

    @classmethod
    def load(cls, byte_bpe_path: str, sentencepiece_path: str) -> "TokenizerPair":
        """Load both tokenizers. Raise ValueError if any SentencePiece piece spans multiple words."""
        model = Path(sentencepiece_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{sentencepiece_path} has pieces that span several words")
        tokens = [
            (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        return cls(Vocabulary.load(byte_bpe_path), model, Spelling.of(tokens))


def compute_token_links(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return `doc_id`, `ids_a`, `ids_b`, and the token positions of each link, in order, as `links_a` and `links_b`."""

    def build_columns(doc_ids: pa.Array, aligned: AlignedTexts) -> list:
        return [
            doc_ids,
            *map(aligned.of_texts, aligned.ids),
            *map(aligned.linked_positions, (0, 1)),
        ]

    array_fields = ", ".join(
        f"{name} array<int>" for name in ("ids_a", "ids_b", "links_a", "links_b")
    )
    return _map_aligned(
        documents, tokenizers, build_columns, f"doc_id long, {array_fields}"
    )


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each document's `groups`, as `a1,a2|b1;a3|b2,b3`, with `n_a`, `n_b`, `n_groups`, `n_links` and `links`.

    `links` packs each link into a 64-bit integer, with the A id in the high 32 bits and the B id in the low 32 bits.
    If the result is used for both counting and scoring, write it out with `LINK_WRITE_OPTIONS` first.
    """

    def build_columns(doc_ids: pa.Array, aligned: AlignedTexts) -> list:
        return [
            doc_ids,
            *aligned.sizes(),
            aligned.written_groups(),
            aligned.packed_links(),
        ]

    return _map_aligned(documents, tokenizers, build_columns, _ALIGNMENT_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate `links` into a materialized translation table of `id_a`, `id_b`, `count` and `is_best`.

    `is_best` flags the most frequent pair for each `id_b`, including ties. Counts are pre-aggregated per batch before
    the shuffle, so frequent pairs do not become hot keys.
    """
    configure_arrow_batch_size(aligned.sparkSession)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _unpack_links(batch["links"])[0].value_counts().flatten(),
                ["pair", "count"],
            )

    partial_counts = aligned.select("links").mapInArrow(
        count_pairs, "pair long, count long"
    )
    id_a = shiftright("pair", 32).cast("int")
    id_b = col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    counts = partial_counts.groupBy(id_a.alias("id_a"), id_b.alias("id_b")).agg(
        F.sum("count").alias("count")
    )
    # Each window partition has at most one row per A id.
    return materialize(
        counts.withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
        )
    )


def score_links(
    aligned: DataFrame, link_counts: DataFrame, broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Replace `links` with `n_best`, the number flagged `is_best` in `link_counts`, and `count_sum`, their total count.

    Other columns are preserved. `link_counts` may come from another corpus; unmatched pairs and null links contribute
    zero. Up to `broadcast_pairs` of the most frequent pairs are broadcast for a map-side lookup. The remaining pairs
    are too rare to be hot keys and are scored with a join.
    """
    configure_arrow_batch_size(aligned.sparkSession)
    pair_key = shiftleft(col("id_a").cast("long"), 32) + col("id_b")
    pair_counts = link_counts.select(
        pair_key.alias("pair"), "count", col("is_best").cast("long")
    )
    is_frequent = col("count") >= find_count_threshold(pair_counts, broadcast_pairs)
    frequent = pair_counts.filter(is_frequent).toArrow().sort_by("pair")
    # Index 0 is a sentinel for pairs that are missing from the broadcast lookup.
    lookup = aligned.sparkSession.sparkContext.broadcast(
        [np.insert(column.to_numpy(), 0, 0) for column in frequent]
    )

    @arrow_udf("n_best long, count_sum long, links array<long>")
    def score_udf(links: pa.Array) -> pa.Array:
        (keys, counts, is_best), (pairs, bounds) = lookup.value, _unpack_links(links)
        dict_encoded = pairs.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy()
        nearest = np.searchsorted(keys, distinct, "right") - 1
        lookup_indices = np.where(keys[nearest] == distinct, nearest, 0).take(
            dict_encoded.indices.to_numpy()
        )
        sums = (
            group_sums(metric.take(lookup_indices), bounds)
            for metric in (is_best, counts)
        )
        rare_indices = np.flatnonzero(lookup_indices == 0)
        rare_pairs = to_list_array(
            np.searchsorted(rare_indices, bounds), pairs.take(rare_indices)
        )
        return pa.StructArray.from_arrays([*sums, rare_pairs], names)

    names = ["n_best", "count_sum", "links"]
    rare_counts = pair_counts.filter(~is_frequent)
    scored = aligned.withColumn("links", score_udf("links")).withColumns(
        {name: col("links")[name] for name in names}
    )
    return (
        scored if rare_counts.isEmpty() else _add_rare_link_scores(scored, rare_counts)
    ).drop("links")


def find_common_boundaries(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Return, for each tokenizer, the number of tokens before each end offset that both share."""
    index_a, index_b = (dict(zip(ends.tolist(), count(1))) for ends in (ends_a, ends_b))
    common = sorted(index_a.keys() & index_b.keys())
    return np.array(
        [
            np.fromiter(map(index.get, common), np.int64, len(common))
            for index in (index_a, index_b)
        ]
    )


def expand_links(
    ends_a: np.ndarray, ends_b: np.ndarray, boundaries_b: np.ndarray
) -> list[np.ndarray]:
    """Return, for each tokenizer, the token position of each link.

    No end offsets coincide inside a group, so a group of p A tokens and q B tokens has p + q - 1 links: one ending at
    each A token, and one at each B token except the last.
    """
    link_ends = np.sort(
        np.concatenate([ends_a, np.delete(ends_b, boundaries_b[1:] - 1)]), kind="stable"
    )
    return [np.searchsorted(ends, link_ends) for ends in (ends_a, ends_b)]


class AlignedTexts:
    """Token alignments for a batch of texts, computed once per distinct segment.

    Text i consists of the distinct segments at indices `stretches[bounds[i]:bounds[i + 1]]`. `ids`, `cuts` and `links`
    have one entry per tokenizer, each covering the distinct segments.
    """

    def __init__(
        self, texts: pa.Array, tokenizers: TokenizerPair, b: SentencePieceProcessor
    ):
        all_segments, bounds = _split_segments(texts)
        dict_encoded = all_segments.dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices.to_numpy()
        empty_lexicon = Lexicon(compile_transducer({}))
        ids_a = []
        ids_b = []
        for offset in range(0, len(distinct) + 1, _ENCODE_BATCH_SIZE):
            chunk = distinct.slice(offset, _ENCODE_BATCH_SIZE)
            unprefixed = pc.utf8_slice_codeunits(
                chunk.cast(pa.large_string()), 1
            ).to_numpy(zero_copy_only=False)
            ids_a.append(encode(chunk, tokenizers.a, empty_lexicon, special_ids={}))
            ids_b.append(
                pa.array(
                    b.encode(unprefixed.tolist(), num_threads=1), pa.list_(pa.int32())
                )
            )
        ids = [pa.concat_arrays(ids_a), pa.concat_arrays(ids_b)]

        decoders = (tokenizers.a.spelling, tokenizers.b_spelling)
        decoded = [decoder.spell(side_ids) for decoder, side_ids in zip(decoders, ids)]
        is_lossless = np.all(
            [
                pc.equal(text, distinct).to_numpy(zero_copy_only=False)
                for text, _ in decoded
            ],
            axis=0,
        )
        if not is_lossless.all():
            has_tokens = group_sums(~is_lossless[indices], bounds) == 0
            indices = indices[has_tokens[bounds_to_group_ids(bounds)]]
            bounds = sizes_to_bounds(np.diff(bounds) * has_tokens)
            ids = [
                concat_lists_by_group(
                    side_ids.filter(is_lossless), sizes_to_bounds(is_lossless)
                )
                for side_ids in ids
            ]
            decoded = [
                decoder.spell(side_ids) for decoder, side_ids in zip(decoders, ids)
            ]
        self.stretches = indices
        self.bounds = bounds
        self.ids = ids
        ends = [side_ends for _, side_ends in decoded]

        chunk_bounds = np.array(
            [
                [*list_bounds(side)[:-1:_SPLIT_BATCH_SIZE], len(side.flatten())]
                for side in self.ids
            ]
        ).T
        boundaries = (
            starts[:, None]
            + find_common_boundaries(
                *(side[start:stop] for side, start, stop in zip(ends, starts, stops))
            )
            for starts, stops in pairwise(chunk_bounds)
        )
        self.cuts = np.hstack([[[0], [0]], *boundaries])
        self.links = expand_links(*ends, self.cuts[1])
        self.group_bounds = np.searchsorted(self.cuts[0], list_bounds(self.ids[0]))
        self.link_bounds = np.searchsorted(self.links[0], list_bounds(self.ids[0]))

    def totals(self, per_segment: np.ndarray) -> np.ndarray:
        return group_sums(per_segment[self.stretches], self.bounds)

    def of_texts(self, per_segment: pa.ListArray) -> pa.ListArray:
        return concat_lists_by_group(per_segment.take(self.stretches), self.bounds)

    def sizes(self) -> list[np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links in each text."""
        all_bounds = (*map(list_bounds, self.ids), self.group_bounds, self.link_bounds)
        return [self.totals(np.diff(bounds)) for bounds in all_bounds]

    def packed_links(self) -> pa.Array:
        pairs = pair_keys(
            *(
                ids.flatten().to_numpy()[links]
                for ids, links in zip(self.ids, self.links)
            )
        )
        per_segment = to_binary_array(
            pairs.view(np.uint8), self.link_bounds * pairs.itemsize
        )
        data, bounds = flat_bytes(per_segment.take(self.stretches))
        return to_binary_array(data, bounds[self.bounds]).cast(pa.binary())

    def linked_positions(self, side: int) -> pa.ListArray:
        """Return the token position of each link on the given side, relative to the start of its text."""
        token_bounds = list_bounds(self.ids[side])
        sizes = np.diff(self.link_bounds)[self.stretches]
        offsets = sizes_to_bounds(np.diff(token_bounds)[self.stretches])
        shifts = (
            offsets[:-1]
            - offsets[self.bounds][bounds_to_group_ids(self.bounds)]
            - token_bounds[self.stretches]
        )
        links = self.links[side][
            concatenated_ranges(self.link_bounds[self.stretches], sizes)
        ]
        return to_list_array(
            sizes_to_bounds(sizes)[self.bounds],
            (links + np.repeat(shifts, sizes)).astype(np.int32),
        )

    def written_groups(self) -> pa.Array:
        slices = (
            to_list_array(bounds, ids.flatten().cast(pa.string()))
            for ids, bounds in zip(self.ids, self.cuts)
        )
        groups = pc.binary_join_element_wise(
            *(pc.binary_join(side, ",") for side in slices), "|"
        )
        per_segment = pc.binary_join(to_list_array(self.group_bounds, groups), ";")
        return pc.binary_join(
            to_list_array(self.bounds, per_segment.take(self.stretches)), ";"
        )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of segments and each text's bounds in it. A segment is a space plus at least one byte."""
    data, bounds = flat_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[bounds] = True
    is_start[1:-1] |= (
        (data[1:] == ord(" "))
        & (character_kinds(data)[:-1] != WHITE_SPACE)
        & ~is_start[2:]
    )
    segment_bounds = np.flatnonzero(is_start)
    return to_binary_array(data, segment_bounds), np.searchsorted(
        segment_bounds, bounds
    )


def _unpack_links(links: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pair keys and each text's bounds in it."""
    data, bounds = flat_bytes(links.fill_null(b""))
    pairs = data.view(np.int64)
    return pa.array(pairs), bounds // pairs.itemsize


def _map_aligned(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    to_columns: Callable[[pa.Array, AlignedTexts], list],
    schema: str,
) -> DataFrame:
    configure_arrow_batch_size(documents.sparkSession)
    names = [field.split()[0] for field in schema.split(",")]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=tokenizers.b_model)
        for batch in iter_text_slices(batches, SLICE_BYTES):
            table = pa.table(
                to_columns(
                    batch["doc_id"], AlignedTexts(batch["text"], tokenizers, processor)
                ),
                names,
            )
            yield from table.to_batches(max_chunksize=len(table) // 32 + 1)

    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    texts = documents.select(col("doc_id").cast("long"), sanitize_text()).withColumn(
        "text", prefixed_text
    )
    return texts.mapInArrow(align_batches, schema)


def _add_rare_link_scores(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Add the scores of the pairs remaining in `links`. Only documents with such pairs are shuffled.

    Each row is wrapped in a struct so that the caller's column names cannot collide with those used here.
    """
    indexed = materialize(
        scored.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    links = skew_safe_join(
        indexed.select("number", explode("row.links").alias("pair")),
        rare_counts,
        ["pair"],
    )
    sums = links.groupBy("number").agg(
        F.sum("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    has_rare = size("row.links") > 0
    updated_row = col("row")
    for name in ("n_best", "count_sum"):
        updated_row = updated_row.withField(name, col("row")[name] + zeroifnull(name))
    rescored = (
        indexed.filter(has_rare)
        .join(sums, "number", "left")
        .select(updated_row.alias("row"))
    )
    return rescored.union(indexed.filter(~has_rare).select("row")).select("row.*")
