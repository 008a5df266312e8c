"""Test encoding and decoding against the tokenizers library, and the transducer against its definition."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from bidlane.llm.byte_bpe import Vocabulary
from bidlane.llm.lexicon import Lexicon, compile_transducer
from bidlane.llm.pretokens import chunk_texts
from bidlane.llm.queries import BYTE_BPE_FILE, token_round_trips
from bidlane.llm.tokenization import (
    LexiconFile,
    build_lexicon,
    decode_ids,
    encode,
    encode_in_chunks,
    encode_texts,
)
from bidlane.llm.tokenizer_files import resolve_tokenizer_path
from bidlane.sources.scratch import create_small_dataframe
from tests.llm.corpus import documents
from tests.llm.tokenizer_cases import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    digest,
    make_reference_tokenizer,
)

WORDS = strategies.text("abc", max_size=4).map(str.encode)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return make_reference_tokenizer()


def lookup_token_ids(lexicon: Lexicon, words: list[bytes]) -> list:
    in_lexicon, ids = lexicon.look_up(pa.array(words, pa.binary()))
    return [
        token_ids if found else None
        for found, token_ids in zip(in_lexicon, ids.to_pylist())
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.dictionaries(
        WORDS, strategies.lists(strategies.integers(0, 2), max_size=3)
    ),
    strategies.lists(WORDS),
)
def test_transducer_matches_dictionary_and_is_minimal(entries, extra_words):
    lexicon = Lexicon(compile_transducer(entries))
    words = [*entries, *extra_words]
    assert lookup_token_ids(lexicon, words) == [entries.get(word) for word in words]

    def get_state_signature(prefix: bytes) -> frozenset:
        outputs = {
            word[len(prefix) :]: tuple(ids)
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        while all(outputs.values()) and len({ids[0] for ids in outputs.values()}) == 1:
            outputs = {suffix: ids[1:] for suffix, ids in outputs.items()}
        return frozenset(outputs.items())

    # State ids run from 0 (the final state) up to the root.
    assert lexicon.root == len(
        {
            get_state_signature(word[:size])
            for word in entries
            for size in range(len(word) + 1)
        }
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(texts=strategies.lists(TEXT_STRATEGY, max_size=8))
def test_encode_matches_reference_for_any_batch(vocabulary, library, texts):
    ids = encode(
        pa.array(texts, pa.string()),
        vocabulary,
        Lexicon(compile_transducer({})),
        vocabulary.special_ids,
    )
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=strategies.lists(TEXT_STRATEGY, max_size=4), size=strategies.integers(1, 12)
)
def test_chunking_long_texts_preserves_token_ids(vocabulary, library, texts, size):
    texts, lexicon = ["", " ".join(texts), *texts], Lexicon(compile_transducer({}))
    ids = encode_in_chunks(
        pa.array(texts), vocabulary, lexicon, vocabulary.special_ids, size
    )
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_chunks_are_small_and_do_not_split_whitespace_or_special_tokens(vocabulary):
    batches, offsets = chunk_texts(
        pa.array(["", "some words, " * 500, "x" * 150, "short"]), 100
    )
    assert max(sum(map(len, batch.to_pylist())) for batch in batches) < 300
    assert (offsets[1:] - offsets[:-1] > 1).tolist() == [False, True, False, False]
    whitespace_texts = pa.array(
        [f"a{chr(code)}  b" for code in range(0x3001) if chr(code).isspace()]
    )
    assert chunk_texts(whitespace_texts, 1)[1][-1] == len(whitespace_texts) + 1
    ids = encode_in_chunks(
        pa.array(["<a b>"]),
        vocabulary,
        Lexicon(compile_transducer({})),
        {b"<a b>": 7},
        size=1,
    )
    assert ids.to_pylist() == [[7]]


def test_tokens_do_not_cross_text_boundaries(vocabulary, library):
    texts = ["<|endof", "text|>", "we'", "ll ", "go", "on"]
    ids = encode(
        pa.array(texts),
        vocabulary,
        Lexicon(compile_transducer({})),
        vocabulary.special_ids,
    )
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_short_and_long_word_merge_paths_agree(vocabulary):
    rng = random.Random(3)
    words = pa.array(
        [
            "".join(rng.choices("aet n=é", k=rng.randrange(90))).encode()
            for _ in range(500)
        ]
    )
    assert vocabulary.merge(words, long_word=0).equals(
        vocabulary.merge(words, long_word=1_000)
    )


@pytest.mark.parametrize(
    "max_words, special_tokens", [(0, True), (5, False), (1_000, True)]
)
def test_edge_case_rows_round_trip_for_any_lexicon_size(
    spark, vocabulary, max_words, special_tokens
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "twice"), (3, "twice"), (None, "no id")]
    docs = documents(spark, rows)
    reference = make_reference_tokenizer(special_tokens)
    encoded = encode_texts(
        docs, vocabulary, build_lexicon(docs, vocabulary, max_words), special_tokens
    )
    actual = Counter(
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in decode_ids(encoded, vocabulary).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(reference.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )


def test_lexicon_contains_most_frequent_words_across_corpus(spark, vocabulary, library):
    docs = documents(
        spark, enumerate([" clustered" * 3, " rare" * 2, *[" everywhere"] * 9])
    )
    lexicon = build_lexicon(docs, vocabulary, max_words=2).open()
    expected = [
        library.encode(" everywhere").ids,
        library.encode(" clustered").ids,
        None,
        None,
    ]
    assert (
        lookup_token_ids(lexicon, [b" everywhere", b" clustered", b" rare", b" every"])
        == expected
    )
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable


def test_saved_lexicon_encodes_new_texts_but_rejects_other_vocabularies(
    spark, vocabulary, library, folder
):
    build_lexicon(documents(spark, [(1, " clustered" * 3)]), vocabulary).save(folder)
    lexicon = LexiconFile.load(folder)
    new_docs = documents(spark, [(2, "newly clustered")])
    assert lookup_token_ids(lexicon.open(), [b" clustered"]) == [
        library.encode(" clustered").ids
    ]
    assert encode_texts(new_docs, vocabulary, lexicon).collect() == [
        (2, library.encode("newly clustered").ids)
    ]
    with pytest.raises(ValueError, match="another vocabulary"):
        encode_texts(
            new_docs, replace(vocabulary, merged=vocabulary.merged[::-1]), lexicon
        )


def test_lexicon_hits_skip_bpe_merging(vocabulary, library):
    ids = encode(
        pa.array(["one two three"]),
        vocabulary,
        Lexicon(compile_transducer({b" two": [7, 7]})),
        {},
    )
    assert ids.to_pylist() == [
        [*library.encode("one").ids, 7, 7, *library.encode(" three").ids]
    ]


def test_decode_matches_reference_for_any_ids(spark, vocabulary, library):
    rng = random.Random(4)
    rows = [[rng.randrange(256) for _ in range(20)] for _ in range(200)] + [
        [],
        [50_256, 60_000, 11],
    ]
    decoded = decode_ids(
        create_small_dataframe(
            spark, zip([*rows, None, [None, -1, 64]]), "ids array<int>"
        ),
        vocabulary,
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in rows]
    assert [row.text for row in decoded.collect()] == [*expected, "", "a"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = documents(spark, [])
    decoded = decode_ids(
        encode_texts(docs, vocabulary, build_lexicon(docs, vocabulary)), vocabulary
    )
    assert decoded.columns == ["doc_id", "ids", "text"] and not decoded.collect()


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        resolve_tokenizer_path(BYTE_BPE_FILE)


def test_report_matches_reference_on_full_corpus(spark, medium_data, library):
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert sorted(
        map(tuple, token_round_trips(spark, medium_data).collect())
    ) == sorted(expected)
