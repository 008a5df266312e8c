"""Synthetic edge-case texts for tokenizer tests, and the reference tokenizer that provides expected results."""

import random
from hashlib import sha256

from hypothesis import strategies
from tokenizers import Tokenizer

from bidlane.llm.queries import BYTE_BPE_FILE
from bidlane.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import prose

_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 　''stmdlrevA1²!.é日😀́\x00",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<s>",
    " the",
]

TEXT_STRATEGY = (
    strategies.lists(strategies.sampled_from(_FRAGMENTS), max_size=12).map("".join)
    | strategies.text()
)

EDGE_CASE_TEXTS = [
    *(None, "", " ", "  ", "a ", "a  ", "\n", "'", "s"),
    *[
        "We'll see what the tokenizers don't agree on: 12345.678, naïve cafés  and\ttabs.\r\n\n"
    ]
    * 2,
    "one<|endoftext|> two <|endoftext|><|endoftext|>'s <|endoftext| </s><unk><0x41>",
    "a mark \N{LOWER ONE EIGHTH BLOCK} that one side takes for a space",
    "日本語のテキスト、русский текст и 😀👍🏽 \U000323b0\U00016ea0a",
    "=" * 5_001 + " " * 3_000 + "a" * 4_001,
    "".join(random.Random(1).choices("abcdefgh", k=30_000)),
    prose(40_000, 2),
]


def make_reference_tokenizer(special_tokens: bool = True) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
