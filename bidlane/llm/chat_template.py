"""Chat template with role markers around each turn and escaping to prevent control string injection.

    <<SYS>>be brief<</SYS>>[INST]hello[/INST][ANSWER]hi</s>[ROLE]tool[/ROLE]42[/TURN]

Escaping doubles each backslash and inserts a backslash after the first character of any control string.
"""

import base64
import re
from functools import cached_property

import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    get,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing markers per role. Any other role's name goes between the first two CUSTOM_ROLE_MARKERS.
ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
BOS_TOKEN = "<s>"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

# Pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = re.compile(rf"\\|(?={_CONTROL_PATTERN}).")
# The lookahead in SPLIT_PATTERN overflows the stack on very long whitespace runs, so they are encoded separately.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{4096,})(?!\S)")


def escape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(r"\g<0>\\", text)
        if "\\" in text or "<" in text or "[" in text
        else text
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of structs with `role` and `text` fields."""
    start_pattern = "|".join(
        re.escape(marker)
        for marker in (
            *(start for start, _ in ROLE_MARKERS.values()),
            CUSTOM_ROLE_MARKERS[0],
        )
    )
    segments = split(formatted_text, f"(?={start_pattern})")

    def parse_turn(segment: Column) -> Column:
        fields = split(segment, _CONTROL_PATTERN)
        role_matches = (
            when(segment.startswith(start), role)
            for role, (start, _) in ROLE_MARKERS.items()
        )
        role = coalesce(*role_matches, unescape(get(fields, 1)))
        text = unescape(element_at(fields, -2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


class ChatTokenizer:
    """Byte-level BPE tokenizer from a tiktoken rank file. Control strings get ids that plain text cannot produce."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        fields = self._rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def mark(self, marker: str) -> tuple[str, list[int]]:
        return marker, [self.encoding.encode_single_token(marker)]

    def content(self, text: str) -> tuple[str, list[int]]:
        escaped = escape(text)
        parts = _LONG_WHITESPACE_PATTERN.split(escaped)
        return escaped, [
            token for part in parts for token in self.encoding.encode_ordinary(part)
        ]

    def turn(self, role: str, text: str) -> tuple[str, list[int]]:
        """Return the formatted text and token ids for one turn."""
        if role in ROLE_MARKERS:
            parts = [
                self.mark(ROLE_MARKERS[role][0]),
                self.content(text),
                self.mark(ROLE_MARKERS[role][1]),
            ]
        else:
            role_start, role_end, turn_end = map(self.mark, CUSTOM_ROLE_MARKERS)
            parts = [
                role_start,
                self.content(role),
                role_end,
                self.content(text),
                turn_end,
            ]
        return "".join(part_text for part_text, _ in parts), [
            token for _, tokens in parts for token in tokens
        ]
