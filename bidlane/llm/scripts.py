"""Code point ranges for the letters of each Unicode script."""

from functools import cache
from typing import NamedTuple

import numpy as np
import regex

# Unicode script names. Letters from all other scripts share one additional class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
SCRIPT_CLASSES = len(SCRIPTS) + 2

_NUM_CODE_POINTS = 0x110000


class ScriptRanges(NamedTuple):
    """Run-length encoded class of every code point: 0 for non-letters, otherwise the script id."""

    classes: np.ndarray
    lengths: np.ndarray

    def table(self) -> np.ndarray:
        return np.repeat(self.classes, self.lengths)


@cache
def script_ranges() -> ScriptRanges:
    characters = (
        np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(_NUM_CODE_POINTS, np.uint8)
    patterns = [r"\p{L}+", *(rf"[\p{{Script={name}}}&&\p{{L}}]+" for name in SCRIPTS)]
    for script_id, pattern in enumerate(patterns, start=1):
        for match in regex.finditer(pattern, characters, regex.VERSION1):
            table[match.start() : match.end()] = script_id
    starts = np.flatnonzero(np.diff(table, prepend=-1))
    return ScriptRanges(table[starts], np.diff(starts, append=_NUM_CODE_POINTS))
