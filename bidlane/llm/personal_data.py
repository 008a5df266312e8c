"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score."""

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from bidlane.llm.tables import configure_arrow_batch_size, sanitize_text

# Context words indicating that a nearby number is probably not personal data.
IMPERSONAL_WORDS = frozenset(
    "build chapter commit invoice isbn order revision section serial sku version".split()
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.3
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Matches of `pattern` are leftmost and non-overlapping; those that fail `is_valid` are dropped without a retry.
    `clue` is an RE2 prefilter that skips most texts; it must match every text that contains a valid match. `score`
    increases near a `context` word, and otherwise decreases near one of `IMPERSONAL_WORDS`. Matches of a `certain`
    recognizer are kept regardless of score.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool
    certain: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def passes_routing_checksum(text: str) -> bool:
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(text))
        )
        % 10
        == 0
    )


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


_ADDRESS_WORDS = "address client host ip login server"
_CARD_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# Matches are anchored to the start of a run of their leading characters, or to the end of the previous match (\G).
# This finds the same spans as trying every position, but in linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.9,
        context="contact email mail write",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]+\.[0-9]",
        score=0.6,
        context=_ADDRESS_WORDS,
        is_valid=_is_ipv4,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9](?:[ -]?[0-9]){15}",
        score=0.7,
        context=_CARD_WORDS,
        is_valid=lambda text: 16 <= len(_extract_digits(text)) <= 19
        and passes_luhn(text),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.6,
        context=_PHONE_WORDS,
        is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        certain=True,
    ),
    Recognizer(
        "card_among_numbers",
        r"(?<![0-9A-Za-z])(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9A-Za-z])",
        clue=r"[0-9](?:[ -]?[0-9]){16}",
        score=0.6,
        context=_CARD_WORDS,
        is_valid=passes_luhn,
    ),
    Recognizer(
        "short_card",
        r"\b[0-9](?:[ -]?[0-9])++\b",
        clue=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.3,
        context=_CARD_WORDS,
        is_valid=lambda text: 13 <= len(_extract_digits(text)) <= 15
        and passes_luhn(text),
    ),
    Recognizer(
        "phone_among_numbers",
        r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"\+[0-9]",
        score=0.6,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        clue=r"[A-Z]{2}[0-9]{2}",
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
        is_valid=passes_mod_97,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        clue=r"[0-9]{9}",
        score=0.3,
        context="aba bank routing",
        is_valid=passes_routing_checksum,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        clue=r"-[0-9]{2}-[0-9]{4}",
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        clue=r":[0-9A-Fa-f]*:",
        score=0.6,
        context=_ADDRESS_WORDS,
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "secret",
        r"[=:] ?[\"']?\K[A-Za-z0-9_-]{24,}+",
        clue=r"[=:] ?[\"']?[A-Za-z0-9_-]{24}",
        score=0.3,
        context="apikey bearer credential key password secret token",
        is_valid=lambda text: 0 < len(_extract_digits(text)) < len(text),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in `text` for every input row, including duplicate and null ids.

    Each span has a `kind`, code point offsets `start` and `end` (exclusive), and a `score` from 0 to 1. Spans are
    ordered by recognizer, then by start. Spans from `certain` recognizers are always kept and may overlap. Others
    must reach `min_score` and include a position that no earlier span covers. Null and empty texts have no spans.
    Each text is scanned in full by a single task, however long it is.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, recognizers, min_score), _SPANS_TYPE)

    configure_arrow_batch_size(documents.sparkSession)
    return documents.select("doc_id", find_spans(sanitize_text()).alias("spans"))


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans merge into one placeholder, named after the first span.
    Null texts stay null, and long texts are never truncated.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _detect_spans(texts, recognizers, min_score))
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    configure_arrow_batch_size(documents.sparkSession)
    # The UDF returns null for unchanged texts, so only redacted texts are serialized back to the JVM.
    return documents.withColumn("text", coalesce(redact(sanitize_text()), "text"))


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        pattern, context = regex.compile(recognizer.pattern), set(
            recognizer.context.split()
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.clue)
        ).to_pylist():
            text = texts[row].as_py()
            covered = bytearray(len(text))
            for _, start, end, _ in spans_by_row[row]:
                covered[start:end] = b"\1" * (end - start)
            for start, end in (
                match.span()
                for match in pattern.finditer(text)
                if recognizer.is_valid(match[0])
            ):
                score = min(
                    max(
                        recognizer.score
                        + _context_score_adjustment(text, start, end, context),
                        0.0,
                    ),
                    1.0,
                )
                if recognizer.certain or score >= min_score and 0 in covered[start:end]:
                    spans_by_row[row].append((recognizer.kind, start, end, score))
    return spans_by_row


def _context_score_adjustment(
    text: str, start: int, end: int, context: set[str]
) -> float:
    window = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
    words = set(_CONTEXT_WORD_PATTERN.findall(window.lower()))
    if words & context:
        return _CONTEXT_WEIGHT
    return -_CONTEXT_WEIGHT if words & IMPERSONAL_WORDS else 0.0


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
