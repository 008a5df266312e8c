"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic or published examples."""

import random
import re
from hashlib import sha256

from bidlane.llm.personal_data import find_personal_data, redact_personal_data
from bidlane.llm.queries import personal_data_report, read_corpus_table
from tests.comparison import row_multiset
from tests.llm.corpus import collect_by_id, documents

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def brute_force_spans(text: str) -> list[tuple]:
    """Find email, IP, card and phone spans by scanning the full text with unoptimized reference regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_core_pii_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_d",
        "-",
        " ",
        "+1",
        "(55)",
        "1.2",
        ".255",
        ".256",
        "007",
        CARD,
        "5550100",
        "🙂",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=9)) for _ in range(4000)]
    for doc_id, row in collect_by_id(
        find_personal_data(documents(spark, enumerate(texts)))
    ).items():
        core_spans = [
            span[:3]
            for span in row.spans
            if span.kind in ("email", "ip", "card", "phone")
        ]
        assert core_spans == brute_force_spans(texts[doc_id])


def test_detection_uses_checksums_and_context_keywords(spark):
    cases = {
        f"pay to {IBAN} today": "pay to [IBAN] today",
        "pay to GB83 WEST 1234 5698 7654 32": None,
        "Amex 378282246310005": "Amex [SHORT_CARD]",
        "Amex 378282246310006": None,
        "weighs 378282246310005": None,
        "routing 011000015": "routing [ROUTING_NUMBER]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": None,
        "call (555) 555-0100": "call [NATIONAL_PHONE]",
        "host 2001:db8::1 at 12:30:45": "host [IPV6] at 12:30:45",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7"': 'token = "[SECRET]"',
        "🙂 10.0.0.7 4111111111111111": "🙂 [IP] [CARD_AMONG_NUMBERS]",
        "to x@10.0.0.7, +1 (555) 555-0100.": "to [EMAIL], [PHONE].",
    }
    redacted = collect_by_id(redact_personal_data(documents(spark, enumerate(cases))))
    assert [redacted[doc_id].text for doc_id in range(len(cases))] == [
        expected or original for original, expected in cases.items()
    ]

    ip_texts = (f"{keyword} 10.0.0.7" for keyword in ("version", "at", "server"))
    results = collect_by_id(find_personal_data(documents(spark, enumerate(ip_texts))))
    assert [round(results[doc_id].spans[0].score, 2) for doc_id in range(3)] == [
        0.3,
        0.6,
        0.9,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    noise = " x ".join(
        [
            "a" * 300_000 + "@",
            "1" * 300_000 + ".1.1",
            "1 " * 200_000,
            "+1" + "(" * 200_000,
            "",
        ]
    )
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c"), (3, noise + CARD)]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, None),
        (2, ""),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (3, f"{noise}[CARD]"),
    ]
    assert row_multiset(redacted_df.select("doc_id", "text")) == row_multiset(expected)
    assert sorted(len(row.spans) for row in find_personal_data(docs_df).collect()) == [
        0,
        0,
        1,
        1,
        1,
    ]
    assert find_personal_data(docs_df.limit(0)).collect() == []


def test_report_matches_brute_force_on_generated_documents(spark, medium_data):
    report = collect_by_id(personal_data_report(spark, medium_data))
    for doc_id, text in (
        read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        spans = brute_force_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert report[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert report[doc_id].spans.startswith(serialized_spans)
