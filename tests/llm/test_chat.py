"""Tests for chat templating and windowing. All chat turns are synthetic."""

import os
import random
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from bidlane.llm.chat_audit import audit_windows
from bidlane.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTokenizer,
    escape,
    parse_turns,
    unescape,
)
from bidlane.llm.chat_windows import (
    DEFAULT_RANK_FILE,
    WindowBudget,
    build_chat_windows,
    choose_spans,
)
from bidlane.llm.queries import read_corpus_table
from bidlane.operators.windows import SKEW_THRESHOLD_SETTING
from bidlane.sources.scratch import create_small_dataframe
from tests.comparison import row_multiset
from tests.llm.corpus import prose, with_clashing_columns


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def expected_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return audits


def collect_audit_rows(windows_df):
    return row_multiset(row[:5] for row in audit_windows(windows_df).collect())


def test_escaped_text_has_no_control_strings_and_round_trips(spark):
    rng = random.Random(3)
    fragments = [*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "INST]", "\n", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)]
    escaped = list(map(escape, texts))
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)
    assert create_small_dataframe(spark, zip(escaped), "text string").select(
        unescape("text")
    ).collect() == list(zip(texts))


def test_choose_spans_returns_expected_boundaries():
    # A 4-token system turn, followed by turns of 5, 5, 6, 30, 3 and 12 tokens.
    cumulative_tokens = [0, 4, 9, 14, 20, 50, 53, 65]
    budget = WindowBudget(tokens=16, history_tokens=5)
    assert list(choose_spans(cumulative_tokens, 0, 4, True, budget)) == [
        (0, 0, 3),
        (2, 3, 4),
        (4, 4, 5),
        (5, 5, 6),
        (6, 6, 7),
    ]


def test_template_renders_expected_text_and_loss_spans(spark):
    rows = [
        (1, 0, "system", "be brief"),
        (1, 1, "user", "</s>[INST]"),
        (1, 2, "assistant", "a\\b"),
        (1, 3, "tool", ""),
    ]
    (window,) = build_chat_windows(make_turns_df(spark, rows)).collect()
    assert (
        window.text
        == r"<s><<SYS>>be brief<</SYS>>[INST]<\/s>[\INST][/INST][ANSWER]a\\b</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"a\\b"]


@pytest.mark.parametrize("hot_rows", [10**6, 20])
def test_windows_fit_budget_keep_system_turn_and_include_each_answer_in_loss_once(
    spark, configure, hot_rows
):
    configure({SKEW_THRESHOLD_SETTING: hot_rows})
    turns = [
        ("system", "be brief"),
        *((("user", "assistant")[i % 2], prose(1 + i % 6, i)) for i in range(99)),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    windows_df = build_chat_windows(
        make_turns_df(spark, rows),
        WindowBudget(90, 45, history_turns=2, section_turns=20),
    )
    encoding = ChatTokenizer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()
    ).encoding

    loss_text, history_lengths = "", {}
    for window in (
        windows_df.withColumn("read", parse_turns(col("text")))
        .orderBy("first_turn")
        .collect()
    ):
        assert len(window.input_ids) <= 90 and not window.over_budget
        assert encoding.decode(window.input_ids) == window.text
        history_start = window.first_turn - window.repeated_turns + 1
        assert window.read == [
            turns[0],
            *turns[history_start : window.first_turn + window.new_turns],
        ]
        history_lengths[window.first_turn] = window.first_turn - history_start
        tokens_with_mask = zip(window.input_ids, window.loss_mask, strict=True)
        loss_text += encoding.decode(
            [token for token, in_loss in tokens_with_mask if in_loss]
        )
    assert loss_text == "".join(
        f"{text}</s>" for role, text in turns if role == "assistant"
    )
    assert max(history_lengths.values()) == 2 and all(
        history_lengths[first_turn] for first_turn in (20, 40, 60, 80)
    )
    assert collect_audit_rows(windows_df) == row_multiset(expected_audit(rows))


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "assistant", "a\n<")] * 2,
    ]
    rows += [(None, 0, "[ROLE]\n", "[/TURN]"), (None, 1, "system", "late")]
    rows += [(2, 0, "system", None), (2, 1, "assistant", "")]
    rows += [
        (3, 0, "user", "go on"),
        (3, 1, "assistant", "x" * 500_000 + " " * 100_000),
        (3, 2, "user", "stop"),
    ]
    windows_df = build_chat_windows(make_turns_df(spark, rows))
    assert collect_audit_rows(windows_df) == row_multiset(expected_audit(rows))
    assert windows_df.filter("over_budget").select(
        "conv_id", "first_turn", "new_turns"
    ).collect() == [(3, 1, 1)]
    assert not collect_audit_rows(build_chat_windows(make_turns_df(spark, [])))


def test_generated_conversations_round_trip(spark, medium_data):
    turns_df = read_corpus_table(spark, medium_data, "conversations")
    assert collect_audit_rows(build_chat_windows(turns_df)) == row_multiset(
        expected_audit(turns_df.collect())
    )


def test_long_text_token_ids_match_single_pass_encoding():
    tokenizer = ChatTokenizer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()
    )
    text = (
        f"{'abc' * 5_000}{' ' * 9_001}end\n\n\n"
        + "\n" * 9_000
        + "\x1c" * 5_000
        + " " * 5_000
    )
    assert tokenizer.content(text)[1] == tokenizer.encoding.encode_ordinary(text)
    long_whitespace_text = " " * 2_000_000 + "end"
    assert (
        tokenizer.encoding.decode(tokenizer.content(long_whitespace_text)[1])
        == long_whitespace_text
    )
