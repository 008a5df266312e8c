"""Split conversations at turn boundaries into training examples that fit a token budget."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bidlane.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    ROLE_MARKERS,
    SYSTEM,
    ChatTokenizer,
)
from bidlane.llm.tables import sanitize_text
from bidlane.llm.tokenizer_files import resolve_tokenizer_path
from bidlane.operators.windows import Min, row_count, with_group_windows

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_SECTIONS_PER_BATCH = 128
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "new_turns": pa.int32(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `tokens` in total, with history capped at `history_turns` turns and `history_tokens` tokens.

    A new window also starts every `section_turns` turns, so a long conversation can be split across tasks.
    """

    tokens: int = 1_024
    history_tokens: int = 256
    history_turns: int = 2
    section_turns: int = 256


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    rank_file: str | None = None,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per chat window.

    Each window starts with `repeated_turns` context turns (the initial system turn, if any, and recent history),
    followed by `new_turns` turns starting at position `first_turn`. `text` is the rendered window and `input_ids` its
    tokenized form. `loss_spans` (code points, end exclusive) cover the text of the new assistant turns, and
    `loss_mask` covers their tokens and end markers, so each response contributes to the loss exactly once. A turn
    that exceeds the budget gets its own window, flagged `over_budget`.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. Null roles and texts are
    treated as empty, and rows with a null `conv_id` form one conversation. `rank_file` is the path to a byte-level BPE
    vocabulary and defaults to a file in the directory set by the TOKENIZER_DIR environment variable.
    """
    if budget.history_turns > budget.section_turns:
        raise ValueError("history_turns must not exceed section_turns")
    tokenizer = ChatTokenizer(
        Path(rank_file or resolve_tokenizer_path(DEFAULT_RANK_FILE)).read_bytes()
    )

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SECTIONS_PER_BATCH):
                sections = batch.slice(offset, _SECTIONS_PER_BATCH).to_pylist()
                rows = [
                    window
                    for section in sections
                    for window in _build_section_windows(section, budget, tokenizer)
                ]
                yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)

    return _group_into_sections(turns, budget).mapInArrow(
        split_into_windows, from_arrow_schema(_WINDOW_SCHEMA)
    )


def choose_spans(
    prefix_sums: Sequence[int],
    first_turn: int,
    system_tokens: int,
    starts_with_system: bool,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(history_start, start, end)` turn indices per window, given prefix sums of the turns' token counts.

    Turns `history_start:start` are repeated as context and `start:end` are new. Each window is filled greedily with
    new turns; its history is truncated if the first new turn would not otherwise fit.
    """
    start = first_turn
    num_turns = len(prefix_sums) - 1
    while start < num_turns:
        capacity = (
            budget.tokens
            - 1
            - (0 if starts_with_system and start == 0 else system_tokens)
        )
        history_budget = min(
            budget.history_tokens,
            capacity - (prefix_sums[start + 1] - prefix_sums[start]),
        )
        earliest = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
            starts_with_system,
        )
        history_start = min(earliest, start)
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


def _group_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per `section_turns` turns, including the preceding history and the initial `system` prompt."""
    sanitized_df = turns.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("no_turn"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    order_cols = ["no_turn", "turn", "role"]
    position = col("place")
    turn_struct = struct(
        *order_cols, when(col("role") == SYSTEM, col("text")).alias("system")
    )
    indexed_df = with_group_windows(
        sanitized_df,
        ["conv_id"],
        [*order_cols, "text"],
        whole={"opening": Min(turn_struct)},
        preceding={"place": row_count()},
    )
    section_ids = sequence(
        *(
            floor((position + offset) / budget.section_turns)
            for offset in (0, budget.history_turns)
        )
    )
    return (
        indexed_df.withColumn("section", explode(section_ids))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list(struct(position, "role", "text"))).alias("turns"),
            any_value("opening.system").alias("system"),
        )
    )


def _build_section_windows(
    section: dict, budget: WindowBudget, tokenizer: ChatTokenizer
) -> Iterator[dict]:
    turns = section["turns"]
    formatted = [tokenizer.turn(turn["role"], turn["text"]) for turn in turns]
    system = (
        [] if section["system"] is None else [tokenizer.turn(SYSTEM, section["system"])]
    )
    prefix_sums = list(accumulate((len(tokens) for _, tokens in formatted), initial=0))
    first_turn = section["section"] * budget.section_turns - turns[0]["place"]
    system_tokens = sum(len(tokens) for _, tokens in system)
    starts_with_system = bool(system) and not turns[0]["place"]
    start_marker, end_marker = ROLE_MARKERS[ASSISTANT]

    for history_start, start, end in choose_spans(
        prefix_sums, first_turn, system_tokens, starts_with_system, budget
    ):
        context = [
            tokenizer.mark(BOS_TOKEN),
            *(system if turns[start]["place"] else []),
            *formatted[history_start:start],
        ]
        text = "".join(rendered for rendered, _ in context)
        input_ids = [token for _, tokens in context for token in tokens]
        loss_spans = []
        loss_mask = [False] * len(input_ids)
        for turn, (rendered, tokens) in zip(turns[start:end], formatted[start:end]):
            is_target = turn["role"] == ASSISTANT
            if is_target:
                loss_spans.append(
                    (
                        len(text) + len(start_marker),
                        len(text) + len(rendered) - len(end_marker),
                    )
                )
            text += rendered
            input_ids += tokens
            loss_mask += [False] + [is_target] * (len(tokens) - 1)
        values = [
            section["conv_id"],
            turns[start]["place"],
            end - start,
            len(context) - 1,
            text,
            loss_spans,
            input_ids,
            loss_mask,
        ]
        yield dict(zip(_WINDOW_SCHEMA.names, [*values, len(input_ids) > budget.tokens]))
