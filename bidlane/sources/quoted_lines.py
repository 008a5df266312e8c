"""The CSV record grammar, and parallel parsing of a single file in chunks.

A quote opens a quoted section only at the start of a field or right after another quoted section, and only if a later
quote closes it. Any other quote is a literal character. A newline outside quoted sections ends a record.

The only state a chunk of lines needs from earlier chunks is whether they end inside quotes. Each chunk is first scanned
under both assumptions. The quote state is then propagated through the file, and the chunks are split into records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize

CHUNK_LINES = 2_000

# An escaped (doubled) quote matches as two adjacent quoted sections. Possessive quantifiers keep matching linear.
QUOTED_PATTERN = r'(?:"[^"]*+")*+'
FIELD_PATTERN = rf"({QUOTED_PATTERN}[^,]*+),"
RECORD_PATTERN = (
    rf"(?!\r?\n|\r?\z){QUOTED_PATTERN}[^,\n]*+(?:,{QUOTED_PATTERN}[^,\n]*+)*+"
)

_CHUNK_KEY = ("file_name", "block", "line")


def split_record_fragments(lines: DataFrame) -> DataFrame:
    """Split lines (`file_name`, `block`, `value`, in scan order) into the records `RECORD_PATTERN` finds in each file.

    The result has `file_name`, a zero-based `record_no` and the `record` text. A record that spans chunks yields one
    fragment per chunk, with its `chunk_no` and its count of field `separators`; both are null in all other rows.
    """
    chunks = materialize(_group_lines_into_chunks(lines))
    starts_open = col("starts_open")
    ends_open = col("ends_open")
    fragment = col("piece")
    # Add a quote at each open end so the chunk can be parsed as standalone CSV.
    balanced_text = concat(
        when(starts_open, '"').otherwise(""), "text", when(ends_open, '"').otherwise("")
    )
    parsed_chunks = skew_safe_join(
        chunks, _resolve_quote_states(chunks), _CHUNK_KEY
    ).select(
        "file_name",
        "chunk_no",
        starts_open,
        ends_open,
        regexp_extract_all(balanced_text, lit(RECORD_PATTERN), 0).alias("pieces"),
    )
    parsed_chunks = materialize(parsed_chunks.withColumn("last", size("pieces") - 1))
    running_record_count = F.sum(col("last") + 1 - starts_open.cast("int")).over(
        Window.partitionBy("file_name").orderBy("chunk_no")
    )
    record_offsets = parsed_chunks.select(
        "file_name",
        "chunk_no",
        (running_record_count - col("last") - 1).alias("first_no"),
    )

    chunks_with_offsets = skew_safe_join(
        parsed_chunks, record_offsets, ["file_name", "chunk_no"]
    )
    has_prev_fragment = starts_open & (col("number") == 0)
    has_next_fragment = ends_open & (col("number") == col("last"))
    original_length = (
        length(fragment) - has_prev_fragment.cast("int") - has_next_fragment.cast("int")
    )
    return chunks_with_offsets.select(
        "*", posexplode("pieces").alias("number", "piece")
    ).select(
        "file_name",
        (col("first_no") + col("number")).alias("record_no"),
        substring(fragment, 1 + has_prev_fragment.cast("int"), original_length).alias(
            "record"
        ),
        when(has_prev_fragment | has_next_fragment, col("chunk_no")).alias("chunk_no"),
        when(
            has_prev_fragment | has_next_fragment,
            regexp_count(concat(fragment, lit(",")), lit(FIELD_PATTERN)) - 1,
        ).alias("separators"),
    )


def assemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble `split_record_fragments` output into one row per record: `file_name`, `record_no` and `record`."""
    record_text = array_join(
        sort_array(collect_list(struct("chunk_no", "record")))["record"], "\n"
    )
    assembled_records = (
        fragments.filter("chunk_no IS NOT NULL")
        .groupBy("file_name", "record_no")
        .agg(record_text.alias("record"))
    )
    return (
        fragments.filter("chunk_no IS NULL")
        .select(assembled_records.columns)
        .union(assembled_records)
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group a block's consecutive lines into `text` chunks, with the final quote state for each initial state."""

    def ends_inside_quotes(text: Column) -> Column:
        return text.rlike(
            rf'\A(?:{QUOTED_PATTERN}(?!")[^,\n]*+[,\n])*+{QUOTED_PATTERN}"'
        )

    numbered_lines = lines.withColumn("line", monotonically_increasing_id())
    text = array_join(sort_array(collect_list(struct("line", "value")))["value"], "\n")
    chunks = numbered_lines.groupBy(
        "file_name", "block", expr(f"line DIV {CHUNK_LINES}").alias("chunk")
    )
    return chunks.agg(F.min("line").alias("line"), text.alias("text")).withColumns(
        {
            "has_quote": col("text").contains('"'),
            "opens": ends_inside_quotes(col("text")),
            "keeps_open": ends_inside_quotes(concat(lit('"'), "text")),
        }
    )


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Number each chunk within its file and determine whether it starts and ends inside quotes.

    A chunk either resets the quote state to a fixed value, preserves it, or flips it. The current state is therefore
    the value of the latest reset, combined with the parity of the flips since then.
    """
    file_window = Window.partitionBy("file_name").orderBy("block", "line")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    opens = col("opens")
    keeps_open = col("keeps_open")
    position = struct("block", "line")
    last_reset = last(
        when(opens == keeps_open, opens.cast("int") + col("flips")), ignorenulls=True
    ).over(running_window)
    last_quote_position = F.max(when(col("has_quote"), position)).over(
        Window.partitionBy("file_name")
    )
    ends_open = ((zeroifnull(last_reset) + col("flips")) % 2 == 1) & (
        position < last_quote_position
    )
    return (
        chunks.withColumn("flips", count_if(opens & ~keeps_open).over(running_window))
        .withColumns(
            {"ends_open": ends_open, "chunk_no": row_number().over(file_window)}
        )
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .select(*_CHUNK_KEY, "chunk_no", "starts_open", "ends_open")
    )
