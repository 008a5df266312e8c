"""Read and validate the CSV exports of offers and orders.

Spark's CSV reader has three limitations for these files. It assumes one column order for a whole folder,
while every export has its own header. It cannot reject an individual file that lacks a column. And in multiline
mode it reads each file in a single task, however large. The files are therefore read as text and split into records
and fields with column expressions.

Validation returns `VALIDATION_RESULT_SCHEMA` plus the feed's declared columns: one row per file header, and one per
record if the header is accepted. `record_no` is the record's index in its file, with the header at 0. Records are never
rejected or truncated because of their length, but a bad record too long for one task spans several rows: join them with
newlines in `part_no` order to recover its text. In all other rows `part_no` is 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
    zeroifnull,
)

from bidlane.functions.parsing import parse_flag, parse_number
from bidlane.operators.joins import skew_safe_join
from bidlane.sources.folders import Folder
from bidlane.sources.landing import list_exports, read_texts
from bidlane.sources.quoted_lines import (
    FIELD_PATTERN,
    RECORD_PATTERN,
    split_record_fragments,
    assemble_records,
)
from bidlane.sources.schemas import Feed
from bidlane.sources.scratch import materialize

VALIDATION_RESULT_SCHEMA = "file_name string, outcome string, reason string, record string, record_no long, part_no int"

ACCEPTED_FILE = "accepted_file"
REJECTED_FILE = "rejected_file"
GOOD_RECORD = "good_record"
BAD_RECORD = "bad_record"

MISSING_COLUMNS_PREFIX = "missing columns: "

LARGE_FILE_BYTES = 8 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PARSERS = {"double": parse_number, "boolean": parse_flag}


def read_exports(
    spark: SparkSession,
    path: str,
    feed: Feed,
    files: DataFrame | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read and validate the CSV file or folder at `path`, optionally limited to `files` (rows of `list_exports`).

    Small files are read whole, and large ones in parallel chunks. Both approaches produce the same records.
    """
    is_large = col("size") > large_file_bytes
    files = materialize(list_exports(spark, path) if files is None else files)
    records = _parse_records_from_texts(
        files.filter(col("size") == 0).withColumn("csv_text", lit("")), feed
    )
    landing = Folder(spark, path)
    small_files = files.filter((col("size") > 0) & ~is_large)
    large_files = files.filter(is_large)
    if not small_files.isEmpty():
        texts = read_texts(landing, small_files, wholetext=True).withColumnRenamed(
            "value", "csv_text"
        )
        records = records.unionByName(_parse_records_from_texts(texts, feed))
    if not large_files.isEmpty():
        lines = read_texts(landing, large_files, lineSep="\n")
        records = records.unionByName(
            _parse_records_from_lines(lines, feed, large_file_bytes)
        )
    return _validate_records(records, feed)


def validate_export_texts(
    files: DataFrame, feed: Feed, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Validate files given as rows of `file_name` and `csv_text`, rebalancing large files' records across tasks."""
    is_large = octet_length("csv_text") > large_file_bytes
    large_file_records = _parse_records_from_texts(files.filter(is_large), feed).hint(
        "rebalance"
    )
    return _validate_records(
        _parse_records_from_texts(files.filter(~is_large), feed).unionByName(
            large_file_records
        ),
        feed,
    )


def good_records(validated_df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the valid records with `file_name`, any extra validation `columns`, and the feed's declared columns."""
    return validated_df.filter(col("outcome") == GOOD_RECORD).select(
        "file_name", *columns, *feed.columns
    )


def _parse_records_from_texts(files: DataFrame, feed: Feed) -> DataFrame:
    text = ltrim(col("csv_text"), lit(_BYTE_ORDER_MARK))
    return (
        files.select(
            "file_name",
            regexp_extract_all(text, lit(RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", _split_fields(get("records", 0)))
        .withColumns(_header_layout_columns(feed))
        .select(
            "file_name",
            "width",
            "positions",
            "missing",
            posexplode_outer("records").alias("number", "record"),
        )
        .withColumns(
            {"record_no": zeroifnull("number").cast("long"), **_single_part_columns()}
        )
        .drop("number")
    )


def _parse_records_from_lines(
    lines: DataFrame, feed: Feed, large_record_chars: int
) -> DataFrame:
    """Parse records from text lines. An unclosed quote can make one record span most of a file, so fields are counted
    per fragment, and a record longer than `large_record_chars` is assembled only if its field count matches the header.
    """
    fragments = materialize(split_record_fragments(lines))
    record_key = ["file_name", "record_no"]
    headers = assemble_records(fragments.filter("record_no = 0")).withColumn(
        "header", _split_fields(col("record"))
    )
    layouts = materialize(
        headers.withColumns(_header_layout_columns(feed)).select(
            "file_name", *_header_layout_columns(feed)
        )
    )
    cross_chunk_fragments = fragments.filter("chunk_no IS NOT NULL")
    record_sizes = cross_chunk_fragments.groupBy(record_key).agg(
        F.sum(length("record")).alias("length"),
        (F.sum("separators") + 1).alias("field_count"),
        F.min("chunk_no").alias("first_chunk"),
    )
    oversized_records = record_sizes.filter(col("length") > large_record_chars).join(
        layouts, "file_name"
    )
    malformed_records = materialize(
        oversized_records.filter("field_count != width").select(
            *record_key, "field_count", "first_chunk"
        )
    )
    part_no = (col("chunk_no") - col("first_chunk")).alias("part_no")
    malformed_parts = skew_safe_join(
        cross_chunk_fragments, malformed_records, record_key
    ).select(*record_key, "record", "field_count", part_no)
    remaining_fragments = fragments.filter("chunk_no IS NULL").unionByName(
        skew_safe_join(
            cross_chunk_fragments, malformed_records, record_key, "left_anti"
        )
    )
    return skew_safe_join(
        assemble_records(remaining_fragments)
        .withColumns(_single_part_columns())
        .unionByName(malformed_parts),
        layouts,
        ["file_name"],
    )


def _single_part_columns() -> dict[str, Column]:
    return {"field_count": lit(None).cast("long"), "part_no": lit(0)}


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted field values, with null for empty fields."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _header_layout_columns(feed: Feed) -> dict[str, Column]:
    """Derive the field count, declared column positions (-1 if absent) and missing required columns from `header`."""
    header_names = coalesce("header", array())
    required_names = lit(sorted(name.upper() for name in feed.required))
    declared_names = lit([name.upper() for name in feed.columns])
    return {
        "width": size("header"),
        "positions": transform(
            declared_names,
            lambda name: (array_position(header_names, name) - 1).cast("int"),
        ),
        "missing": array_join(array_except(required_names, header_names), ","),
    }


def _validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    fields, record = col("fields"), col("record")
    raw_values = {
        name: get(fields, get("positions", index))
        for index, name in enumerate(feed.columns)
    }
    parsed_values = {
        name: _PARSERS[dtype](raw_values[name])
        for name, dtype in feed.columns.items()
        if dtype in _PARSERS
    }
    parse_errors = (
        when(
            raw_values[name].isNotNull() & value.isNull(), f"unreadable {name.upper()}"
        )
        for name, value in parsed_values.items()
    )
    field_count = coalesce("field_count", size(fields))
    field_count_error = format_string("%d fields instead of %d", field_count, "width")
    errors = array_compact(
        array(when(field_count != col("width"), field_count_error), *parse_errors)
    )
    is_header = col("record_no") == 0
    is_rejected = col("missing") != ""
    is_valid = isnull("reason")
    rejection_reason = when(is_rejected, concat(lit(MISSING_COLUMNS_PREFIX), "missing"))
    reason = when(is_header, rejection_reason).otherwise(get(errors, 0))
    outcome = (
        when(is_header & is_valid, ACCEPTED_FILE)
        .when(is_header, REJECTED_FILE)
        .when(is_valid, GOOD_RECORD)
        .otherwise(BAD_RECORD)
    )
    data_columns = (
        when(is_valid & ~is_header, col(name)).alias(name) for name in feed.columns
    )
    return (
        records.filter(is_header | ~is_rejected)
        # Wrapping the split in a generator evaluates it once, even if a later filter references the fields many times.
        .withColumn("fields", explode(array(_split_fields(record))))
        .withColumns({**raw_values, **parsed_values, "reason": reason})
        .withColumns({"outcome": outcome, "record": when(~is_valid, record)})
        .select(
            "file_name",
            "outcome",
            "reason",
            "record",
            "record_no",
            "part_no",
            *data_columns,
        )
    )
