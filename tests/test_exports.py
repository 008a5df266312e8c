"""Tests for reading CSV exports, using synthetic valid and malformed files."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidlane.plans.exploration import sample_line_fraction
from bidlane.plans.ingestion import ExportTable, export_file_audit
from bidlane.sources import csv_exports, quoted_lines
from bidlane.sources.csv_exports import (
    validate_export_texts,
    good_records,
    read_exports,
)
from bidlane.sources.inputs import read_table
from bidlane.sources.landing import list_exports
from bidlane.sources.schemas import OFFERS, ORDERS, MissingColumnsError
from bidlane.sources.scratch import create_small_dataframe
from bidlane.streaming.exports import LiveExports, offer_file_totals
from tests.brute_force import expected_ingested_rows, parse_export
from tests.builders import write_tables
from tests.comparison import row_multiset

HEADER = "CARRIER_ID,REFERENCE_NUMBER,CREATED_ON_HQ,RATE_USD,OFFER_TYPE,LOAD_DELIVERED_FROM_OFFER"
RECORD = 'c1,"[\n  ""a"",\n\n  ""b,c""\n]",2021-03-14 02:30:00,12.5,pool,True'
FILES = {
    "plain.csv": f"{HEADER}\n{RECORD}\n{RECORD}\n",
    "windows 100%+é[1].csv": f'\N{BYTE ORDER MARK}{HEADER}\r\n\r\n{RECORD}\r\n c2 ,"",TBD,,,fALSE',
    "reordered.csv": '\nNOTE,VALID,"RATE_USD",OFFER_TYPE,LOAD_DELIVERED_FROM_OFFER,CREATED_ON_HQ,REFERENCE_NUMBER,'
    'CARRIER_ID\n"déjà, ""vu""",True,"-3",quote,False,2021-01-01 00:00:00,[],c\\3\n,,,,,,,\n',
    "broken.csv": f"{HEADER}\n{RECORD},extra\nc1,[]\nc1,[],,ask,pool,True\nc1,[],,1,pool,maybe\n{RECORD}\n",
    "header_only.csv": HEADER,
    "incomplete.csv": "CARRIER_ID,REFERENCE_NUMBER,CREATED_ON_HQ,LOAD_DELIVERED_FROM_OFFER\nc1,[],,True\n",
    "blank.csv": "\n\n",
    "empty.csv": "",
}
ALL_COLUMNS_MISSING_REASON = "missing columns: " + ",".join(sorted(HEADER.split(",")))
EXPECTED_QUARANTINE = [
    ("blank.csv", ALL_COLUMNS_MISSING_REASON),
    ("broken.csv", "2 fields instead of 6"),
    ("broken.csv", "7 fields instead of 6"),
    ("broken.csv", "unreadable LOAD_DELIVERED_FROM_OFFER"),
    ("broken.csv", "unreadable RATE_USD"),
    ("empty.csv", ALL_COLUMNS_MISSING_REASON),
    ("incomplete.csv", "missing columns: OFFER_TYPE,RATE_USD"),
]


def write_landing_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_archived_files(data_dir: str, dataset: str) -> dict[str, str]:
    rows = pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
    return {
        row["file_name"]: row["csv_text"] for row in rows if row["dataset"] == dataset
    }


def collect_validation_results(validated_df) -> dict[tuple, tuple]:
    """Return rows keyed by file name and record number, reassembling multi-part bad records."""
    results = {}
    for row in sorted(validated_df.collect(), key=lambda row: row.part_no):
        key = row.file_name, row.record_no
        assert (key in results) == (row.part_no > 0)
        results[key] = (
            *row[:3],
            f"{results[key][3]}\n{row.record}" if row.part_no else row.record,
            *row[6:],
        )
    return results


def test_ingests_each_file_once_and_quarantines_invalid_input(folder, tmp_path):
    landing_dir = write_landing_files(tmp_path / "landing", {})
    for num_files in (0, 3, len(FILES), len(FILES)):
        write_landing_files(tmp_path / "landing", dict(list(FILES.items())[:num_files]))
        ExportTable(folder, OFFERS).ingest(landing_dir)
    table = ExportTable(folder, OFFERS)
    assert row_multiset(table.read()) == row_multiset(
        expected_ingested_rows(FILES, OFFERS)
    )
    assert table.raw_records().columns == ["file_name", *OFFERS.columns]
    assert (
        sorted(table.quarantine().select("file_name", "reason").collect())
        == EXPECTED_QUARANTINE
    )
    assert ("c1,[]",) in row_multiset(table.quarantine().select("record"))


@pytest.mark.parametrize("feed", [OFFERS, ORDERS], ids=lambda feed: feed.dataset)
def test_generated_exports_match_python_parser(folder, tmp_path, medium_data, feed):
    files = read_archived_files(medium_data, feed.dataset)
    table = ExportTable(folder, feed)
    table.ingest(write_landing_files(tmp_path / "landing", files))
    assert row_multiset(table.read()) == row_multiset(
        expected_ingested_rows(files, feed)
    )


def test_reads_records_spanning_block_boundaries_in_large_files(
    spark, configure, tmp_path
):
    long_list = ",\n".join(f'  ""order-{i}""' for i in range(40))
    files = FILES | {
        "long.csv": f'{HEADER}\n{RECORD}\nc9,"[\n{long_list}\n]",,1,pool,False\n'
        + f"{RECORD}\r\n" * 9
    }
    landing_dir = write_landing_files(
        tmp_path / "landing", files | {"unclosed.csv": f'{HEADER}\n{RECORD}\nc1,"[\n'}
    )
    unsplit_results = collect_validation_results(
        read_exports(spark, landing_dir, OFFERS)
    )
    configure({"spark.sql.files.maxPartitionBytes": 97})
    split_df = read_exports(spark, landing_dir, OFFERS, large_file_bytes=10)
    assert collect_validation_results(split_df) == unsplit_results
    expected = [
        ("long.csv", *record.values())
        for record in parse_export(files["long.csv"], OFFERS).records
    ]
    assert row_multiset(
        good_records(split_df, OFFERS).filter("file_name = 'long.csv'")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "chunk_lines, block_bytes", [(1, 10**6), (3, 700), (2_000, 150)]
)
def test_malformed_quotes_parse_consistently_across_chunk_and_block_sizes(
    spark, configure, monkeypatch, tmp_path, chunk_lines, block_bytes
):
    rng = random.Random(chunk_lines)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "van", f"\n{RECORD}\n"]
    files = {
        f"{i}.csv": f"{HEADER}\n" + "".join(rng.choices(tokens, k=60))
        for i in range(25)
    }
    files["stray.csv"] = (
        f'{HEADER}\n{RECORD}\nc 53" van,[],,1,pool,True\n{RECORD}\n{RECORD}\n'
    )
    files["unclosed.csv"] = f'{HEADER}\n{RECORD}\nc1,"[\n' + "c2,[],,1,pool,True\n" * 20
    files["swallowed.csv"] = (
        f'{HEADER}\nc1,"[\n' + "c2,[],,1,pool,True\n" * 200 + f'"\n{RECORD}'
    )
    landing_dir = write_landing_files(tmp_path, files)
    monkeypatch.setattr(quoted_lines, "CHUNK_LINES", chunk_lines)
    unsplit_results = collect_validation_results(
        read_exports(spark, landing_dir, OFFERS)
    )
    archived_df = create_small_dataframe(
        spark, files.items(), "file_name string, csv_text string"
    )
    assert (
        collect_validation_results(validate_export_texts(archived_df, OFFERS))
        == unsplit_results
    )
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    assert (
        collect_validation_results(
            read_exports(spark, landing_dir, OFFERS, large_file_bytes=10)
        )
        == unsplit_results
    )

    outcome_counts = row_multiset(row[:3] for row in unsplit_results.values())
    assert [
        outcome_counts[f"{name}.csv", "good_record", None]
        for name in ("stray", "unclosed", "swallowed")
    ] == [4, 21, 1]
    assert outcome_counts["swallowed.csv", "bad_record", "2 fields instead of 6"] == 1


def test_oversized_bad_record_is_chunked_without_data_loss(spark, tmp_path):
    bad_record = '"\n' + "text\n" * 60_000 + '"'
    landing_dir = write_landing_files(
        tmp_path, {"open.csv": f"{HEADER}\n{bad_record}\n{RECORD}"}
    )
    validated_rows = read_exports(
        spark, landing_dir, OFFERS, large_file_bytes=100_000
    ).collect()
    parts = sorted(
        (row.part_no, row.record)
        for row in validated_rows
        if row.reason == "1 fields instead of 6"
    )
    assert max(len(text) for _, text in parts) <= quoted_lines.CHUNK_LINES * len(
        "text\n"
    )
    assert "\n".join(text for _, text in parts) == bad_record
    assert [
        row.record_no for row in validated_rows if row.outcome == "good_record"
    ] == [2]


def test_long_valid_record_is_not_rejected(spark, tmp_path):
    long_field = f'""{"x" * 395}"",\n' * 20_300
    landing_dir = write_landing_files(
        tmp_path, {"long.csv": f'{HEADER}\nc1,"{long_field}",,1,pool,True'}
    )
    (record,) = good_records(read_exports(spark, landing_dir, OFFERS), OFFERS).collect()
    assert len(
        long_field
    ) > 8_100_000 and record.reference_number == long_field.replace('""', '"')
    assert good_records(
        read_exports(spark, landing_dir, OFFERS, large_file_bytes=10**6), OFFERS
    ).collect() == [record]


def test_unescaped_quote_in_large_file_drops_no_records(folder, tmp_path):
    records = [f"{RECORD}\n"] * 140_000
    records[10] = 'c 53" van,[],,1,pool,True\n'
    landing_dir = write_landing_files(
        tmp_path / "landing", {"large.csv": "".join([f"{HEADER}\n", *records])}
    )
    assert Path(landing_dir, "large.csv").stat().st_size > csv_exports.LARGE_FILE_BYTES
    batch = ExportTable(folder / "batch", OFFERS)
    stream = LiveExports(folder / "live")
    batch.ingest(landing_dir)
    stream.follow(landing_dir).awaitTermination()
    assert batch.read().count() == stream.read().count() == len(records)


def test_archived_text_validation_is_independent_of_size_threshold(spark):
    files_df = create_small_dataframe(
        spark, FILES.items(), "file_name string, csv_text string"
    )
    assert row_multiset(
        validate_export_texts(files_df, OFFERS, large_file_bytes=100)
    ) == row_multiset(validate_export_texts(files_df, OFFERS))


def test_reads_only_requested_files(spark, tmp_path, capsys):
    landing_dir = write_landing_files(
        tmp_path,
        {"plain.csv": FILES["plain.csv"], "unreadable.csv.gz": "not compressed"},
    )
    os.link(tmp_path / "plain.csv", tmp_path / "twin.csv")
    requested_files = list_exports(spark, landing_dir).filter("file_name = 'plain.csv'")
    validated_df = read_exports(spark, landing_dir, OFFERS, requested_files)
    assert good_records(validated_df, OFFERS).count() == 2
    validated_df.explain(extended=True)
    assert " IN (" not in "".join(
        line for line in capsys.readouterr().out.splitlines() if "_metadata" in line
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    long_field = '""x"",\n' * 50_000
    landing_dir = write_landing_files(
        tmp_path, {"long.csv": f'{HEADER}\nc1,"{long_field}",,1,pool,True'}
    )
    (record,) = good_records(read_exports(spark, landing_dir, OFFERS), OFFERS).collect()
    assert record.reference_number == long_field.replace('""', '"')


def test_audit_matches_python_parser(spark, tmp_path, medium_data):
    files = {
        "offers": FILES | read_archived_files(medium_data, "offers"),
        "orders": read_archived_files(medium_data, "orders"),
    }
    rows = [
        (name, dataset, text)
        for dataset, texts in files.items()
        for name, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, [], [], export_files=[*rows, ("other.csv", "Offers", HEADER)]
    )
    expected = []
    for name, dataset, text in rows:
        missing, records, bad_count = parse_export(
            text, OFFERS if dataset == "offers" else ORDERS
        )
        audit_result = (
            (False, ",".join(missing), None, None)
            if missing
            else (True, None, len(records), bad_count)
        )
        expected.append((name, dataset, *audit_result))
    assert row_multiset(export_file_audit(spark, data_dir)) == row_multiset(expected)


def test_read_table_supports_csv_feeds(spark, tmp_path):
    data_dir = write_landing_files(tmp_path, {"freight_offers.csv": FILES["plain.csv"]})
    offers = read_table(spark, data_dir, OFFERS)
    assert [row.asDict() for row in offers.collect()] == parse_export(
        FILES["plain.csv"], OFFERS
    ).records
    write_landing_files(tmp_path, {"freight_offers.csv": FILES["incomplete.csv"]})
    with pytest.raises(
        MissingColumnsError, match="freight_offers.csv: OFFER_TYPE,RATE_USD"
    ):
        read_table(spark, data_dir, OFFERS)


def test_stream_ingests_new_files_after_restart(folder, tmp_path):
    for files in (list(FILES.items())[:4], list(FILES.items())[4:]):
        landing_dir = write_landing_files(tmp_path / "landing", dict(files))
        LiveExports(folder).follow(landing_dir, files_per_batch=3).awaitTermination()
    stream = LiveExports(folder)
    assert row_multiset(stream.read()) == row_multiset(
        expected_ingested_rows(FILES, OFFERS)
    )
    assert (
        sorted(stream.exports.quarantine().select("file_name", "reason").collect())
        == EXPECTED_QUARANTINE
    )
    assert ("plain.csv", 2, 25) in row_multiset(
        offer_file_totals(stream.read()).select(
            "file_name", "record_count", "rate_total"
        )
    )


def test_csv_feed_sampling_is_deterministic(spark, tmp_path, medium_data):
    for feed in (OFFERS, ORDERS):
        files = read_archived_files(medium_data, feed.dataset).items()
        write_landing_files(
            tmp_path / f"{feed.name}.csv",
            {name: text for name, text in files if parse_export(text, feed).records},
        )
    first, second = (
        row_multiset(sample_line_fraction(spark, str(tmp_path), fraction=0.05))
        for _ in range(2)
    )
    assert len(first) > 20 and first == second
