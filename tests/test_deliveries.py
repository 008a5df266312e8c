"""Tests for refreshing tables from landing files and standardising timestamp formats, using synthetic data."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from bidlane.plans.deliveries import (
    ExportWarehouse,
    refresh_tables,
    store_with_standard_times,
)
from bidlane.plans.warehouse import CLEAN_LINES, KEPT_LINES
from bidlane.sources.inputs import read_table
from bidlane.sources.schemas import OFFERS, ORDERS, MissingColumnsError
from tests.builders import make_dataframe, offer, order, write_tables

VALID_TIMESTAMPS = {
    "2021-03-14 02:30:09": (0, datetime(2021, 3, 14, 2, 30, 9)),
    "2021-03-07T14:05:09": (1, datetime(2021, 3, 7, 14, 5, 9)),
    "2021/03/07 14:05:09": (2, datetime(2021, 3, 7, 14, 5, 9)),
    "3/7/2021 12:05:09 AM": (3, datetime(2021, 3, 7, 0, 5, 9)),
    "3/7/2021 12:05:09 PM": (3, datetime(2021, 3, 7, 12, 5, 9)),
    "7 Mar 2021 14:05": (4, datetime(2021, 3, 7, 14, 5)),
    "2021-03-07": (5, datetime(2021, 3, 7)),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "TBD",
        " 2021-03-07",
        "2021-03-07\n",
        "2021-02-30",
        "0000-03-07",
        "2021-03-07t14:05:09",
    ),
    *(
        "2021/03/07 24:00:00",
        "3/7/2021 2:05:09 pm",
        "3/7/2021 13:05:09 PM",
        "7 MAR 2021 14:05",
        "7 Mar 2021 4:05",
    ),
]


def write_csv_export(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [[name.upper() for name in rows[0]], *(row.values() for row in rows)]
        )


def test_refresh_ingests_new_files_and_recovers_from_interruption(
    spark, tmp_path, stop_before_commit
):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    lookup_dir = write_tables(tmp_path / "data", [], [])

    def refresh() -> list:
        orders = refresh_tables(spark, str(landing), str(output), lookup_dir)
        return sorted(
            orders.select(
                "order_ref", "order_no", "rate", "hazardous", "offer_count"
            ).collect()
        )

    write_csv_export(
        landing / "offers/1.csv",
        [offer(["a", "b"], kind="pool"), offer(["b"], rate="ask")],
    )
    write_csv_export(landing / "orders/1.csv", [order("b", hazardous=True)])
    assert refresh() == [("b", 1, 1000, 1, 1)]

    write_csv_export(landing / "orders/2.csv", [order("a")])
    with stop_before_commit(2):
        refresh()
    warehouse = ExportWarehouse(spark, lookup_dir, str(output))
    assert warehouse.has(CLEAN_LINES) and not warehouse.has(KEPT_LINES)
    assert refresh() == [("a", 1, 500, 0, 1), ("b", 2, 500, 1, 1)]
    (quarantined_row,) = warehouse.exports(OFFERS).quarantine().collect()
    assert (quarantined_row.file_name, quarantined_row.reason) == (
        "1.csv",
        "unreadable RATE_USD",
    )

    files_before = set(output.rglob("*"))
    assert len(refresh()) == 2 and set(output.rglob("*")) == files_before


def test_standardised_feeds_are_replaced_atomically(spark, folder):
    def store_feeds(num_rows: int, missing_column: str = "") -> None:
        orders = make_dataframe(spark, ORDERS, [order("a")] * num_rows).drop(
            missing_column
        )
        store_with_standard_times(
            make_dataframe(spark, OFFERS, [offer(["a"])] * num_rows), orders, folder
        )

    def get_row_counts() -> list[int]:
        return [
            read_table(spark, folder.path, feed).count() for feed in (OFFERS, ORDERS)
        ]

    store_feeds(1)
    with pytest.raises(MissingColumnsError):
        store_feeds(2, missing_column="hazardous")
    assert get_row_counts() == [1, 1]
    store_feeds(3)
    assert get_row_counts() == [3, 3]
