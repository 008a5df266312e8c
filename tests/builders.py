"""Builders for small test input tables. All offers, orders, places and corrupted values are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bidlane.sources import schemas
from bidlane.sources.schemas import OFFERS, ORDERS, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}


def offer(
    order_refs: Sequence[str],
    created="2021-03-02 10:00:00",
    rate=1000.0,
    kind="quote",
    carrier="c1",
    **columns,
):
    """Build a complete raw offer record; `columns` overrides any raw column."""
    flags = {
        name: False
        for name, data_type in OFFERS.columns.items()
        if data_type == "boolean"
    }
    values = {
        "carrier_id": carrier,
        "created_on_hq": created,
        "rate_usd": rate,
        "offer_type": kind,
    }
    return {
        **flags,
        **values,
        "reference_number": json.dumps(list(order_refs), indent=2),
        **columns,
    }


def order(
    name: str,
    ordered="2021-03-01 09:00:00",
    deadline="2021-03-05 12:00:00",
    feet=20.0,
    **columns,
):
    """Build a complete raw order record between two mainland zones; `columns` overrides any raw column."""
    return {
        **{
            column: False
            for column, data_type in ORDERS.columns.items()
            if data_type == "boolean"
        },
        "reference_number": json.dumps([name], indent=2),
        "order_datetime_pst": ordered,
        "pickup_deadline_pst": deadline,
        "delivery_time_constraint": "NONE",
        "origin_3digit_zip": "021",
        "destination_3digit_zip": "606",
        "approximate_driving_route_mileage": 500.0,
        "palletized_linear_feet": feet,
        "load_bar_count": 0.0,
        "estimated_cost_at_order": 900.0,
        "transport_mode": "FTL",
        **columns,
    }


def make_square_vertices(
    zip3: str,
    lon: float,
    lat: float,
    side=1.0,
    state="AA",
    polygon=0,
    ring=0,
    clockwise=False,
) -> list[tuple]:
    """Build the vertex rows of a closed square ring with its south-west corner at the given point."""
    corners = [
        (lon, lat),
        (lon + side, lat),
        (lon + side, lat + side),
        (lon, lat + side),
        (lon, lat),
    ]
    return [
        (zip3, state, polygon, ring, i, *point)
        for i, point in enumerate(corners[:: -1 if clockwise else 1])
    ]


LOOKUPS = {
    "zone_vertices": [
        *make_square_vertices("021", -72, 42),
        *make_square_vertices("606", -88, 41, state=None),
        *make_square_vertices("770", -96, 29, clockwise=True),
        *make_square_vertices("900", -119, 34),
        *make_square_vertices("900", -118.75, 34.25, side=0.25, ring=1),
        *make_square_vertices("967", -100, 35, state="HI"),
    ],
    "us_places": [
        ("021", "Eastport", "AA"),
        ("606", "Lake's End", "BB"),
        ("770", "Eastport", "AA"),
    ],
    "ca_places": [
        ("M1K", "Sainte-Brève", "Northland"),
        ("021", "Shadowed", "Northland"),
    ],
    "holidays": [
        (date(2021, 3, 10), "US"),
        (date(2021, 3, 13), "US"),
        (date(2021, 3, 31), "US-CA"),
    ],
    "carrier_reviews": [
        (1, "c1", "03 7, 2021", "[2, 3]", 4.0),
        (2, None, "03 7, 2021 ", "[2,3]", math.nan),
        (3, "c2", "2021\n", "[1, 2]\n", math.inf),
        (4, "c2", "21", "[1234567890, 1]", None),
        (5, "c2", None, None, 1.0),
    ],
}


def make_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        ),
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(
    data_dir: Path, offers: Iterable[dict], orders: Iterable[dict], **extra_tables: list
) -> str:
    """Write the offers, orders, `LOOKUPS` and any `extra_tables` (keyed by table name) to `data_dir` as Parquet."""
    data_dir.mkdir(exist_ok=True)
    rows_by_table = {
        OFFERS.name: offers,
        ORDERS.name: orders,
        **LOOKUPS,
        **extra_tables,
    }
    for table in vars(schemas).values():
        if isinstance(table, Table):
            pq.write_table(
                make_arrow_table(table, rows_by_table.get(table.name, [])),
                data_dir / f"{table.name}.parquet",
            )
    return str(data_dir)


def make_edge_case_tables() -> tuple[list[dict], list[dict]]:
    """Generate offers and orders with ties, duplicates, missing values and one hot order key, spanning a DST change."""
    rng = random.Random(7)
    choice = rng.choice
    prefixes = ["021", "606", "770", "900"] * 5 + [
        "21",
        " 606 ",
        "967",
        "M1K",
        "m1k",
        "555",
        "",
    ]
    bad_timestamps = [
        None,
        "",
        "TBD",
        "2021-02-30 10:00:00",
        "2021-03-05",
        "2021-03-05T10:00:00",
        "2021-03-05 10:00:00 ",
    ]

    def corrupt_random_field(row: dict, feed: schemas.Feed) -> dict:
        column = choice(list(feed.columns))
        bad_values = {
            "double": [None, math.nan, math.inf, 0.0, -5.0],
            "string": [None, ""],
            "boolean": [None],
        }
        return row | {
            column: choice(
                bad_timestamps
                if column in feed.times
                else bad_values[feed.columns[column]]
            )
        }

    def inject_errors_and_duplicates(
        rows: list[dict], feed: schemas.Feed
    ) -> list[dict]:
        rows = [
            corrupt_random_field(row, feed) if rng.random() < 0.2 else row
            for row in rows
        ]
        return rows + rng.sample(rows, len(rows) // 12)

    order_times = {
        f"o{i}": datetime(2021, 2, 24, 2, 30) + timedelta(hours=8 * i)
        for i in range(110)
    }
    orders = [
        order(
            order_ref,
            str(order_times[order_ref]),
            str(
                order_times[order_ref]
                + timedelta(
                    hours=choice([-3, 24, 48, 48, 72, 72, 96, 96, 120, 144.5, 2000])
                )
            ),
            choice([0.0, 4.5, 10.0, 10.0, 20.0, 20.0, 25.0, 30.0, 45.0, 60.0]),
            origin_3digit_zip=choice(prefixes),
            destination_3digit_zip=choice(prefixes),
            approximate_driving_route_mileage=choice(
                [None, 0.0, 120.0, 120.0, 480.0, 480.0, 950.0, 950.0, 1400.0]
            ),
            transport_mode=choice(["FTL", "PTL", "ftl"]),
            hazardous=choice([True, False]),
        )
        for order_ref in [*order_times, "o3", "o8", "o21"]
    ]

    def make_random_offer(order_no: int) -> dict:
        offer_type = choice(["quote"] * 5 + ["pool"] * 5 + ["Quote"])
        pooled_refs = [
            f"o{order_no + choice([0, 1, 2, 500])}"
            for _ in range(choice([0, 0, 1, 2]) if offer_type == "pool" else 0)
        ]
        return offer(
            [f"o{order_no}", *pooled_refs],
            str(
                order_times[f"o{order_no}"]
                + timedelta(hours=choice([-0.5, 0, 8, 16, 16, 24, 24.5, 48]))
            ),
            choice([500.0, 500.0, 800.0, 800.0, 1000.0, 1250.5] * 8 + [90_000.0]),
            offer_type,
            choice(["c1", "c1", "c2", "C2", "ç3"]),
            load_delivered_from_offer=rng.random() < 0.3,
            is_offer_approved=choice([True, False]),
        )

    offers = [make_random_offer(rng.randrange(100)) for _ in range(500)] + [
        make_random_offer(40) for _ in range(250)
    ]
    offers += [
        offer([]),
        offer([], reference_number="[\n  null\n]"),
        offer([], reference_number='["o1", "o2'),
    ]
    return inject_errors_and_duplicates(offers, OFFERS), inject_errors_and_duplicates(
        orders, ORDERS
    )
