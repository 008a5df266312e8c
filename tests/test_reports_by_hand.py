"""Test reports against hand-computed results on a small synthetic dataset with ties and nulls.

    order  feet  miles  lane        lines (carrier, hour on 2 March, type, rate; * delivered)
    a      10    100    021 to 606  c1 10 quote 400*, c2 10 quote 400, c1 11 pool 250, null carrier 12 quote 250
    b      30    null   021 to 606  c1 11 pool 750, c2 13 quote 600*, c2 14 quote null
    c      10    200    606 to 770  c2 15 quote 500*, c1 15 quote 500*, c1 16 pool 700*
    d      20    500    M1K to null none; the order is duplicated
    x                               an offer with a null type and no matching order

Strict cleaning keeps three lines each for a and c. Order b is dropped as incomplete, so the full pool rate of 1000
is allocated to a.
"""

from datetime import date, datetime

import pytest

from bidlane.plans import market, offers, orders, quality
from tests.builders import offer, order, write_tables

ORDERED = datetime(2021, 3, 1, 9)
DEADLINE = datetime(2021, 3, 5, 12)


def at(hour: int) -> datetime:
    return datetime(2021, 3, 2, hour)


def make_bid(
    order_refs: str,
    carrier: str | None,
    hour: int,
    offer_type: str | None,
    rate: float | None,
    delivered=False,
) -> dict:
    return offer(
        order_refs,
        str(at(hour)),
        rate,
        offer_type,
        carrier,
        load_delivered_from_offer=delivered,
    )


def load(
    order_ref: str,
    feet: float,
    miles: float | None,
    origin: str = "021",
    destination: str | None = "606",
) -> dict:
    lane = {"origin_3digit_zip": origin, "destination_3digit_zip": destination}
    return order(order_ref, feet=feet, approximate_driving_route_mileage=miles, **lane)


ORDERS = [load("a", 10, 100), load("b", 30, None), load("c", 10, 200, "606", "770")]
ORDERS += [load("d", 20, 500, "M1K", None)] * 2
OFFERS = [
    make_bid("a", "c1", 10, "quote", 400, delivered=True),
    make_bid("a", "c2", 10, "quote", 400),
    make_bid("ab", "c1", 11, "pool", 1000),
    make_bid("a", None, 12, "quote", 250),
    make_bid("b", "c2", 13, "quote", 600, delivered=True),
    make_bid("b", "c2", 14, "quote", None, delivered=None),
    make_bid("c", "c2", 15, "quote", 500, delivered=True),
    make_bid("c", "c1", 15, "quote", 500, delivered=True),
    make_bid("c", "c1", 16, "pool", 700, delivered=True),
    make_bid("x", "c3", 17, None, float("nan")),
]


def test_outlier_orders(spark, tmp_path):
    # Among ten orders, a single differing value has a z-score of 3, whereas two have a z-score of only 2.
    order_rows = [
        load(order_ref, 50 if order_ref == "a" else 10, 100)
        for order_ref in "abcdefghij"
    ]
    offer_rows = [
        make_bid(order_ref, "c1", 10, "quote", 1100 if order_ref == "b" else 100)
        for order_ref in "abcdefghij" + "cd"
    ]
    assert sorted(
        quality.outlier_orders(
            spark, write_tables(tmp_path, offer_rows, order_rows)
        ).collect()
    ) == [
        ("a", 100, 1, 99, 50, False, False, False, True),
        ("b", 1100, 1, 99, 10, True, False, False, False),
    ]
