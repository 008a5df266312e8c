"""Test the transformation of raw rows into labelled offer lines against hand-computed results."""

from datetime import datetime

import pytest
from bidlane.operators.lines import build_offer_lines, prorate, filter_on_time
from bidlane.plans.warehouse import Warehouse
from bidlane.sources.schemas import OFFERS, ORDERS, MissingColumnsError
from tests.builders import make_dataframe, offer, order, write_tables
from tests.comparison import row_multiset


def make_offer_lines(spark, offers, orders, how="inner"):
    return build_offer_lines(
        make_dataframe(spark, OFFERS, offers),
        make_dataframe(spark, ORDERS, orders),
        how,
    )


def test_duplicate_join_keys_fan_out_and_inner_join_drops_unmatched_references(spark):
    offers = [
        offer(["a", "a"]),
        offer(["A"]),
        offer([]),
        offer(["b"], reference_number=None),
    ]
    orders = [order("a"), order("a", feet=30.0), order("b")]
    assert row_multiset(
        make_offer_lines(spark, offers, orders).select("order_ref", "feet")
    ) == {("a", 20): 2, ("a", 30): 2}
    assert row_multiset(
        make_offer_lines(spark, offers, orders, "full").select("order_ref")
    ) == row_multiset(zip([*"aaaaAb", None, None]))


def test_error_lists_all_missing_columns(spark):
    offers_df = make_dataframe(spark, OFFERS, []).drop("rate_usd", "carrier_id")
    with pytest.raises(
        MissingColumnsError, match="freight_offers: carrier_id, rate_usd"
    ):
        build_offer_lines(offers_df, make_dataframe(spark, ORDERS, []))


def test_offer_at_deadline_is_on_time(spark):
    offers = [
        offer(["a"], "2021-03-05 12:00:00"),
        offer(["a"], "2021-03-05 12:00:01"),
        offer(["a"], "TBD"),
    ]
    on_time_df = filter_on_time(make_offer_lines(spark, offers, [order("a")]))
    assert row_multiset(
        on_time_df.select("created_at", "given_hours", "remaining_hours")
    ) == {(datetime(2021, 3, 5, 12), 99, 0): 1}


def test_proration(spark):
    orders = [
        order("short", feet=10.0),
        order("long", feet=30.0),
        order("zero", feet=0.0),
        order("blank", feet=None),
    ]
    orders.append(order("closed", deadline="2021-03-01 10:00:00"))
    offers = [
        offer(["short", "long", "closed"], kind="pool", carrier="split"),
        offer(["short"], kind="pool", carrier="same second"),
        offer(["long"], kind="quote", carrier="same second"),
        offer(["zero"], kind="pool", carrier="no length"),
        offer(["zero"], kind="quote", carrier="no length, full truck"),
        offer(["short", "blank"], kind="pool", carrier="partly known"),
        offer(["short"], kind="spot", carrier="other type"),
        offer(["short"], kind="spot", carrier="no price", rate=None),
        offer(["short"], kind="pool", carrier=None),
    ]
    rates_df = prorate(filter_on_time(make_offer_lines(spark, offers, orders))).select(
        "carrier_id", "order_ref", "total_feet", "rate"
    )
    assert row_multiset(rates_df) == row_multiset(
        [
            ("split", "short", 40, 250),
            ("split", "long", 40, 750),
            ("same second", "short", 40, 250),
            ("same second", "long", 40, 1000),
            ("no length", "zero", 0, None),
            ("no length, full truck", "zero", 0, 1000),
            ("partly known", "short", 10, 1000),
            ("partly known", "blank", 10, None),
            ("other type", "short", 10, 0),
            ("no price", "short", 10, None),
            (None, "short", None, None),
        ]
    )


@pytest.mark.parametrize(
    "legacy, weekdays, in_hours",
    [(False, (0, 0, 5, 1), False), (True, (1, 1, 1, 1), True)],
)
def test_calendar_features_in_current_and_legacy_modes(
    spark, tmp_path, legacy, weekdays, in_hours
):
    tuesday_night = "2021-03-02 23:00:00"
    saturday = "2021-03-06 12:00:00"
    data_dir = write_tables(
        tmp_path, [offer(["a"], tuesday_night)], [order("a", deadline=saturday)]
    )
    warehouse = Warehouse(spark, data_dir, legacy=legacy)
    clean_df = warehouse.clean_lines(
        "deadline_on_weekday", "order_weekday", "deadline_weekday", "offer_weekday"
    )
    assert clean_df.collect() == [weekdays]
    assert warehouse.cost_lines("in_business_hours").collect() == [(in_hours,)]
