"""Tests that incrementally loaded tables match a full rebuild."""

import random
from datetime import date

from pyspark.sql.functions import col

from bidlane.plans.incremental import CheapestOffers, MonthlyLines
from bidlane.plans.sql import load_sql_statements
from bidlane.sources.schemas import OFFERS, ORDERS
from tests.builders import make_edge_case_tables, make_dataframe, offer, order
from tests.comparison import assert_same_rows, row_multiset, run_sql

SQL_STATEMENTS = load_sql_statements()


def test_merge_handles_out_of_order_interrupted_and_replayed_batches(
    spark, folder, awkward_data, stop_before_commit
):
    offers, orders = make_edge_case_tables()
    batches = {batch_id: [] for batch_id in "abc"}
    for row in offers:
        batches[random.Random(str(row["created_on_hq"])[:10]).choice("abc")].append(row)

    def merge(batch_id: str) -> None:
        CheapestOffers(folder).merge(
            make_dataframe(spark, OFFERS, batches[batch_id]),
            make_dataframe(spark, ORDERS, orders),
            batch_id,
        )

    merge("a")
    rows_before = row_multiset(CheapestOffers(folder).read())
    with stop_before_commit():
        merge("b")
    assert row_multiset(CheapestOffers(folder).read()) == rows_before
    for batch_id in "bcab":
        merge(batch_id)

    merged_df = CheapestOffers(folder).read()
    cheapest_offer_columns = [
        "order_ref",
        "offer_count",
        "min_rate",
        "carrier_id",
        "created_at",
    ]
    expected = run_sql(SQL_STATEMENTS["cheapest_offer_per_order"], awkward_data)
    assert_same_rows(
        merged_df.select(cheapest_offer_columns),
        expected.select(cheapest_offer_columns),
    )
    totals_sql = f"""
        SELECT order_ref, count(*) FILTER (offer_type = 'quote') AS ftl_offer_count, max(created_at) AS last_offer_at
        FROM ({SQL_STATEMENTS["prorated_lines"]}) WHERE rate IS NOT NULL GROUP BY order_ref
    """
    assert_same_rows(
        merged_df.drop(*cheapest_offer_columns[1:]), run_sql(totals_sql, awkward_data)
    )


def test_backfill_handles_pools_split_across_batches(
    spark, folder, awkward_data, stop_before_commit
):
    offers, orders = make_edge_case_tables()

    def backfill(batch_index: int) -> None:
        batch_df = make_dataframe(spark, OFFERS, offers[batch_index::2])
        MonthlyLines(folder).backfill(
            batch_df, make_dataframe(spark, ORDERS, orders), f"part {batch_index}"
        )

    backfill(0)
    with stop_before_commit():
        backfill(1)
    for batch_index in (1, 1, 0):
        backfill(batch_index)
    stored_df = MonthlyLines(folder).read().drop("month_start")
    assert_same_rows(
        stored_df,
        run_sql(SQL_STATEMENTS["prorated_lines"], awkward_data).select(
            stored_df.columns
        ),
    )


def test_late_arriving_line_updates_pool_without_rewriting_other_partitions(
    spark, folder
):
    orders = make_dataframe(
        spark, ORDERS, [order(order_ref, "2021-01-01 00:00:00") for order_ref in "ab"]
    )
    table = MonthlyLines(folder)
    on_time_offers = [offer(["a"], "2021-02-01 00:00:00"), offer(["a"], kind="pool")]
    table.backfill(make_dataframe(spark, OFFERS, on_time_offers), orders, "first")
    february_files = [
        file for file in table.read().inputFiles() if "2021-02-01" in file
    ]
    table.backfill(
        make_dataframe(spark, OFFERS, [offer(["b"], kind="pool")]), orders, "late"
    )
    march_df = table.read().filter(col("month_start") == date(2021, 3, 1))
    assert dict(march_df.select("order_ref", "rate").collect()) == {"a": 500, "b": 500}
    assert len(february_files) == 1 and february_files[0] in table.read().inputFiles()


def test_merge_moves_order_to_earlier_partition_without_duplicates(spark, folder):
    orders = make_dataframe(
        spark, ORDERS, [order(order_ref, "2021-01-01 00:00:00") for order_ref in "ab"]
    )
    table = CheapestOffers(folder)
    table.merge(
        make_dataframe(
            spark, OFFERS, [offer(["a"]), offer(["b"], "2021-02-01 00:00:00")]
        ),
        orders,
        "first",
    )
    february_files = [
        file for file in table.read().inputFiles() if "2021-02-01" in file
    ]
    table.merge(
        make_dataframe(spark, OFFERS, [offer(["a"], "2021-01-05 00:00:00", 700.0)]),
        orders,
        "late",
    )
    assert row_multiset(
        table.read().select("order_ref", "offer_count", "min_rate")
    ) == row_multiset([("a", 2, 700), ("b", 1, 1000)])
    assert len(february_files) == 1 and february_files[0] in table.read().inputFiles()
