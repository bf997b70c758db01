"""Test incremental updates between daily runs: merging changes and rebuilding monthly partitions."""

from __future__ import annotations

from datetime import datetime
from orderlake.jobs import daily, merges, months, publish
from orderlake.plans import gold, source
from orderlake.plans.changes import split_by_ingestion_date
from orderlake.reports.executive import delay_rate_by_month
from orderlake.shop import Shop, StoredShop
from orderlake.sources.lake import Lake
from tests.comparing import get_file_mtimes, collect_sorted_rows
from tests.shops import (
    change,
    make_dataframe,
    item,
    order,
    make_valid_tables,
    write_shop,
)


def assert_sales_match_rebuild(shop: Shop, lake: Lake) -> None:
    rebuilt_df = publish.validate_sales(shop, shop.items, StoredShop(lake).orders)
    assert collect_sorted_rows(
        publish.read_stored_sales(lake.gold), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, odd_dir):
    shop = Shop.open(spark, odd_dir)
    changes_df = shop.raw(source.CHANGES)
    first_df, second_df, third_df = split_by_ingestion_date(changes_df, 3)
    single_batch_lake = Lake.at(spark)
    incremental_lake = Lake.at(spark)
    merges.merge_orders(shop, single_batch_lake, changes_df)
    for batch_df in (third_df, first_df, third_df, second_df):
        merges.merge_changes(shop, incremental_lake, batch_df)
    assert collect_sorted_rows(
        StoredShop(incremental_lake).orders
    ) == collect_sorted_rows(StoredShop(single_batch_lake).orders)
    assert_sales_match_rebuild(shop, incremental_lake)


def test_noop_change_still_supersedes_older_changes(spark, lake, tmp_path):
    tables = make_valid_tables() | {source.ITEMS: [item(), item("early")]}
    shop = Shop.open(spark, write_shop(tmp_path, tables))
    merges.merge_changes(
        shop,
        lake,
        make_dataframe(
            spark, source.CHANGES, [change(9, order()), change(8, order("early"))]
        ),
    )
    mtimes_before = get_file_mtimes(lake.gold.root)
    merges.merge_changes(
        shop,
        lake,
        make_dataframe(spark, source.CHANGES, [change(1, order(status="created"))]),
    )
    sales = collect_sorted_rows(lake.gold.read(gold.SALES), "order_id", "order_status")
    assert (
        sales == [("early", "delivered"), ("o1", "delivered")]
        and get_file_mtimes(lake.gold.root) == mtimes_before
    )


def test_rebuilt_months_match_source_and_other_partitions_are_unchanged(
    spark, lake, tmp_path
):
    def make_shop(name: str, *orders: dict) -> Shop:
        tables = {
            source.ORDERS: orders,
            source.ITEMS: [item("stays"), item("moves"), item("orphan")],
        }
        return Shop.open(
            spark, write_shop(tmp_path / name, make_valid_tables() | tables)
        )

    unchanged_order = order("stays", bought=datetime(2020, 1, 31, 23, 59))
    months.load_sales(
        make_shop(
            "before", unchanged_order, order("moves", bought=datetime(2020, 2, 1))
        ),
        lake.gold,
        1,
    )
    january_path = f"{lake.gold.path(gold.SALES)}/ano_mes=202001"
    mtimes_before = get_file_mtimes(january_path)

    corrected_shop = make_shop(
        "after", unchanged_order, order("moves", bought=datetime(2020, 12, 31))
    )
    for _ in range(2):
        months.load_sales(
            corrected_shop, lake.gold, 2, [gold.UNKNOWN_MONTH, 202002, 202012]
        )
    stored_df = publish.read_stored_sales(lake.gold)
    assert collect_sorted_rows(stored_df, "ano_mes", "order_id", "load_number") == [
        (0, "orphan", 2),
        (202001, "stays", 1),
        (202012, "moves", 2),
    ]
    assert collect_sorted_rows(lake.gold.read(gold.SALES), "ano_mes") == [
        (202001,),
        (202012,),
    ]
    assert get_file_mtimes(january_path) == mtimes_before != {}
