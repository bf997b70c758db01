"""Running totals by region: daily revenue and the rolling four-week delay rate.

Each batch is aggregated and added to the stored totals. Lookup tables are prefiltered
to the batch's join keys, so a small batch does not shuffle all orders or customers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.measures import MONEY_TYPE, ratio
from orderlake.operators.joins import prefilter_lookup
from orderlake.operators.keys import sum_per_key
from orderlake.plans import gold, silver
from orderlake.plans.source import DELIVERED_AT, PURCHASED_AT
from orderlake.shop import Shop
from orderlake.sources.lake import Lake
from orderlake.sources.merge_table import MergeTable
from orderlake.streaming.writers import create_merge_writer
from orderlake.table import Table

DAILY_GMV = Table(
    "daily_gmv",
    {
        "sale_date": "date",
        "regiao": "string",
        "item_count": "bigint",
        "gmv": MONEY_TYPE,
    },
    key=("sale_date", "regiao"),
)
ROLLING_DELAYS = Table(
    "rolling_delays",
    {
        "window_start": "date",
        "regiao": "string",
        "delivered_orders": "bigint",
        "late_orders": "bigint",
    },
    key=("window_start", "regiao"),
)
# Windows are aligned to 1970-01-01, a Thursday, so this offset makes them start on Mondays.
_MONDAY_WINDOW_OFFSET = "4 days"


def _open_totals_table(lake: Lake, table: Table) -> MergeTable:
    return lake.gold.stored(table, partial(sum_per_key, key=table.key))


def _with_region(orders: DataFrame, shop: Shop, max_orders: int) -> DataFrame:
    customers = prefilter_lookup(
        shop.addresses("customer"), orders, "customer_id", max_orders
    )
    return gold.with_region(orders.join(customers, "customer_id", "left"))


def track_gmv(items: DataFrame, shop: Shop, lake: Lake) -> DataStreamWriter:
    """Add each item to the GMV for its order's purchase date, however late the item arrives."""

    def compute_order_totals(batch_df: DataFrame) -> DataFrame:
        item_count = batch_df.count()
        orders = _with_region(
            prefilter_lookup(shop.orders, batch_df, "order_id", item_count),
            shop,
            item_count,
        )
        sales = gold.with_region(
            shop.totals_of(silver.clean_items(batch_df)).join(
                orders, "order_id", "left"
            )
        )
        return sales.withColumns(
            {"sale_date": col(PURCHASED_AT).cast("date"), "gmv": col("order_value")}
        )

    return create_merge_writer(
        items, lake, _open_totals_table(lake, DAILY_GMV), compute_order_totals
    )


def daily_gmv(lake: Lake) -> DataFrame:
    """Return item count and revenue per day and region. Items with no purchase timestamp have a null date."""
    return _open_totals_table(lake, DAILY_GMV).read()


def track_delay_rate(orders: DataFrame, shop: Shop, lake: Lake) -> DataStreamWriter:
    """Count delivered and late orders by delivery time, in 28-day sliding windows that start every Monday."""

    def compute_window_counts(batch_df: DataFrame) -> DataFrame:
        deliveries = _with_region(silver.clean_orders(batch_df), shop, batch_df.count())
        windows = deliveries.groupBy(
            window(DELIVERED_AT, "28 days", "7 days", _MONDAY_WINDOW_OFFSET), "regiao"
        )
        counts = windows.agg(
            count("*").alias("delivered_orders"),
            F.sum("is_delayed").alias("late_orders"),
        )
        return counts.withColumn("window_start", col("window.start").cast("date"))

    return create_merge_writer(
        orders.filter(isnotnull(DELIVERED_AT)),
        lake,
        _open_totals_table(lake, ROLLING_DELAYS),
        compute_window_counts,
    )


def rolling_delay_rate(lake: Lake) -> DataFrame:
    """Return the late delivery rate per window and region, including windows that are still open."""
    return (
        _open_totals_table(lake, ROLLING_DELAYS)
        .read()
        .withColumn("delay_rate", ratio("late_orders", "delivered_orders"))
    )
