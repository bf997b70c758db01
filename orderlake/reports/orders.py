"""Denormalized sale-level and order-level views for BI tools and drill-down analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from orderlake.functions.measures import as_money, flag, ratio
from orderlake.functions.temporal import DAY, elapsed_whole
from orderlake.operators.periods import value_periods
from orderlake.plans import gold, source
from orderlake.plans.source import ESTIMATED_DELIVERY_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake
from orderlake.table import Table

STAR_EXTRACT = Table(
    "sales_star_extract",
    {
        **gold.SALES.columns_named(
            *gold.SALES.key, "order_status", "total_value", "is_delayed"
        ),
        **gold.CALENDAR.columns_named("ano", "mes", "is_fim_de_semana"),
        "product_category_name": "string",
        "customer_unique_id": "string",
        "regiao": "string",
        "customer_location": "string",
        "seller_state": "string",
        "seller_location": "string",
    },
    gold.SALES.key,
)


def sales_star_extract(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact denormalized with its four dimensions. Unmatched keys yield null dimension columns.

    Items and orders are joined to their own dimensions first, so the final wide rows are never shuffled.
    """
    shop = Shop.open(spark, data)
    products = shop.categories.withColumnRenamed("category", "product_category_name")
    sellers = shop.sellers.selectExpr(
        "seller_id", "seller_state", "location_full AS seller_location"
    )
    customers = shop.customers.withColumnRenamed("location_full", "customer_location")
    calendar = gold.build_calendar(spark).withColumnRenamed("id_data", "fk_data_venda")
    items = shop.items.join(products, "product_id", "left").join(
        sellers, "seller_id", "left"
    )
    orders = gold.with_sale_date(shop.orders).join(customers, "customer_id", "left")
    sales = (
        gold.nullify_overflowing_total(items)
        .join(orders, "order_id", "left")
        .join(calendar, "fk_data_venda", "left")
    )
    return Lake.at(spark, lake_dir).gold.publish(STAR_EXTRACT, sales)


def order_summary(spark: SparkSession, data: ShopData) -> DataFrame:
    """Summarize items, payments and reviews per order, pre-aggregating each to avoid join fan-out."""
    shop = Shop.open(spark, data)
    item_totals = shop.items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum("total_value").alias("order_value"),
    )
    return (
        shop.orders.join(item_totals, "order_id", "left")
        .join(shop.order_payments, "order_id", "left")
        .join(shop.order_ratings, "order_id", "left")
        .fillna(0, ["item_count", "seller_count", "payment_count", "review_count"])
        .select(
            "order_id",
            "item_count",
            "seller_count",
            as_money("order_value").alias("order_value"),
            "payment_count",
            as_money("paid_value").alias("paid_value"),
            "review_count",
            ratio("score_sum", "review_count").alias("average_score"),
            "is_delayed",
        )
    )


def ongoing_orders(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return in-transit orders with the whole days elapsed since purchase and since the estimated delivery time.

    Both are measured as of one day after the latest purchase. An order with ``is_overdue`` set to 1
    needs no prediction: it would be late even if delivered immediately.
    """
    shop = Shop.open(spark, data)
    days_past_estimate = elapsed_whole(DAY, ESTIMATED_DELIVERY_AT, "present").cast(
        "int"
    )
    return shop.orders_in_transit.withColumn("present", shop.present).select(
        "order_id",
        "customer_id",
        "order_status",
        elapsed_whole(DAY, PURCHASED_AT, "present").cast("int").alias("days_under_way"),
        days_past_estimate.alias("days_past_promise"),
        flag(days_past_estimate > 0).alias("is_overdue"),
    )


def order_status_history(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the intervals each order spent in each status, derived from the CDC feed in ``change_id`` order."""
    changes = Shop.open(spark, data).raw(source.CHANGES)
    return value_periods(
        changes,
        key="order_id",
        sequence="change_id",
        value="order_status",
        time="changed_at",
    )
