"""Checks for rows that satisfy all constraints but are inconsistent, or are excluded from the delay alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    inline,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderlake.functions.measures import as_money
from orderlake.functions.temporal import SECOND, elapsed_whole
from orderlake.operators.joins import with_key_exists_flag
from orderlake.operators.reshape import struct_array
from orderlake.plans.source import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData

# Maps each problem name to a timestamp column and the column it must not precede.
_TIMESTAMP_ORDER_CHECKS = {
    "approved_before_purchase": (APPROVED_AT, PURCHASED_AT),
    "handed_over_before_approval": (SHIPPED_AT, APPROVED_AT),
    "delivered_before_handover": (DELIVERED_AT, SHIPPED_AT),
    "delivered_before_purchase": (DELIVERED_AT, PURCHASED_AT),
}


def dq_order_timeline(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return one row per order and problem: out-of-order timestamps or a status and delivery date mismatch."""
    timestamp_checks = [
        {
            "problem": problem,
            "found": col(column) < col(lower_bound),
            "gap_seconds": elapsed_whole(SECOND, column, lower_bound),
        }
        for problem, (column, lower_bound) in _TIMESTAMP_ORDER_CHECKS.items()
    ]
    has_delivered_status = col("order_status").eqNullSafe("delivered")
    has_delivery_date = col(DELIVERED_AT).isNotNull()
    null_gap = lit(None).cast("bigint")
    status_checks = [
        {
            "problem": "delivered_without_date",
            "found": has_delivered_status & ~has_delivery_date,
            "gap_seconds": null_gap,
        },
        {
            "problem": "date_without_status",
            "found": has_delivery_date & ~has_delivered_status,
            "gap_seconds": null_gap,
        },
    ]
    results = Shop.open(spark, data).orders.select(
        "order_id", inline(struct_array(timestamp_checks + status_checks))
    )
    return results.filter("found").drop("found")


def payment_reconciliation(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the order IDs, including orphans, whose total payments differ from price plus freight."""
    shop = Shop.open(spark, data)
    billed = as_money("order_value")
    paid = as_money("paid_value")
    finding = (
        when(col("item_count").isNull(), "no_items")
        .when(col("payment_count").isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        shop.order_totals.join(shop.order_payments, "order_id", "full")
        .filter(paid != billed)
        .select(
            "order_id",
            billed.alias("billed"),
            paid.alias("paid"),
            as_money(paid - billed).alias("difference"),
            finding.alias("finding"),
        )
    )


def unscored_orders(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return in-transit orders that get no delay prediction, each with the first applicable reason."""
    shop = Shop.open(spark, data)
    items = shop.items.join(shop.orders_in_transit, "order_id", "left_semi")
    flagged_items = with_key_exists_flag(
        with_key_exists_flag(items, shop.categories, "product_id"),
        shop.addresses("seller"),
        "seller_id",
    )
    order_item_stats = flagged_items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        bool_or(col("known_product_id") & col("known_seller_id")).alias(
            "has_usable_item"
        ),
    )
    reason = (
        when(isnull("item_count"), "no_items")
        .when(~col("known_customer_id"), "unknown_customer")
        .when(~col("has_usable_item"), "no_usable_item")
    )
    return (
        with_key_exists_flag(
            shop.orders_in_transit, shop.addresses("customer"), "customer_id"
        )
        .join(order_item_stats, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            zeroifnull("item_count").alias("item_count"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
