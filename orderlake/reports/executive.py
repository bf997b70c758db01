"""Executive dashboard metrics: revenue, orders, average ticket (order value) and delay rate over time.

Items are pre-aggregated per order before being joined to orders. This makes the join one-to-one,
prevents skew from large orders and avoids a distinct count of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, when, year, zeroifnull

from orderlake.functions.measures import (
    as_money,
    delay_metrics,
    money_sum,
    period_level,
    ratio,
)
from orderlake.functions.temporal import date_key
from orderlake.plans import gold
from orderlake.plans.source import DELIVERED_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake


def gmv_by_month(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the item count and gross merchandise value (price plus freight) per purchase month.

    Sales with no date in the calendar dimension are grouped under a null month, so totals cover all items.
    """
    by_month = Shop.open(spark, data).sold_orders.groupBy(
        *gold.calendar_month(PURCHASED_AT)
    )
    return by_month.agg(
        F.sum("item_count").alias("item_count"), money_sum("order_value").alias("gmv")
    )


def average_ticket_by_month(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the count, average value and average item count of orders with items, per purchase month."""
    by_month = Shop.open(spark, data).sold_orders.groupBy(
        *gold.calendar_month(PURCHASED_AT)
    )
    return by_month.agg(
        count("*").alias("order_count"),
        ratio(F.sum("order_value"), count("*")).alias("average_ticket"),
        avg("item_count").alias("items_per_order"),
    )


def delay_rate_by_month(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the share of late deliveries and their average delay in days, per purchase month."""
    by_month = Shop.open(spark, data).deliveries.groupBy(
        *gold.calendar_month(PURCHASED_AT)
    )
    days_late = when(col("is_delayed") == 1, col("delay_diff_days"))
    return by_month.agg(*delay_metrics(), avg(days_late).alias("average_days_late"))


def executive_kpis(spark: SparkSession, data: ShopData) -> DataFrame:
    """Roll up revenue, orders, average ticket and delay rate by month, by year and over the full calendar range."""
    orders = Shop.open(spark, data).sold_orders.filter(
        gold.is_in_calendar(PURCHASED_AT)
    )
    by_period = orders.withColumns(
        {"ano": year(PURCHASED_AT), "mes": month(PURCHASED_AT)}
    ).rollup("ano", "mes")
    kpis = by_period.agg(
        period_level().alias("level"),
        money_sum("order_value").alias("gmv"),
        count("*").alias("order_count"),
        ratio(F.sum("order_value"), count("*")).alias("average_ticket"),
        count(DELIVERED_AT).alias("delivered_orders"),
        F.sum("is_delayed").alias("late_orders"),
        ratio(F.sum("is_delayed"), count(DELIVERED_AT)).alias("delay_rate"),
    )
    return kpis.select("level", *kpis.drop("level").columns)


def calendar_daily_sales(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the calendar dimension and return daily order counts and revenue, including days with no sales."""
    calendar = Lake.at(spark, lake_dir).gold.publish(
        gold.CALENDAR, gold.build_calendar(spark)
    )
    daily_sales = (
        Shop.open(spark, data)
        .sold_orders.filter(gold.is_in_calendar(PURCHASED_AT))
        .groupBy(date_key(PURCHASED_AT).alias("id_data"))
        .agg(count("*").alias("order_count"), F.sum("order_value").alias("gmv"))
    )
    return calendar.join(daily_sales, "id_data", "left").withColumns(
        {"order_count": zeroifnull("order_count"), "gmv": as_money("gmv")}
    )
