"""Logistics dashboard metrics: delivery times, delays and freight by location, distance and seller.

An order counts as delivered if it has a delivery timestamp, regardless of status, and as late if it
arrived at least 24 hours after the estimated delivery time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    median,
    when,
    year,
    zeroifnull,
)

from orderlake.functions.geo import OTHER_REGION, shipping_distance_km
from orderlake.functions.measures import as_money, delay_metrics, money_sum, ratio
from orderlake.functions.temporal import HOUR, elapsed_micros
from orderlake.operators.hot_keys import MAX_GROUP_ROWS, apply_with_skew_handling
from orderlake.operators.joins import join_aggregate
from orderlake.operators.keys import sum_per_key
from orderlake.operators.running import median_per_key, top_n
from orderlake.plans import gold, silver
from orderlake.plans.source import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.scratch import materialize

ALL = "(All)"
UNKNOWN = "(Unknown)"


def sla_by_region(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the delay rate, average delivery time and average days past the estimate per customer region."""
    deliveries = Shop.open(spark, data).addressed_orders.filter(silver.is_delivered())
    return deliveries.groupBy("regiao").agg(
        *delay_metrics(),
        avg("delivery_days").alias("average_delivery_days"),
        avg("delay_diff_days").alias("average_delay_days"),
    )


def worst_delay_states(
    spark: SparkSession, data: ShopData, count: int = 10
) -> DataFrame:
    """Return the ``count`` states with the highest delay rate, breaking ties by most delivered orders."""
    deliveries = Shop.open(spark, data).addressed_orders.filter(silver.is_delivered())
    state_metrics = (
        deliveries.filter(col("regiao") != OTHER_REGION)
        .groupBy("customer_state", "regiao")
        .agg(*delay_metrics())
    )
    return top_n(
        state_metrics,
        [desc("delay_rate"), desc("delivered_orders"), "customer_state"],
        count,
    )


def freight_by_state(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return freight per item and the freight-to-price ratio by raw customer state."""
    shop = Shop.open(spark, data)
    has_price_and_freight = col("total_value").isNotNull()
    order_freight = shop.items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.count("freight_value").alias("items_with_freight"),
        F.sum("freight_value").alias("freight"),
        F.sum(when(has_price_and_freight, col("freight_value"))).alias(
            "comparable_freight"
        ),
        F.sum(when(has_price_and_freight, col("price"))).alias("comparable_price"),
    )
    destinations = shop.orders.join(shop.addresses("customer"), "customer_id").select(
        "order_id", "customer_state"
    )
    return (
        order_freight.join(destinations, "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.sum("items").alias("item_count"),
            money_sum("freight").alias("total_freight"),
            ratio(F.sum("freight"), F.sum("items_with_freight")).alias(
                "average_freight"
            ),
            ratio(F.sum("comparable_freight"), F.sum("comparable_price")).alias(
                "freight_to_price"
            ),
        )
    )


def delivery_time_by_city(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return average and maximum delivery time per corrected city, separating same-named cities by state."""
    shop = Shop.open(spark, data)
    return (
        shop.deliveries.filter(col(PURCHASED_AT).isNotNull())
        .join(shop.customers, "customer_id")
        .groupBy("customer_state", "city_final")
        .agg(
            F.count("*").alias("delivered_orders"),
            avg("delivery_days").alias("average_delivery_days"),
            F.max("delivery_days").alias("max_delivery_days"),
        )
    )


def logistics_slices(spark: SparkSession, data: ShopData) -> DataFrame:
    """Aggregate freight and delays for every combination of the dashboard's region, year and category filters.

    An order can span several categories but only one region and year. Pre-aggregating each order to one row
    per category plus an all-categories row makes order counts additive, which avoids a distinct count.
    """
    shop = Shop.open(spark, data)
    category_labels = array(coalesce("category", lit(UNKNOWN)), lit(ALL))
    order_category_totals = (
        shop.items.join(shop.categories, "product_id", "left")
        .withColumn("category", explode(category_labels))
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("items"), F.sum("freight_value").alias("freight"))
    )
    orders = gold.with_region(
        shop.delivered_orders.join(shop.addresses("customer"), "customer_id", "left")
    )
    dimensions = ("regiao", "ano", "category")
    base_aggregates = (
        order_category_totals.join(orders, "order_id")
        .withColumn("ano", coalesce(year(PURCHASED_AT).cast("string"), lit(UNKNOWN)))
        .select(*dimensions, "items", "freight", "is_delayed", lit(1).alias("orders"))
        .transform(sum_per_key, dimensions)
    )
    slices = base_aggregates.groupingSets(
        [dimensions, ("regiao", "category"), ("ano", "category"), ("category",)],
        *dimensions,
    ).agg(
        F.sum("items").alias("item_count"),
        money_sum("freight").alias("total_freight"),
        F.sum("orders").alias("delivered_orders"),
        F.sum("is_delayed").alias("late_orders"),
    )
    return slices.fillna(ALL, ["regiao", "ano"]).withColumn(
        "delay_rate", ratio("late_orders", "delivered_orders")
    )


def delay_by_distance(
    spark: SparkSession, data: ShopData, band_km: int = 250
) -> DataFrame:
    """Return freight and item delay rate per seller-to-customer distance band. Unknown distances share one row."""
    shop = Shop.open(spark, data)
    destinations = shop.delivered_orders.join(shop.positions("customer"), "customer_id")
    items = shop.items.join(shop.positions("seller"), "seller_id").join(
        destinations, "order_id"
    )
    return (
        items.withColumn("km", shipping_distance_km())
        .groupBy((floor(col("km") / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            F.count("*").alias("item_count"),
            avg("km").alias("average_km"),
            ratio(F.sum("freight_value"), F.count("freight_value")).alias(
                "average_freight"
            ),
            avg("is_delayed").alias("delay_rate"),
        )
    )


def seller_scorecard(
    spark: SparkSession, data: ShopData, hot_key_threshold: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the order count, revenue, delay rate, median handling time and average rating per seller.

    An order counts once for each of its sellers. The median is exact. For sellers with more than
    ``hot_key_threshold`` orders, it is computed without shuffling all their orders to a single task.
    """
    shop = Shop.open(spark, data)
    handling_micros = elapsed_micros(APPROVED_AT, SHIPPED_AT)
    orders = shop.orders.join(shop.order_ratings, "order_id", "left").select(
        "order_id",
        when(col(DELIVERED_AT).isNotNull(), col("is_delayed")).alias("was_late"),
        when(handling_micros >= 0, handling_micros).alias("handling"),
        "review_count",
        "score_sum",
    )
    items_with_seller = shop.items.filter(isnotnull("seller_id"))
    order_seller_totals = items_with_seller.groupBy("order_id", "seller_id").agg(
        F.sum("total_value").alias("value")
    )
    seller_orders = materialize(
        join_aggregate(order_seller_totals, orders, "order_id").drop("order_id")
    )
    metrics = [
        F.count("*").alias("order_count"),
        F.sum("value").alias("gmv"),
        avg("was_late").alias("delay_rate"),
        ratio(F.sum("score_sum"), F.sum("review_count")).alias("average_score"),
    ]

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        return (
            df.repartition("seller_id")
            .groupBy("seller_id")
            .agg(*metrics, median("handling").alias("median"))
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        medians = median_per_key(df, ["seller_id"], "handling", block_size=HOUR)
        return df.groupBy("seller_id").agg(*metrics).join(medians, "seller_id", "left")

    return (
        shop.addresses("seller")
        .join(
            apply_with_skew_handling(
                seller_orders,
                "seller_id",
                aggregate_regular_keys,
                aggregate_hot_keys,
                hot_key_threshold,
            ),
            "seller_id",
            "left",
        )
        .select(
            "seller_id",
            zeroifnull("order_count").alias("order_count"),
            as_money("gmv").alias("gmv"),
            "delay_rate",
            (col("median") / HOUR).alias("median_handling_h"),
            "average_score",
        )
    )
