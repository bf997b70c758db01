"""Item-level features for the delay model, shared by training, daily scoring and streaming."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from orderlake.functions.geo import route_key, shipping_distance_km
from orderlake.functions.temporal import elapsed_hours
from orderlake.ml.risk import RiskTables, delivery_outcomes
from orderlake.operators.joins import prefilter_lookup
from orderlake.plans import source
from orderlake.plans.source import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData

# Model input columns, in feature vector order.
FEATURES = (
    "price",
    "freight_value",
    "product_weight_g",
    "volume_cm3",
    "distancia_km",
    "densidade_prod",
    "dia_semana_compra",
    "risk_route",
    "risk_category",
    "handling_time_h",
)
FEATURE_TYPES = {**dict.fromkeys(FEATURES, "double"), "dia_semana_compra": "int"}
# Fallback handling time for missing or out-of-order timestamps.
DEFAULT_HANDLING_HOURS = 24.0


def handling_hours(ended_at: Column | str) -> Column:
    """Return the hours from order approval to ``ended_at``, or the default if null or negative."""
    hours = elapsed_hours(APPROVED_AT, ended_at)
    return when(hours >= 0, hours).otherwise(DEFAULT_HANDLING_HOURS)


def timing_features(as_of: Column) -> dict[str, Column]:
    """Return the two features derived only from order timestamps, which are the same for all items in an order."""
    return {
        "dia_semana_compra": zeroifnull(weekday(PURCHASED_AT)),
        "handling_time_h": handling_hours(coalesce(SHIPPED_AT, as_of)),
    }


@dataclass(frozen=True)
class Lookups:
    """Item, product, seller and customer lookup tables used to enrich orders."""

    items: DataFrame
    products: DataFrame
    sellers: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, shop: Shop) -> Lookups:
        """Build the lookups. Products and sellers load concurrently, as medians and ZIP lookups may block."""
        tasks = {
            "products": lambda: shop.products,
            "sellers": lambda: shop.positions("seller"),
        }
        return cls(
            items=shop.items,
            **run_concurrently(shop.spark, tasks),
            customers=shop.positions("customer"),
        )

    def near(self, orders: DataFrame) -> Lookups:
        """Prefilter the lookups to avoid most of the shuffle when ``orders`` is small. Join results are unchanged."""
        order_count = orders.count()
        items = prefilter_lookup(self.items, orders, "order_id", order_count)
        return replace(
            self,
            items=items,
            customers=prefilter_lookup(
                self.customers, orders, "customer_id", order_count
            ),
        )

    def describe(
        self, orders: DataFrame, as_of: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Return the rows of ``describe_all`` where ``is_usable`` is true."""
        return self.describe_all(orders, as_of, *passthrough_cols).filter("is_usable")

    def describe_all(
        self, orders: DataFrame, as_of: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Build one feature row per order item. ``is_usable`` is true if its product, seller and customer are found.

        Each row has the item key, the order's ``passthrough_cols``, the risk table join keys (``route_key``
        and ``category``) and the eight non-risk features, with nulls replaced by 0. For orders that have not
        shipped yet, handling time is measured up to ``as_of``.
        """
        weight = col("product_weight_g")
        volume = col("volume_cm3")
        features = {
            "price": col("price"),
            "freight_value": col("freight_value"),
            "product_weight_g": weight,
            "volume_cm3": volume,
            "distancia_km": shipping_distance_km(),
            "densidade_prod": try_divide(weight, volume + 1),
            **timing_features(as_of),
        }
        return (
            orders.join(
                self.customers.withColumn("has_customer", lit(True)),
                "customer_id",
                "left",
            )
            .join(self.items, "order_id")
            .join(self.sellers.withColumn("has_seller", lit(True)), "seller_id", "left")
            .join(
                self.products.withColumn("has_product", lit(True)), "product_id", "left"
            )
            .select(
                *source.ITEMS.key,
                *passthrough_cols,
                expr("has_customer AND has_seller AND has_product").alias("is_usable"),
                route_key("seller_state", "customer_state").alias("route_key"),
                col("product_category_name").alias("category"),
                *(
                    zeroifnull(value.cast(FEATURE_TYPES[name])).alias(name)
                    for name, value in features.items()
                ),
            )
        )


def items_in_transit(shop: Shop) -> DataFrame:
    """Return feature rows for the usable items of in-transit orders."""
    orders = shop.orders_in_transit
    return Lookups.of(shop).near(orders).describe(orders, shop.present)


def delivered_items(shop: Shop) -> DataFrame:
    """Return all labelled items, usable or not, with ``is_delayed`` and the purchase and delivery timestamps."""
    return Lookups.of(shop).describe_all(
        shop.delivered_orders, shop.present, PURCHASED_AT, DELIVERED_AT, "is_delayed"
    )


def delay_features(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return all ten features for each in-transit item, with risks computed from all deliveries to date."""
    shop = Shop.open(spark, data)
    tasks = {
        "risks": lambda: RiskTables.learn(delivery_outcomes(shop)),
        "items": lambda: items_in_transit(shop),
    }
    risks, items = run_concurrently(spark, tasks).values()
    return risks.attach(items).select(*source.ITEMS.key, *FEATURES)
