"""Historical delay risk: the fraction of late items per state-to-state route and per product category."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, inline, isnotnull, lit

from orderlake.functions.geo import route_key
from orderlake.functions.measures import ratio
from orderlake.operators.joins import join_aggregate
from orderlake.operators.keys import sum_per_key
from orderlake.operators.reshape import struct_array
from orderlake.operators.running import running_totals
from orderlake.plans import source
from orderlake.plans.source import DELIVERED_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.json_map import read_json_map, write_json_map
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize

# Fallback risk for a route or category with no delivery history.
DEFAULT_RISK = 0.07
# Maps each risk table's join key to the feature it provides.
RISK_FEATURES = {"route_key": "risk_route", "category": "risk_category"}


def risk_map_path(folder: str, key: str) -> str:
    """Return the path of the JSON risk lookup for ``key``, named after the corresponding feature."""
    return f"{folder}/{RISK_FEATURES[key]}.json"


@dataclass(frozen=True)
class RiskTables:
    """Two ``risk`` lookup tables, keyed by ``route_key`` and by ``category``.

    Both are always read from files, so Spark has size statistics and broadcasts them only when they are small.
    """

    tables: Mapping[str, DataFrame]

    @classmethod
    def learn(cls, outcomes: DataFrame) -> RiskTables:
        """Compute both risk tables in a single pass over items with both key columns and ``is_delayed``."""
        grouped = outcomes.groupingSets(
            [[key] for key in RISK_FEATURES], *RISK_FEATURES
        )
        risks = materialize(grouped.agg(avg("is_delayed").alias("risk")))
        return cls(
            {
                key: risks.filter(isnotnull(key)).select(key, "risk")
                for key in RISK_FEATURES
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskTables:
        return cls(
            {
                key: read_json_map(spark, risk_map_path(folder, key), key, "risk")
                for key in RISK_FEATURES
            }
        )

    def writes(self, folder: str) -> dict[str, Callable[[], None]]:
        """Return independent callables that each write one risk table as a JSON object."""
        return {
            key: partial(write_json_map, table, risk_map_path(folder, key))
            for key, table in self.tables.items()
        }

    def attach(self, items: DataFrame) -> DataFrame:
        """Add ``risk_route`` and ``risk_category``, using ``DEFAULT_RISK`` for unmatched keys."""
        for key, feature in RISK_FEATURES.items():
            items = items.join(self.tables[key].toDF(key, feature), key, "left")
        return items.fillna(DEFAULT_RISK, list(RISK_FEATURES.values()))


def _items_with_route_key(shop: Shop, orders: DataFrame, how: str) -> DataFrame:
    destinations = orders.join(shop.addresses("customer"), "customer_id", how)
    items = shop.items.join(shop.addresses("seller"), "seller_id", how).join(
        destinations, "order_id"
    )
    return items.withColumn("route_key", route_key("seller_state", "customer_state"))


def delivery_outcomes(shop: Shop) -> DataFrame:
    """Return all delivered items with ``is_delayed``, plus ``route_key`` and ``category`` where known."""
    return _items_with_route_key(shop, shop.delivered_orders, "left").join(
        shop.categories, "product_id", "left"
    )


def _publish_risk(outcomes: DataFrame, key: str, lake: Lake) -> DataFrame:
    """Write the JSON risk lookup a model trained now would be saved with, and return the risks with their counts."""
    grouped = outcomes.filter(isnotnull(key)).groupBy(key)
    counts = materialize(
        grouped.agg(
            count("*").alias("item_count"), F.sum("is_delayed").alias("late_items")
        )
    )
    path = risk_map_path(lake.gold.root, key)
    write_json_map(
        counts.select(key, ratio("late_items", "item_count").alias("risk")), path
    )
    return counts.join(read_json_map(lake.spark, path, key, "risk"), key, "left")


def route_risk(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the fraction of late items per route, over all deliveries to date, as a JSON lookup."""
    shop = Shop.open(spark, data)
    return _publish_risk(
        _items_with_route_key(shop, shop.delivered_orders, "inner"),
        "route_key",
        Lake.at(spark, lake_dir),
    )


def category_risk(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the fraction of late items per category, over all deliveries to date, as a JSON lookup."""
    shop = Shop.open(spark, data)
    outcomes = shop.items.join(shop.delivered_orders, "order_id").join(
        shop.categories, "product_id"
    )
    return _publish_risk(outcomes, "category", Lake.at(spark, lake_dir))


def route_risk_as_of(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute each item's point-in-time route risk from other orders delivered before its purchase.

    To avoid a range self-join, deliveries are accumulated per route over time, and each item is joined
    to the running totals at its purchase timestamp.
    """
    shop = Shop.open(spark, data)
    with_route = _items_with_route_key(shop, shop.orders, "inner").filter(
        isnotnull("route_key")
    )
    items = materialize(
        with_route.select(
            *source.ITEMS.key, "route_key", PURCHASED_AT, DELIVERED_AT, "is_delayed"
        )
    )
    history_items = col("earlier_items") - col("own_items")
    late_items = col("earlier_late") - col("own_items") * col("is_delayed")
    return (
        _with_own_item_counts(items)
        .join(_cumulative_route_counts(items), ["route_key", PURCHASED_AT])
        .select(
            *source.ITEMS.key,
            "route_key",
            history_items.alias("history_items"),
            late_items.alias("late_items"),
            coalesce(ratio(late_items, history_items), lit(DEFAULT_RISK)).alias(
                "risk_route"
            ),
        )
    )


def _cumulative_route_counts(items: DataFrame) -> DataFrame:
    """Count the total and late items delivered strictly before each purchase timestamp, per route."""

    def build_event(
        timestamp_col: str, purchased: int, delivered: int, late: Column | int
    ) -> dict:
        return {
            "moment": col(timestamp_col),
            "bought": purchased,
            "delivered": delivered,
            "late": late,
        }

    event_array = struct_array(
        [
            build_event(PURCHASED_AT, 1, 0, 0),
            build_event(DELIVERED_AT, 0, 1, col("is_delayed")),
        ]
    )
    events = items.select("route_key", inline(event_array)).filter(isnotnull("moment"))
    cumulative = running_totals(
        sum_per_key(events, ["route_key", "moment"]),
        ["moment"],
        {"delivered_so_far": col("delivered"), "late_so_far": col("late")},
        keys=["route_key"],
        block=col("moment").cast("date"),
    )
    return cumulative.filter(col("bought") > 0).select(
        "route_key",
        col("moment").alias(PURCHASED_AT),
        (col("delivered_so_far") - col("delivered")).alias("earlier_items"),
        (col("late_so_far") - col("late")).alias("earlier_late"),
    )


def _with_own_item_counts(items: DataFrame) -> DataFrame:
    """Add ``own_items``: how many items leak into an order's own history when its delivery predates its purchase."""
    is_backdated = (col(DELIVERED_AT) < col(PURCHASED_AT)).eqNullSafe(True)
    backdated_items = items.filter(is_backdated)
    join_keys = ["order_id", "route_key"]
    own_item_counts = backdated_items.groupBy(join_keys).agg(
        count("*").alias("own_items")
    )
    valid_items = items.filter(~is_backdated).withColumn("own_items", lit(0))
    return valid_items.unionByName(
        join_aggregate(backdated_items, own_item_counts, join_keys)
    )
