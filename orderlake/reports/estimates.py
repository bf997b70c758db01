"""Approximate metrics computed from sketches, whose size is fixed regardless of the input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from orderlake.functions.measures import period_level
from orderlake.functions.temporal import HOUR, elapsed_whole
from orderlake.plans import silver, source
from orderlake.plans.source import DELIVERED_AT, PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake
from orderlake.table import Table

PERCENTILES = (50, 90, 99)
# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14
# A frequent-items sketch that tracks this many IDs has a count error below 0.03% of all rows.
_MAX_TRACKED_IDS = 10_000

BUYER_SKETCHES = Table(
    "monthly_buyer_sketches",
    {"ano": "int", "mes": "int", "order_count": "bigint", "buyers": "binary"},
    key=("ano", "mes"),
)


def approx_product_medians(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return each weight and size column's missing value count and the approximate median used for imputation."""
    return silver.estimate_medians(Shop.open(spark, data).raw(source.PRODUCTS))


def approx_delivery_percentiles(spark: SparkSession, data: ShopData) -> DataFrame:
    """Estimate percentiles of the hours from purchase to delivery, per customer state and overall."""
    shop = Shop.open(spark, data)
    orders = shop.delivered_orders.filter(col(PURCHASED_AT).isNotNull()).select(
        "customer_id",
        elapsed_whole(HOUR, PURCHASED_AT, DELIVERED_AT).cast("double").alias("hours"),
    )
    state_rollup = (
        orders.join(shop.addresses("customer"), "customer_id", "left")
        .rollup("customer_state")
        .agg(
            when(grouping("customer_state") == 1, "total")
            .otherwise("state")
            .alias("level"),
            count("*").alias("order_count"),
            percentile_approx(
                "hours", [percentile / 100 for percentile in PERCENTILES]
            ).alias("hours"),
        )
    )
    percentile_columns = (
        col("hours")[i].alias(f"p{percentile}_hours")
        for i, percentile in enumerate(PERCENTILES)
    )
    return state_rollup.select(
        "level", "customer_state", "order_count", *percentile_columns
    )


def approx_active_buyers(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall.

    One HyperLogLog sketch is stored per month. Longer periods union these sketches to avoid double counting.
    """
    shop = Shop.open(spark, data)
    monthly_sketches = (
        shop.orders.join(shop.addresses("customer"), "customer_id")
        .filter(col(PURCHASED_AT).isNotNull() & col("customer_unique_id").isNotNull())
        .groupBy(year(PURCHASED_AT).alias("ano"), month(PURCHASED_AT).alias("mes"))
        .agg(
            count("*").alias("order_count"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_unique_id"), _BUYER_SKETCH_BITS).alias(
                "buyers"
            ),
        )
    )
    published_sketches = Lake.at(spark, lake_dir).gold.publish(
        BUYER_SKETCHES, monthly_sketches
    )
    period_rollup = published_sketches.rollup("ano", "mes").agg(
        period_level().alias("level"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )
    return period_rollup.select("level", "ano", "mes", "order_count", "buyer_estimate")


def approx_dominant_sellers_products(
    spark: SparkSession, data: ShopData, share: float = 0.01
) -> DataFrame:
    """Find sellers and products with at least ``share`` of all items (heavy hitters), without shuffling by ID.

    The reporting threshold is 75% of ``share``, so that sketch error causes no false negatives.
    """
    threshold = 0.75 * share
    entity_ids = (
        Shop.open(spark, data)
        .items.selectExpr("seller_id AS seller", "product_id AS product")
        .unpivot([], ["seller", "product"], "kind", "entity_id")
        .filter(col("entity_id").isNotNull())
    )
    top_k = call_function(
        "approx_top_k",
        "entity_id",
        lit(math.ceil(1 / threshold)),
        lit(_MAX_TRACKED_IDS),
    )
    return (
        entity_ids.groupBy("kind")
        .agg(count("*").alias("total_items"), top_k.alias("leaders"))
        .select(
            "kind", "total_items", inline("leaders").alias("entity_id", "item_estimate")
        )
        .filter(col("item_estimate") >= threshold * col("total_items"))
        .select("kind", "entity_id", "total_items", "item_estimate")
    )
