"""Backfill the sales fact table by month partition. Each row records the ``load_number`` that wrote it."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlake.functions.measures import money_sum
from orderlake.functions.temporal import in_month
from orderlake.jobs.publish import (
    validate_sales,
    publish_all_sales,
    publish_sales,
    read_stored_sales,
)
from orderlake.plans import gold
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake, Layer

LAST_CALENDAR_QUARTER = tuple(gold.LAST_YEAR * 100 + month for month in (10, 11, 12))


def load_sales(
    shop: Shop, layer: Layer, load_number: int, months: Collection[int] | None = None
) -> None:
    """Rebuild the sales fact and quarantine tables in full, or only for ``months`` (yyyymm, or 0 for null timestamps).

    Months are converted to purchase timestamp ranges that are pushed down to the orders scan. Other
    partitions are untouched, and the load is idempotent because a rerun overwrites its own rows.
    """
    if months is None:
        publish_all_sales(shop, layer, load_number)
    elif months:
        sold_at = col("horario_venda")
        predicates = (
            (
                sold_at.isNull()
                if month == gold.UNKNOWN_MONTH
                else in_month(sold_at, month)
            )
            for month in months
        )
        sales_df = validate_sales(shop, shop.items, shop.orders).filter(
            reduce(or_, predicates)
        )
        publish_sales(
            layer, sales_df.withColumn("load_number", lit(load_number)), months
        )


def sales_month_reload(
    spark: SparkSession,
    data: ShopData,
    lake_dir: str | None = None,
    months: Collection[int] = LAST_CALENDAR_QUARTER,
    attempts: int = 2,
) -> DataFrame:
    """Load all sales, backfill ``months`` repeatedly to simulate scheduler retries, and return monthly totals."""
    shop = Shop.open(spark, data)
    layer = Lake.at(spark, lake_dir).gold
    load_sales(shop, layer, load_number=1)
    for _ in range(attempts):
        load_sales(shop, layer, load_number=2, months=months)
    sales_by_month = read_stored_sales(layer).groupBy(gold.SALE_MONTH_PARTITION.name)
    return sales_by_month.agg(
        count("*").alias("item_count"),
        money_sum("total_value").alias("gmv"),
        F.min("load_number").alias("load_number"),
    )
