"""Gold stage: publish the star schema to the lake and the warehouse, in full or one table at a time."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, lit

from orderlake.deployment import Deployment
from orderlake.functions.measures import MONEY_TYPE, money_sum
from orderlake.jobs.clean import refresh_silver
from orderlake.jobs.ingest import ingest
from orderlake.jobs.load import load_warehouse
from orderlake.operators.joins import prefilter_lookup
from orderlake.operators.keys import has_duplicate_keys, one_per_key
from orderlake.operators.reshape import union_all
from orderlake.plans import declared, gold
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData, StoredShop
from orderlake.sources.lake import Lake, Layer
from orderlake.sources.scratch import cached
from orderlake.sources.warehouse import Warehouse
from orderlake.table import Table

# Dimensions built from source data.
_PARENT_DIMENSIONS = (gold.PRODUCTS, gold.SELLERS, gold.CUSTOMERS)


def _build_table_rows(shop: Shop, table: Table) -> DataFrame:
    """Build a gold table, deduplicating parent dimensions by key.

    Duplicates are rare, so full rows are shuffled only if a check on the key column finds any.
    """
    df = shop.modelled(table)
    return (
        one_per_key(df, table.key)
        if table in _PARENT_DIMENSIONS
        and has_duplicate_keys(_get_dimension_keys(shop, table), table.key)
        else df
    )


def _get_dimension_keys(shop: Shop, dimension: Table) -> DataFrame:
    """Return a dimension's key column, skipping the joins and medians that its other columns need."""
    (key,) = dimension.key
    return (
        shop.categories
        if dimension is gold.PRODUCTS
        else shop.addresses(key.removesuffix("_id"))
    ).select(key)


def _write(shop: Shop, layer: Layer, table: Table) -> None:
    layer.write(table, _build_table_rows(shop, table))


def validate_sales(
    shop: Shop, items: DataFrame, orders: DataFrame, max_orders: int | None = None
) -> DataFrame:
    """Build sales from items and orders, with a quarantine ``reason`` that is null for valid rows.

    ``max_orders`` is an upper bound on the order count, which lets a small batch avoid shuffling all customers.
    """
    products, sellers, customers = (
        _get_dimension_keys(shop, dimension) for dimension in _PARENT_DIMENSIONS
    )
    if max_orders is not None:
        customers = prefilter_lookup(customers, orders, "customer_id", max_orders)
    return gold.check_sales(items, orders, products, sellers, customers)


def publish_sales(
    layer: Layer, validated_df: DataFrame, months: Collection[int] | None = None
) -> None:
    """Split validated sales into the fact and quarantine tables, overwriting all partitions or only ``months``.

    The input must have ``reason`` and ``load_number`` columns. This is the only write path to either table, and
    neither is committed until both are staged, so a sale never appears in both.
    """
    filters = {
        gold.LOADED_SALES: isnull("reason"),
        gold.QUARANTINE: isnotnull("reason"),
    }
    with cached(validated_df) as sales_df:
        layer.write_together(
            {table: sales_df.filter(condition) for table, condition in filters.items()},
            months,
        )


def publish_all_sales(shop: Shop, layer: Layer, load_number: int = 1) -> None:
    """Overwrite the sales fact and quarantine tables with all sales from ``shop``."""
    publish_sales(
        layer,
        validate_sales(shop, shop.items, shop.orders).withColumn(
            "load_number", lit(load_number)
        ),
    )


def read_stored_sales(layer: Layer) -> DataFrame:
    """Return the union of the sales fact and quarantine tables. Only quarantined rows have a ``reason``."""
    return layer.read(gold.LOADED_SALES).unionByName(
        layer.read(gold.QUARANTINE), allowMissingColumns=True
    )


def refresh_gold(lake: Lake, warehouse: Warehouse) -> None:
    """Rebuild the star schema from the silver layer: write dimensions, then facts, then load the warehouse."""
    shop = StoredShop(lake)
    run_concurrently(
        lake.spark,
        {
            table.name: partial(_write, shop, lake.gold, table)
            for table in gold.DIMENSIONS
        },
    )
    fact_steps = {
        table.name: partial(_write, shop, lake.gold, table)
        for table in (gold.PAYMENTS, gold.REVIEWS)
    }
    run_concurrently(
        lake.spark,
        {gold.SALES.name: partial(publish_all_sales, shop, lake.gold), **fact_steps},
    )
    load_warehouse(lake, warehouse, declared.STAR_TABLES)


def gold_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the extracts in ``data_dir`` through bronze, silver and gold, and return a summary row per published table.

    ``rejected_rows`` counts quarantined sales, and ``amount`` is the monetary total of the sales or payments fact.
    """
    deployment = Deployment.trial(spark, data_dir, lake_dir)
    ingest(deployment.source, deployment.lake)
    refresh_silver(deployment.lake)
    refresh_gold(deployment.lake, deployment.warehouse)
    rejected_counts = {
        gold.SALES: deployment.lake.gold.read(gold.QUARANTINE)
        .select(count("*"))
        .scalar()
    }
    amounts = {
        gold.SALES: money_sum("total_value"),
        gold.PAYMENTS: money_sum("payment_value"),
    }
    return union_all(
        deployment.lake.gold.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(rejected_counts.get(table, 0)).cast("bigint").alias("rejected_rows"),
            lit(amounts.get(table)).cast(MONEY_TYPE).alias("amount"),
        )
        for table in gold.STAR
    )


def _publish_table(
    table: Table, spark: SparkSession, data: ShopData, lake_dir: str | None
) -> DataFrame:
    return Lake.at(spark, lake_dir).gold.publish(
        table, _build_table_rows(Shop.open(spark, data), table)
    )


def dim_clientes(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension: corrected city, coordinates, and the region of the customer's own state."""
    return _publish_table(gold.CUSTOMERS, spark, data, lake_dir)


def dim_produtos(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension: cleaned category, weight and volume of every product, sold or not."""
    return _publish_table(gold.PRODUCTS, spark, data, lake_dir)


def dim_vendedores(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the seller dimension: corrected city and coordinates of every seller."""
    return _publish_table(gold.SELLERS, spark, data, lake_dir)


def fato_vendas(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Write every item joined to its order. Nothing is quarantined, so this is separate from the published fact."""
    return Lake.at(spark, lake_dir).gold.publish(
        gold.UNVALIDATED_SALES, Shop.open(spark, data).sales
    )


def fato_pagamentos(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the payments fact table: one row per payment with a positive amount."""
    return _publish_table(gold.PAYMENTS, spark, data, lake_dir)


def fato_reviews(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the reviews fact table: one row per review and order, with the cleaned comment."""
    return _publish_table(gold.REVIEWS, spark, data, lake_dir)


def sales_quarantine(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales fact and quarantine tables, and return the rejected sales with their reasons."""
    shop = Shop.open(spark, data)
    layer = Lake.at(spark, lake_dir).gold
    publish_all_sales(shop, layer)
    return layer.read(gold.QUARANTINE).select(
        *gold.QUARANTINE.key, "price", "freight_value", "reason"
    )
