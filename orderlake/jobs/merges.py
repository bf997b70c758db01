"""Incrementally merge the change feed (CDC) into silver orders and the sales fact table, avoiding a full reload.

Each order stores its last applied change id and is only updated by a higher one. Merges are therefore
idempotent and independent of batch order and boundaries. Merged changes are immediately visible to
reports and are preserved by the next daily run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnull,
    struct,
    when,
)

from orderlake.jobs.clean import write_silver
from orderlake.jobs.publish import (
    validate_sales,
    publish_all_sales,
    publish_sales,
    read_stored_sales,
)
from orderlake.plans import gold, silver, source
from orderlake.plans.changes import split_by_ingestion_date
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize


def merge_orders(shop: Shop, lake: Lake, changes: DataFrame) -> None:
    """Upsert changes into the silver orders table, initializing it from ``shop`` if it does not exist."""
    if not lake.silver.has(silver.ORDERS):
        write_silver(shop, lake, [silver.ORDERS])
    lake.silver.stored(silver.ORDERS).merge(silver.clean_orders(changes))


def merge_changes(shop: Shop, lake: Lake, changes: DataFrame) -> None:
    """Upsert a batch of order changes, then recompute and validate the sales of the affected orders.

    A sale may move between month partitions, or between the fact and quarantine tables. Only its old and new
    partitions are rewritten. A missing sales table is initialized from ``shop``. Rerun to recover from a failure.
    """
    if not lake.gold.has(gold.SALES):
        publish_all_sales(shop, lake.gold)
    merge_orders(shop, lake, changes)

    order_ids_df = materialize(changes.select("order_id").distinct())
    key_cols = list(gold.SALES.key)
    sales_df = read_stored_sales(lake.gold)
    partition = gold.SALE_MONTH_PARTITION
    order_count = order_ids_df.count()
    orders_df = lake.silver.stored(silver.ORDERS).lookup(
        order_ids_df, "order_id", order_count
    )
    old_df = sales_df.join(order_ids_df, "order_id", "left_semi").select(
        *key_cols, "load_number", partition.name, _mutable_sale_fields().alias("old")
    )
    new_df = validate_sales(
        shop,
        shop.items.join(order_ids_df, "order_id", "left_semi"),
        orders_df,
        order_count,
    )
    changed_df = materialize(
        new_df.join(old_df, key_cols, "left")
        .filter(~_mutable_sale_fields().eqNullSafe(col("old")))
        .drop("old")
    )

    months_df = changed_df.select(
        explode(array_compact(array(partition.name, expr(partition.expression))))
    )
    if affected_months := [month for (month,) in months_df.distinct().collect()]:
        unchanged_df = sales_df.filter(col(partition.name).isin(affected_months)).join(
            changed_df, key_cols, "left_anti"
        )
        # Deduplicate: an interrupted merge may have stored a sale in two places, so the join returns it twice.
        publish_sales(
            lake.gold,
            unchanged_df.unionByName(changed_df.dropDuplicates(key_cols)),
            affected_months,
        )


def orders_merge(
    spark: SparkSession,
    data: ShopData,
    lake_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Merge the full change feed in batches split by ingestion time and return each order with its merge action.

    The last batch is merged twice to simulate a replay after a crash. ``action`` compares each
    order with the full extract: 'inserted', 'updated' or 'unchanged'.
    """
    shop = Shop.open(spark, data)
    lake = Lake.at(spark, lake_dir)
    batches = split_by_ingestion_date(shop.raw(source.CHANGES), num_batches)
    for batch_df in (*batches, batches[-1]):
        merge_orders(shop, lake, batch_df)
    orders_df = lake.silver.read(silver.ORDERS).drop(*silver.LINEAGE_COLUMNS)
    return _with_action(orders_df, shop, struct(*source.ORDERS.columns), "inserted")


def fato_vendas_merge(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Merge the full change feed into the sales fact table and return the changed items, including quarantined ones.

    ``action`` is 'completed' if the item's order is missing from the full extract, and 'updated' otherwise.
    """
    shop = Shop.open(spark, data)
    lake = Lake.at(spark, lake_dir)
    merge_changes(shop, lake, shop.raw(source.CHANGES))
    sales_df = (
        read_stored_sales(lake.gold)
        .filter(~gold.is_order_missing())
        .select(*gold.SALES.key, *gold.SALE_ORDER_COLUMNS)
    )
    return _with_action(
        sales_df, shop, struct(*gold.SALE_ORDER_COLUMNS), "completed"
    ).filter("action != 'unchanged'")


def _mutable_sale_fields() -> Column:
    """Return a struct of the sale columns that an order change can modify."""
    return struct(*gold.SALE_ORDER_COLUMNS, "reason")


def _with_action(
    df: DataFrame, shop: Shop, fields: Column, insert_label: str
) -> DataFrame:
    """Add an ``action`` column by comparing ``fields`` with those of the matching order in the full extract."""
    extract_df = gold.with_sale_date(silver.clean_orders(shop.raw(source.ORDERS)))
    joined_df = df.join(
        extract_df.select("order_id", fields.alias("extracted")), "order_id", "left"
    )
    action = (
        when(isnull("extracted"), insert_label)
        .when(fields == col("extracted"), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("action", action).drop("extracted")
