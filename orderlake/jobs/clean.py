"""Silver stage: write the cleaned tables, either as a full refresh or individually."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from orderlake.jobs.ingest import ingest
from orderlake.operators.reshape import union_all
from orderlake.plans import bronze, changes, gold, silver, source
from orderlake.plans.zip_reference import CITY, LATITUDE
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData
from orderlake.sources.extracts import ExtractSource
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import create_scratch_folder
from orderlake.table import Table


def refresh_silver(lake: Lake, exact_medians: bool = True) -> None:
    """Rebuild all silver tables from the current bronze layer."""
    _write(
        lake,
        lambda table: lake.bronze.read(bronze.TABLES_BY_SOURCE[table]),
        silver.TABLES,
        exact_medians,
    )


def write_silver(shop: Shop, lake: Lake, tables: Collection[Table]) -> None:
    """Rebuild the given silver tables from the raw tables of ``shop``, using the current time as ingestion time."""
    ingested_at = bronze.now()
    _write(
        lake,
        lambda table: bronze.with_ingestion_date(shop.raw(table), ingested_at),
        tables,
        exact_medians=True,
    )


def _write(
    lake: Lake,
    read_raw: Callable[[Table], DataFrame],
    tables: Collection[Table],
    exact_medians: bool,
) -> None:
    """Write silver tables concurrently. Customers and sellers are written after the ZIP reference is rebuilt."""
    read_zip_reference = partial(lake.silver.read, silver.ZIP_REFERENCE)

    def compute_product_medians() -> dict[str, float | None]:
        return silver.compute_medians(read_raw(source.PRODUCTS), exact_medians)

    def write_table(table: Table) -> None:
        df = silver.build_table(
            table, read_raw, read_zip_reference, compute_product_medians
        )
        lake.silver.write(
            table, _preserve_merged_changes(lake, df) if table is silver.ORDERS else df
        )

    steps = {table.name: partial(write_table, table) for table in tables}
    dependent_steps = {
        table.name: steps.pop(table.name)
        for table in silver.TABLES_BY_ROLE.values()
        if table in tables
    }

    def write_zip_reference_and_dependents() -> None:
        write_table(silver.ZIP_REFERENCE)
        run_concurrently(lake.spark, dependent_steps)

    if dependent_steps:
        steps[silver.ZIP_REFERENCE.name] = write_zip_reference_and_dependents
    run_concurrently(lake.spark, steps)


def _preserve_merged_changes(lake: Lake, extract_df: DataFrame) -> DataFrame:
    """Combine newly extracted orders with those already merged from the change feed, which take precedence."""
    orders_df = silver.ORDERS.conform(
        extract_df.withColumn(silver.CHANGE_ID, lit(None))
    )
    if not lake.silver.has(silver.ORDERS):
        return orders_df
    merged_df = lake.silver.read(silver.ORDERS).filter(isnotnull(silver.CHANGE_ID))
    return orders_df.join(merged_df, "order_id", "left_anti").unionByName(merged_df)


def silver_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest and clean the extracts in ``data_dir``.

    Returns each silver table's row count and ``marked_rows``, the count matching a table-specific
    condition. A sudden day-over-day change in ``marked_rows`` suggests a problem in the source data.
    """
    lake = Lake.at(spark, lake_dir)
    ingest(ExtractSource(spark, data_dir), lake)
    refresh_silver(lake)
    monitored_conditions = {
        silver.ZIP_REFERENCE: isnotnull(CITY),
        silver.ORDERS: col("is_delayed") == 1,
        silver.PRODUCTS: col("product_category_name") == silver.DEFAULT_CATEGORY,
        silver.CUSTOMERS: isnotnull(LATITUDE),
        silver.SELLERS: isnotnull(LATITUDE),
        silver.ITEMS: isnull("total_value"),
        silver.PAYMENTS: col("payment_installments") > 1,
        silver.REVIEWS: col("has_comment") == 1,
    }
    return union_all(
        lake.silver.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(condition).alias("marked_rows"),
        )
        for table, condition in monitored_conditions.items()
    )


def _refresh_table(
    table: Table, spark: SparkSession, data: ShopData, lake_dir: str | None
) -> DataFrame:
    lake = Lake.at(spark, lake_dir)
    write_silver(Shop.open(spark, data), lake, [table])
    return lake.silver.read(table).drop(*silver.LINEAGE_COLUMNS)


def silver_geo_reference(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the ZIP reference with the most frequent city and state and the mean coordinates per ZIP prefix."""
    return _refresh_table(silver.ZIP_REFERENCE, spark, data, lake_dir)


def silver_orders(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver orders, adding days to delivery, days past the estimated delivery date and a delay flag."""
    return _refresh_table(silver.ORDERS, spark, data, lake_dir)


def silver_products(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver products: normalize categories, impute missing measurements with medians and add volume."""
    return _refresh_table(silver.PRODUCTS, spark, data, lake_dir)


def silver_customers(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the ZIP reference and silver customers, enriching customers with city and coordinates by ZIP."""
    return _refresh_table(silver.CUSTOMERS, spark, data, lake_dir)


def silver_sellers(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the ZIP reference and silver sellers, enriching sellers with city and coordinates by ZIP."""
    return _refresh_table(silver.SELLERS, spark, data, lake_dir)


def silver_order_items(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver order items, adding the total of price and freight."""
    return _refresh_table(silver.ITEMS, spark, data, lake_dir)


def silver_payments(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver payments, keeping only positive amounts, and publish them as the payments fact table."""
    lake_dir = lake_dir or create_scratch_folder(spark)
    payments_df = _refresh_table(silver.PAYMENTS, spark, data, lake_dir)
    Lake.at(spark, lake_dir).gold.write(gold.PAYMENTS, payments_df)
    return payments_df


def silver_reviews(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver reviews: remove line breaks from comments, convert placeholders to null and add a comment flag."""
    return _refresh_table(silver.REVIEWS, spark, data, lake_dir)


def silver_order_changes(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate the change feed and parse its timestamps. Invalid timestamps are set to null and counted."""
    return changes.clean_changes(Shop.open(spark, data).raw(source.CHANGES))
