"""Gold layer: a star schema with four dimensions and three fact tables, plus the delay model's tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    greatest,
    isnull,
    length,
    lit,
    month,
    quarter,
    weekday,
    when,
    year,
)

from orderlake.functions.geo import region_of
from orderlake.functions.measures import MONEY_TYPE, flag
from orderlake.functions.temporal import date_key
from orderlake.operators.joins import with_key_exists_flag
from orderlake.plans import silver, source
from orderlake.plans.source import AMOUNT_TYPE, PURCHASED_AT, TIMESTAMP_TYPE
from orderlake.table import Partition, Table

FIRST_YEAR = 2016
LAST_YEAR = 2020
SATURDAY = 5

# Limits of the warehouse's column types.
MAX_ID_LENGTH = 50
MAX_LABEL_LENGTH = 20
AMOUNT_LIMIT = 100_000_000

CALENDAR = Table(
    "dim_calendario",
    {
        "id_data": "int",
        "data": "date",
        "ano": "int",
        "mes": "int",
        "dia": "int",
        "trimestre": "int",
        "dia_semana": "int",
        "nome_dia": "string",
        "is_fim_de_semana": "int",
    },
    key=("id_data",),
)
CUSTOMERS = Table(
    "dim_clientes",
    {
        **silver.CUSTOMERS.columns_named(
            "customer_id", "customer_unique_id", "city_final", "customer_state"
        ),
        "regiao": "string",
        **silver.CUSTOMERS.columns_named(
            "location_full", "geolocation_lat", "geolocation_lng"
        ),
    },
    key=("customer_id",),
)
PRODUCTS = Table(
    "dim_produtos",
    silver.PRODUCTS.columns_named(
        "product_id", "product_category_name", "product_weight_g", "volume_cm3"
    ),
    key=("product_id",),
)
SELLERS = Table(
    "dim_vendedores",
    silver.SELLERS.columns_named(
        "seller_id",
        "city_final",
        "seller_state",
        "location_full",
        "geolocation_lat",
        "geolocation_lng",
    ),
    key=("seller_id",),
)
# Sales without a purchase timestamp go to month partition 0.
UNKNOWN_MONTH = 0
SALE_MONTH_PARTITION = Partition(
    "ano_mes", "int", f"coalesce(fk_data_venda div 100, {UNKNOWN_MONTH})"
)
SALES = Table(
    "fato_vendas",
    {
        **source.ITEMS.columns_named(
            "order_id", "order_item_id", "product_id", "seller_id"
        ),
        "customer_id": "string",
        "horario_venda": TIMESTAMP_TYPE,
        "fk_data_venda": "int",
        "order_status": "string",
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
        "total_value": AMOUNT_TYPE,
        **silver.DELIVERY_METRICS,
    },
    key=source.ITEMS.key,
    partition=SALE_MONTH_PARTITION,
)
# Sales fact columns that come from the order.
SALE_ORDER_COLUMNS = (
    "customer_id",
    "order_status",
    "horario_venda",
    "fk_data_venda",
    *silver.DELIVERY_METRICS,
)
PAYMENTS = Table("fato_pagamentos", source.PAYMENTS.columns, source.PAYMENTS.key)
REVIEWS = Table(
    "fato_reviews", {**source.REVIEWS.columns, "has_comment": "int"}, source.REVIEWS.key
)

# The stored sales fact, which also records the load that wrote each row.
LOADED_SALES = replace(SALES, columns={**SALES.columns, "load_number": "int"})
QUARANTINE = replace(
    SALES,
    name="fato_vendas_quarantine",
    columns={**LOADED_SALES.columns, "reason": "string"},
)
UNVALIDATED_SALES = replace(SALES, name="fato_vendas_unscreened")
PREDICTIONS = Table(
    "fato_previsoes_logistica",
    {"order_id": "string", "probabilidade_atraso": "double", "alerta_atraso": "int"},
    key=("order_id",),
)
FEATURE_IMPORTANCE = Table(
    "dim_ml_feature_importance",
    {"feature": "string", "importance": "double"},
    ("feature",),
)
CRITICAL_ORDERS = Table(
    "critical_orders",
    {
        **PREDICTIONS.columns_named("order_id", "probabilidade_atraso"),
        "critical_rank": "bigint",
        **source.ORDERS.columns_named("order_status", source.ESTIMATED_DELIVERY_AT),
        **CUSTOMERS.columns_named("regiao", "location_full"),
        "item_count": "bigint",
        "order_value": MONEY_TYPE,
    },
    PREDICTIONS.key,
)

DIMENSIONS = (CALENDAR, CUSTOMERS, PRODUCTS, SELLERS)
STAR = (*DIMENSIONS, SALES, PAYMENTS, REVIEWS)
# The dimension referenced by each foreign key of the sales fact.
SALES_FOREIGN_KEYS = {
    "fk_data_venda": CALENDAR,
    "product_id": PRODUCTS,
    "seller_id": SELLERS,
    "customer_id": CUSTOMERS,
}
# The columns of each fact that the warehouse declares NOT NULL.
REQUIRED_COLUMNS = {
    SALES: (
        *SALES.key,
        "product_id",
        "seller_id",
        "customer_id",
        "horario_venda",
        "fk_data_venda",
    ),
    PAYMENTS: PAYMENTS.key,
    REVIEWS: REVIEWS.key,
}
# Maximum length in characters of the warehouse's string columns.
MAX_LENGTHS = {
    CUSTOMERS: {"city_final": 100, "customer_state": 2, "location_full": 255},
    PRODUCTS: {"product_id": MAX_ID_LENGTH, "product_category_name": 100},
    SELLERS: {"city_final": 100, "seller_state": 2, "location_full": 255},
    SALES: {"order_status": MAX_LABEL_LENGTH},
    PAYMENTS: {"payment_type": MAX_LABEL_LENGTH},
}


def is_in_calendar(timestamp_col: Column | str) -> Column:
    """Return whether the timestamp falls within the calendar dimension's date range."""
    return year(timestamp_col).between(FIRST_YEAR, LAST_YEAR)


def build_calendar(spark: SparkSession) -> DataFrame:
    """Build the calendar dimension with one row per day from ``FIRST_YEAR`` to ``LAST_YEAR``. Monday is weekday 0."""
    first_day = date(FIRST_YEAR, 1, 1)
    offsets = spark.range(
        0, (date(LAST_YEAR + 1, 1, 1) - first_day).days, numPartitions=1
    )
    days = offsets.select(date_add(lit(first_day), col("id").cast("int")).alias("data"))
    return days.select(
        date_key("data").alias("id_data"),
        "data",
        year("data").alias("ano"),
        month("data").alias("mes"),
        dayofmonth("data").alias("dia"),
        quarter("data").alias("trimestre"),
        weekday("data").alias("dia_semana"),
        date_format("data", "EEEE").alias("nome_dia"),
        flag(weekday("data") >= SATURDAY).alias("is_fim_de_semana"),
    )


def with_region(customers: DataFrame) -> DataFrame:
    """Add ``regiao``. When applied after an outer join, unmatched customers get the fallback region."""
    return customers.withColumn("regiao", region_of(col("customer_state")))


def calendar_month(timestamp_col: str) -> tuple[Column, Column]:
    """Return ``ano`` and ``mes`` as a left join to the calendar would: null for dates outside its range."""
    timestamp_in_range = when(is_in_calendar(timestamp_col), col(timestamp_col))
    return year(timestamp_in_range).alias("ano"), month(timestamp_in_range).alias("mes")


def with_sale_date(orders: DataFrame) -> DataFrame:
    """Add the purchase timestamp as ``horario_venda`` and its calendar key as ``fk_data_venda``."""
    return orders.withColumns(
        {"horario_venda": col(PURCHASED_AT), "fk_data_venda": date_key(PURCHASED_AT)}
    )


def _select_sale_order_columns(orders: DataFrame) -> DataFrame:
    return with_sale_date(orders).select("order_id", *SALE_ORDER_COLUMNS)


def nullify_overflowing_total(sales: DataFrame) -> DataFrame:
    """Set ``total_value`` to null if it overflows its column type, instead of failing the load."""
    return sales.withColumn("total_value", col("total_value").try_cast(AMOUNT_TYPE))


def build_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the sales fact with one row per item. Order columns are null if there is no matching order."""
    return SALES.conform(
        nullify_overflowing_total(
            items.join(_select_sale_order_columns(orders), "order_id", "left")
        )
    )


def is_order_missing() -> Column:
    """Return whether a sale has no matching order. ``is_delayed`` is never null for a matched order."""
    return col("is_delayed").isNull()


def build_reviews(reviews: DataFrame) -> DataFrame:
    """Build the reviews fact, deduplicated by review and order. Rows sharing this key are redelivered duplicates."""
    return REVIEWS.conform(reviews).dropDuplicates(list(REVIEWS.key))


def check_sales(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the sales fact with ``reason``: the first warehouse constraint a row violates, or null if it is valid.

    Foreign keys are looked up before joining items to orders, to avoid shuffling the wide fact for each lookup.
    """
    flagged_items = with_key_exists_flag(
        with_key_exists_flag(items, products, "product_id"), sellers, "seller_id"
    )
    sales = flagged_items.join(
        with_key_exists_flag(
            _select_sale_order_columns(orders), customers, "customer_id"
        ),
        "order_id",
        "left",
    )
    longest_id_length = greatest(
        *map(length, ("order_id", "product_id", "seller_id", "customer_id"))
    )
    violations = {
        "unknown_order": is_order_missing(),
        "missing_value": greatest(*map(isnull, REQUIRED_COLUMNS[SALES])),
        "outside_calendar": ~is_in_calendar("horario_venda"),
        "unknown_product": ~col("known_product_id"),
        "unknown_seller": ~col("known_seller_id"),
        "unknown_customer": ~col("known_customer_id"),
        "over_limit": (longest_id_length > MAX_ID_LENGTH)
        | (length("order_status") > MAX_LABEL_LENGTH)
        | (F.abs("total_value") >= AMOUNT_LIMIT),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    return nullify_overflowing_total(sales.withColumn("reason", reason)).select(
        *SALES.columns, "reason"
    )
