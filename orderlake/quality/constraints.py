"""Checks for the primary key, foreign key, not-null and size constraints of the source database and warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    year,
    zeroifnull,
)

from orderlake.functions.measures import count_sum, money_sum
from orderlake.functions.temporal import date_key
from orderlake.operators.reshape import union_all, summarize
from orderlake.plans import gold, source
from orderlake.plans.source import PURCHASED_AT
from orderlake.shop import MAX_SCORE, MIN_SCORE, Shop, ShopData
from orderlake.sources.scratch import materialize
from orderlake.table import Table


def count_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicate keys. If the table has no key, compare all columns."""
    key_counts = df.groupBy(*(table.key or table.columns)).agg(
        count("*").alias("copies")
    )
    return key_counts.select(
        lit(table.name).alias("table_name"),
        count_sum("copies").alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        zeroifnull(F.max("copies")).alias("max_rows"),
    )


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return each non-null value of ``column`` missing from ``parent_keys``, with its row count."""
    child_key_counts = (
        child_df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("missing_key"))
        .agg(count("*").alias("child_rows"))
    )
    # Avoid an anti-join: Spark would push it below the aggregation, where hot keys still cause skew.
    flagged_parent_keys = parent_keys.toDF("missing_key").withColumn(
        "is_known", lit(True)
    )
    return (
        child_key_counts.join(flagged_parent_keys, "missing_key", "left")
        .filter(col("is_known").isNull())
        .drop("is_known")
    )


def count_nulls(table: Table, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return one row per column with its null count."""
    column_metrics = (
        {
            "table_name": table.name,
            "column_name": name,
            "row_count": count("*"),
            "null_count": count_if(isnull(name)),
        }
        for name in columns
    )
    return summarize(df, column_metrics).withColumn("passed", col("null_count") == 0)


def count_rule_violations(
    table: Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per column with its counts of non-null values and rule violations."""
    column_metrics = (
        {
            "table_name": table.name,
            "column_name": name,
            "checked": count(name),
            "violations": count_if(~rule),
        }
        for name, rule in rules.items()
    )
    return summarize(df, column_metrics)


def dq_duplicate_keys(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count duplicate keys in each raw table, even where the source should enforce uniqueness."""
    shop = Shop.open(spark, data)
    return union_all(
        count_duplicate_keys(table, shop.raw(table))
        for table in (*source.TABLES, source.CHANGES)
    )


def dq_orphans(spark: SparkSession, data: ShopData) -> DataFrame:
    """Find foreign keys in the raw tables that have no parent row. Null foreign keys are allowed."""
    shop = Shop.open(spark, data)

    def report_orphans(child: Table, parent: Table) -> DataFrame:
        (key,) = parent.key
        orphan_keys = find_orphan_keys(
            shop.raw(child), key, shop.raw(parent).select(key)
        )
        return orphan_keys.select(
            lit(child.name).alias("child_table"), lit(key).alias("child_column"), "*"
        )

    return union_all(
        report_orphans(child, parent) for child, parent in source.FOREIGN_KEYS
    )


def dq_star_integrity(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count the rows violating each primary and foreign key of the star schema, before sales are quarantined."""
    shop = Shop.open(spark, data)
    star_tables = {table: shop.modelled(table) for table in gold.STAR}
    star_tables[gold.SALES] = materialize(
        star_tables[gold.SALES].select(*gold.SALES.key, *gold.SALES_FOREIGN_KEYS)
    )

    def summarize_violations(
        df: DataFrame, table: Table, rule: str, violation_count: Column
    ) -> DataFrame:
        return summarize(
            df,
            [
                {
                    "table_name": table.name,
                    "rule": rule,
                    "refused_rows": count_sum(violation_count),
                }
            ],
        )

    def check_primary_key(table: Table) -> DataFrame:
        duplicate_count = col("row_count") - col("distinct_keys")
        return summarize_violations(
            count_duplicate_keys(table, star_tables[table]),
            table,
            "primary key",
            duplicate_count,
        )

    def check_foreign_key(column: str, dimension: Table) -> DataFrame:
        orphan_keys = find_orphan_keys(
            star_tables[gold.SALES],
            column,
            star_tables[dimension].select(*dimension.key),
        )
        return summarize_violations(
            orphan_keys, gold.SALES, f"references {dimension.name}", col("child_rows")
        )

    return union_all(
        [
            *map(check_primary_key, gold.STAR),
            *starmap(check_foreign_key, gold.SALES_FOREIGN_KEYS.items()),
        ]
    )


def dq_required_values(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count nulls in the fact columns that the warehouse requires, before sales are quarantined."""
    shop = Shop.open(spark, data)
    return union_all(
        count_nulls(table, shop.modelled(table), columns)
        for table, columns in gold.REQUIRED_COLUMNS.items()
    )


def dq_value_limits(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count values that exceed their warehouse column's length or precision, and out-of-range review scores."""
    shop = Shop.open(spark, data)
    tables = {
        gold.CUSTOMERS: shop.customers,
        gold.PRODUCTS: shop.categories.withColumnRenamed(
            "category", "product_category_name"
        ),
        gold.SELLERS: shop.sellers,
        # The fact table stores overflowing totals as null, so check the item totals instead.
        gold.SALES: shop.items.join(shop.orders, "order_id", "left"),
        gold.PAYMENTS: shop.payments,
        gold.REVIEWS: shop.reviews,
    }
    range_rules = {
        gold.SALES: {"total_value": F.abs("total_value") < gold.AMOUNT_LIMIT},
        gold.REVIEWS: {
            "review_score": col("review_score").between(MIN_SCORE, MAX_SCORE)
        },
    }

    def build_rules(table: Table) -> dict[str, Column]:
        length_rules = {
            name: length(name) <= limit
            for name, limit in gold.MAX_LENGTHS.get(table, {}).items()
        }
        return length_rules | range_rules.get(table, {})

    return union_all(
        count_rule_violations(table, df, build_rules(table))
        for table, df in tables.items()
    )


def dq_calendar_gap(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return daily sales outside the calendar dimension's date range, which the dashboards omit."""
    orders = Shop.open(spark, data).sold_orders.filter(
        ~gold.is_in_calendar(PURCHASED_AT)
    )
    side = when(year(PURCHASED_AT) < gold.FIRST_YEAR, "before").otherwise("after")
    return orders.groupBy(
        date_key(PURCHASED_AT).alias("fk_data_venda"), side.alias("side")
    ).agg(
        F.sum("item_count").alias("item_count"),
        count("*").alias("order_count"),
        money_sum("order_value").alias("gmv"),
    )
