"""Revenue reports by product category, customer and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    first,
    floor,
    isnotnull,
    lit,
    row_number,
    when,
    year,
)

from orderlake.functions.measures import money_sum, ratio
from orderlake.functions.temporal import month_key
from orderlake.operators.running import running_totals, top_n
from orderlake.plans.source import PURCHASED_AT
from orderlake.shop import Shop, ShopData
from orderlake.sources.scratch import materialize

# Inclusive upper bound on the cumulative percentage of annual revenue for each class. Anything above is class C.
ABC_PERCENT = {"A": 80, "B": 95}
# Block width for ranking lifetime values. Each block holds at most 10,000 distinct amounts.
_LTV_BLOCK_WIDTH = 100


def category_pareto(spark: SparkSession, data: ShopData) -> DataFrame:
    """Rank categories by descending revenue, with cumulative share. Unmatched products get a null category.

    The window input is bounded to one row per category, regardless of sales volume.
    """
    shop = Shop.open(spark, data)
    product_revenue = shop.items.groupBy("product_id").agg(
        F.sum("total_value").alias("revenue")
    )
    category_revenue = (
        product_revenue.join(shop.categories, "product_id", "left")
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
    )
    rank_window = Window.orderBy(desc("revenue"), asc_nulls_last("category"))
    total = F.sum("revenue").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return category_revenue.select(
        "category",
        row_number().over(rank_window).alias("position"),
        "revenue",
        ratio("revenue", total).alias("share"),
        ratio(F.sum("revenue").over(rank_window), total).alias("cumulative_share"),
    )


def strategic_categories(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute each category's ABC class by annual revenue and its year-over-year growth."""
    shop = Shop.open(spark, data)
    years = shop.orders.filter(col(PURCHASED_AT).isNotNull()).select(
        "order_id", year(PURCHASED_AT).alias("ano")
    )
    category_revenue = (
        shop.items.join(years, "order_id")
        .groupBy("ano", "product_id")
        .agg(F.sum("total_value").alias("revenue"))
        .join(shop.categories, "product_id")
        .groupBy("ano", "category")
        .agg(money_sum("revenue").alias("revenue"))
    )

    year_window = Window.partitionBy("ano")
    running_total = F.sum("revenue").over(
        year_window.orderBy(desc("revenue"), "category")
    )
    total = F.sum("revenue").over(year_window)
    classes = (
        when(running_total * 100 <= total * percent, name)
        for name, percent in ABC_PERCENT.items()
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy("ano").rangeBetween(-1, -1)
    )
    return category_revenue.withColumns(
        {
            "abc_class": coalesce(*classes, lit("C")),
            "previous_revenue": F.max("revenue").over(prior_year_window),
        }
    ).withColumn(
        "growth_factor",
        when(col("previous_revenue") > 0, ratio("revenue", "previous_revenue")),
    )


def _compute_lifetime_values(shop: Shop) -> DataFrame:
    """Aggregate purchases per ``customer_unique_id``, which may map to several customer records."""
    by_customer = shop.addressed_orders.filter(isnotnull("customer_unique_id")).groupBy(
        "customer_unique_id"
    )
    return by_customer.agg(
        money_sum("order_value").alias("ltv"),
        F.count("*").alias("order_count"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def customer_ltv_top(
    spark: SparkSession, data: ShopData, count: int = 100
) -> DataFrame:
    """Return the top unique customers by lifetime value (total spend across all their customer records)."""
    return top_n(
        _compute_lifetime_values(Shop.open(spark, data)),
        [desc("ltv"), "customer_unique_id"],
        count,
    )


def customer_ltv_rank(spark: SparkSession, data: ShopData) -> DataFrame:
    """Rank unique customers by lifetime value, with the cumulative revenue share at or above each rank.

    Ranking runs on distinct LTV amounts, so ties share a rank and no single task sorts all customers.
    """
    customers = materialize(
        _compute_lifetime_values(Shop.open(spark, data)).drop(
            "first_purchase", "last_purchase"
        )
    )
    ltv_totals = running_totals(
        customers.groupBy("ltv").agg(F.count("*").alias("people")),
        [desc("ltv")],
        {
            "people_so_far": col("people"),
            "revenue": (col("ltv") * col("people")).cast("decimal(24,2)"),
        },
        block=floor(-col("ltv") / _LTV_BLOCK_WIDTH),
    )
    return customers.join(ltv_totals, "ltv").select(
        *customers.columns,
        (col("people_so_far") - col("people") + 1).alias("ltv_rank"),
        ratio("revenue", "revenue_total").alias("cumulative_share"),
    )


def customer_cohorts(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute monthly retention and cumulative spend per customer, with cohorts defined by first purchase month.

    Orders are pre-aggregated by customer and month, so each window partition holds at most one row per month.
    """
    orders = Shop.open(spark, data).addressed_orders.dropna(
        subset=["customer_unique_id", PURCHASED_AT]
    )
    by_customer_month = orders.groupBy(
        "customer_unique_id", month_key(PURCHASED_AT).alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohort_activity = (
        by_customer_month.agg(F.sum("order_value").alias("spent"))
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_people"), money_sum("spent").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("active_people").over(cohort_window)
    return cohort_activity.select(
        "cohort",
        expr(
            "CAST(12 * (month div 100 - cohort div 100) + month % 100 - cohort % 100 AS int) AS month_number"
        ),
        cohort_size.alias("cohort_size"),
        "active_people",
        ratio("active_people", cohort_size).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "ltv_per_person"
        ),
    )


def payment_mix_by_month(spark: SparkSession, data: ShopData) -> DataFrame:
    """Aggregate payments by purchase month and payment type, with average installments and share of monthly value."""
    shop = Shop.open(spark, data)
    order_payments = shop.payments.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("payments_with_installments"),
    )
    mix = (
        order_payments.join(shop.orders, "order_id", "left")
        .groupBy(month_key(PURCHASED_AT).alias("ano_mes"), "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("order_count"),
            money_sum("paid").alias("paid_value"),
            ratio(F.sum("installments"), F.sum("payments_with_installments")).alias(
                "average_installments"
            ),
        )
    )
    return mix.withColumn(
        "value_share",
        ratio("paid_value", F.sum("paid_value").over(Window.partitionBy("ano_mes"))),
    )
