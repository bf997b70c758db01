"""Test the physical plan properties that the jobs need to scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake import catalog
from orderlake.functions.temporal import in_month
from orderlake.operators.joins import join_aggregate
from orderlake.plain_sql import load_statements
from orderlake.plans import source
from orderlake.shop import Shop
from tests.comparing import assert_matches_sql

QUERIES = catalog.queries()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including per-node details."""
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("gmv_by_month", {"order_id", "price", "freight_value", source.PURCHASED_AT}),
        (
            "category_pareto",
            {"product_id", "price", "freight_value", "product_category_name"},
        ),
        (
            "delay_vs_rating",
            {
                "order_id",
                "review_id",
                "review_score",
                source.DELIVERED_AT,
                source.ESTIMATED_DELIVERY_AT,
            },
        ),
    ],
)
def test_report_scans_only_required_columns(spark, small_dir, name, columns):
    assert (
        get_scanned_columns(get_executed_plan(QUERIES[name](spark, small_dir)))
        == columns
    )


def test_filters_are_pushed_down_to_scans(spark, small_dir):
    shop = Shop.open(spark, small_dir)
    dfs_by_predicate = {
        "In(order_status": shop.orders_in_transit,
        "GreaterThan(payment_value": shop.order_payments,
        "LessThanOrEqual(review_score": shop.order_ratings,
        f"LessThan({source.PURCHASED_AT}": shop.sales.filter(
            in_month(col("horario_venda"), 202011)
        ),
    }
    assert not [
        predicate
        for predicate, df in dfs_by_predicate.items()
        if predicate not in get_executed_plan(df)
    ]


def test_join_aggregate_enables_skew_join_optimization(spark, small_partitions):
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id < 15000, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(join_aggregate(skewed_df, counts_df, "key"))
    assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))


def test_sales_fact_uses_skew_join_for_hot_order_key(
    spark, small_dir, small_partitions
):
    base_shop = Shop.open(spark, small_dir)
    skewed_items_df = spark.range(20_000, numPartitions=8).selectExpr(
        "'hot' AS order_id", "int(id) AS order_item_id"
    )
    items_df = base_shop.raw(source.ITEMS).unionByName(
        skewed_items_df, allowMissingColumns=True
    )
    shop = Shop(
        spark, lambda table: items_df if table is source.ITEMS else base_shop.raw(table)
    )
    assert "skew=true" in get_executed_plan(shop.sales)


@pytest.mark.parametrize(
    "name",
    [
        "customer_ltv_rank",
        "logistics_slices",
        "route_risk_as_of",
        "strategic_categories",
        "unscored_orders",
    ],
)
def test_results_do_not_depend_on_broadcast_or_single_partition(
    spark, odd_dir, small_partitions, name
):
    result_df = QUERIES[name](spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, load_statements()[name])
    assert "Broadcast" not in get_executed_plan(result_df)
