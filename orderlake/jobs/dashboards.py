"""Publishing the measures of all four dashboards as gold tables, so that dashboard tools never scan a fact."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlake.operators.reshape import union_all
from orderlake.reports import executive, logistics, revenue, satisfaction
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake
from orderlake.table import Table

DASHBOARDS = {
    "executive": (
        executive.executive_kpis,
        executive.gmv_by_month,
        executive.average_ticket_by_month,
    ),
    "logistics": (
        executive.delay_rate_by_month,
        logistics.sla_by_region,
        logistics.worst_delay_states,
        logistics.freight_by_state,
        logistics.delivery_time_by_city,
    ),
    "revenue": (
        revenue.category_pareto,
        revenue.strategic_categories,
        revenue.customer_ltv_top,
    ),
    "satisfaction": (
        satisfaction.rating_distribution,
        satisfaction.delay_vs_rating,
        satisfaction.delay_rating_correlation,
        satisfaction.worst_rated_categories,
        satisfaction.comment_terms,
    ),
}


def publish_dashboards(shop: Shop, lake: Lake) -> dict[str, Table]:
    """Replace one gold table per report, named like it. The joins that the reports share are made only once."""
    prepared = shop.prepared()

    def publish(report: Callable[[SparkSession, ShopData], DataFrame]) -> Table:
        rows = report(shop.spark, prepared)
        table = Table(report.__name__, dict(rows.dtypes))
        lake.gold.write(table, rows)
        return table

    reports = (report for shown in DASHBOARDS.values() for report in shown)
    return run_concurrently(
        shop.spark, {report.__name__: partial(publish, report) for report in reports}
    )


def dashboard_refresh(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the tables behind the four dashboards, and count the rows of each."""
    lake = Lake.at(spark, lake_dir)
    tables = publish_dashboards(Shop.open(spark, data), lake)
    return union_all(
        lake.gold.read(tables[report.__name__]).select(
            lit(dashboard).alias("dashboard"),
            lit(report.__name__).alias("table_name"),
            count("*").alias("row_count"),
        )
        for dashboard, reports in DASHBOARDS.items()
        for report in reports
    )
