"""Simulate a crash to verify that the daily run can recover on the current storage backend."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from orderlake.deployment import Deployment
from orderlake.functions.measures import money_sum
from orderlake.jobs import daily
from orderlake.plans import gold
from orderlake.session import StepsFailedError
from orderlake.sources.lake import Layer
from orderlake.table import Table

_STAGES = ("bronze", "silver", "gold")
_RUN_ID = "rehearsal"


class _CrashingLayer(Layer):
    """A layer that fails while writing the sales fact table, leaving its staged files uncommitted."""

    def write_together(
        self,
        dfs_by_table: Mapping[Table, DataFrame],
        partitions: Collection[int] | None = None,
    ) -> None:
        for table, df in dfs_by_table.items():
            if table.name == gold.SALES.name:
                self.stored(table).stage(df, partitions)
                raise InterruptedError(f"stopped while writing {table.name}")
        super().write_together(dfs_by_table, partitions)


def crash_in_gold(deployment: Deployment, run_id: str) -> None:
    """Start a run that crashes after the dimensions are published but before the sales fact is committed."""
    lake = deployment.lake
    crashing_deployment = replace(
        deployment,
        lake=replace(lake, gold=_CrashingLayer(lake.spark, lake.gold.root)),
        retries=0,
    )
    try:
        daily.run(crashing_deployment, _STAGES, run_id)
    except StepsFailedError as exc:
        if not all(
            isinstance(error, InterruptedError) for error in exc.failures.values()
        ):
            raise


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a run in the gold stage on a scratch lake, resume it, and return monthly totals of the published sales."""
    deployment = Deployment.trial(spark, data_dir)
    crash_in_gold(deployment, _RUN_ID)
    daily.run(deployment, _STAGES, _RUN_ID)
    sales_by_month = deployment.lake.gold.read(gold.SALES).groupBy(
        gold.SALE_MONTH_PARTITION.name
    )
    return sales_by_month.agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        money_sum("total_value").alias("gmv"),
    )
