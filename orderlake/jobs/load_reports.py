"""Audit reports on the rows loaded and rejected by a full warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderlake.deployment import Deployment
from orderlake.jobs import daily
from orderlake.operators.reshape import union_all
from orderlake.plans import declared
from orderlake.sources.lake import Lake
from orderlake.sources.warehouse import CatalogWarehouse
from orderlake.table import Table


def refused_rows(lake: Lake) -> DataFrame:
    """Return the table, key, reason and column for every row rejected by the last load."""

    def read_rejects(table: Table) -> DataFrame:
        first_key, second_key, *_ = (*map(col, table.key), lit(None))
        return lake.gold.read(declared.get_rejects_table(table)).select(
            lit(table.name).alias("table_name"),
            first_key.cast("string").alias("first_key"),
            second_key.cast("string").alias("second_key"),
            "reason",
            "column_name",
        )

    return union_all(map(read_rejects, (*declared.STAR_TABLES, declared.PREDICTIONS)))


def describe_loaded_tables(lake: Lake, warehouse: CatalogWarehouse) -> DataFrame:
    """Return row counts, reject counts and schema metadata for the star schema and model tables."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        properties = warehouse.properties(table)
        return df.select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lake.gold.read(declared.get_rejects_table(table))
            .select(count("*"))
            .scalar()
            .alias("rejected_rows"),
            lit(len(df.columns)).alias("column_count"),
            lit(len(properties["required"].split(","))).alias("required_count"),
            lit(properties["primary_key"]).alias("primary_key"),
        )

    return union_all(
        map(
            describe_table,
            (*declared.STAR_TABLES, declared.PREDICTIONS, declared.FEATURE_IMPORTANCE),
        )
    )


def warehouse_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline on the extracts and list the gold rows that violate warehouse constraints."""
    deployment = Deployment.trial(spark, data_dir, lake_dir)
    daily.run(deployment)
    return refused_rows(deployment.lake)


def warehouse_star_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline to load the extracts into a new warehouse, then describe the loaded tables."""
    deployment = Deployment.trial(spark, data_dir, lake_dir)
    daily.run(deployment)
    return describe_loaded_tables(deployment.lake, deployment.warehouse)
