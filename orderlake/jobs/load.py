"""Load the warehouse from the gold layer, quarantining invalid rows instead of failing or silently dropping them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from orderlake.plans import declared
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake, Layer
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import Warehouse
from orderlake.table import Table


def load_warehouse(lake: Lake, warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Overwrite the given warehouse tables with the valid gold rows, creating any missing tables."""
    warehouse.replace(validate_tables(lake.gold, tables))


def validate_tables(layer: Layer, tables: Sequence[Table]) -> dict[Table, DataFrame]:
    """Write rows that violate each table's constraints to its rejects table and return the valid rows.

    The gold tables are not modified. A table with foreign keys must be validated together with its parent tables.
    """
    valid_dfs: dict[str, DataFrame] = {}
    for has_parents in (False, True):
        batch = (table for table in tables if bool(table.references) == has_parents)
        valid_dfs |= run_concurrently(
            layer.spark,
            {table.name: partial(_validate_table, layer, table) for table in batch},
        )
    return {table: valid_dfs[table.name] for table in tables}


def _validate_table(layer: Layer, table: Table) -> DataFrame:
    df = layer.read(table)
    if table is declared.CRITICAL_ORDERS:
        df = df.filter(isnotnull("critical_rank"))
    duplicate_keys_df = materialize(
        df.groupBy(*table.key).count().filter(col("count") > 1)
    )
    parent_rejects = {
        parent: layer.read(declared.get_rejects_table(parent))
        for parent in table.references.values()
    }
    checked_df = declared.validate_constraints(
        table, df, duplicate_keys_df, parent_rejects
    )
    layer.write(
        declared.get_rejects_table(table), checked_df.filter(isnotnull("reason"))
    )
    return checked_df.filter(isnull("reason"))
