"""Deduplicate and aggregate rows by key. Partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def _pick_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column], Column],
    order_cols: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order_cols)]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(rows.columns)


def has_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key appears in more than one row."""
    return not rows.groupBy(*key).count().filter(col("count") > 1).isEmpty()


def one_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key deterministically, keeping the row that sorts first by its non-key columns."""
    return _pick_row_per_key(rows, key, F.min, ())


def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. A null version counts as the oldest."""
    return _pick_row_per_key(rows, key, F.max, (version,))


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum every non-key column for each key."""
    return rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )
