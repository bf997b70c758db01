"""Isolate hot keys so that the remaining keys avoid the cost of skew handling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.sources.scratch import materialize

# Maximum number of rows per key that a single task may sort or buffer.
MAX_GROUP_ROWS = 50_000

Step = Callable[[DataFrame], DataFrame]


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    default_step: Step,
    hot_key_step: Step,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Route each ``key`` to one of two equivalent transformations by row count. Keys must not be null.

    ``default_step`` handles keys with at most ``max_group_rows`` rows and may process a key in a single task.
    ``hot_key_step`` handles the rest and must distribute each key across tasks, at the cost of extra shuffles.
    ``df`` is read more than once.
    """
    hot_keys = df.groupBy(key).count().filter(col("count") > max_group_rows).select(key)
    if hot_keys.isEmpty():
        return default_step(df)
    hot_keys = materialize(hot_keys)
    return default_step(df.join(hot_keys, key, "left_anti")).unionByName(
        hot_key_step(df.join(hot_keys, key, "left_semi"))
    )
