"""Convert a change log into validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from orderlake.functions.measures import flag
from orderlake.operators.hot_keys import MAX_GROUP_ROWS, apply_with_skew_handling
from orderlake.operators.running import with_range_blocks


def value_periods(
    change_log: DataFrame,
    key: str,
    sequence: str,
    value: str,
    time: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive entries with the same value into one period, using null-safe equality.

    Returns the key, a 1-based ``period_number``, the value, ``valid_from`` (the time of the period's first
    entry), ``valid_to`` (the start of the next period, null for the last) and ``change_count``.

    ``sequence`` must order each key's entries without ties. Duplicate entries count once.
    """
    entries = change_log.select(key, sequence, value, time).toDF(
        "key", "sequence", "value", "time"
    )
    periods = apply_with_skew_handling(
        entries,
        "key",
        _periods_for_small_groups,
        _periods_for_large_groups,
        max_group_rows,
    )
    return periods.withColumnsRenamed({"key": key, "value": value})


def _with_change_flags(entries: DataFrame, *partition_cols: str) -> DataFrame:
    """Flag each group's first entry (``opens``) and value changes (``switches``), and add a running change count."""
    window = Window.partitionBy(*partition_cols).orderBy("sequence")
    is_first = lag("sequence").over(window).isNull()
    value_changed = ~is_first & ~col("value").eqNullSafe(lag("value").over(window))
    flagged = entries.withColumns({"opens": is_first, "switches": value_changed})
    return flagged.withColumn(
        "switches_so_far", F.sum(flag(col("switches"))).over(window)
    )


def _periods_for_small_groups(entries: DataFrame) -> DataFrame:
    """Build periods with one shuffle and one sort. Each period's end and count derive from the next one's start."""
    key_window = Window.partitionBy("key").orderBy("sequence")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = (
        _with_change_flags(entries.repartition("key").distinct(), "key")
        .withColumn(
            "remaining",
            count("*").over(unbounded_window) - row_number().over(key_window) + 1,
        )
        .filter(col("opens") | col("switches"))
    )
    return period_starts.select(
        "key",
        (col("switches_so_far") + 1).cast("int").alias("period_number"),
        "value",
        col("time").alias("valid_from"),
        lead("time").over(key_window).alias("valid_to"),
        (col("remaining") - lead("remaining", default=0).over(key_window)).alias(
            "change_count"
        ),
    )


def _periods_for_large_groups(entries: DataFrame) -> DataFrame:
    """Build periods within evenly sized range blocks, then merge them across block boundaries."""
    flagged = _with_change_flags(
        with_range_blocks(entries.distinct(), ["key", "sequence"], "block"),
        "key",
        "block",
    )

    # A block's first entry starts a new period unless its value matches the previous block's last value.
    block_summaries = flagged.groupBy("key", "block").agg(
        min_by("value", "sequence").alias("first_value"),
        max_by("value", "sequence").alias("last_value"),
        F.max("switches_so_far").alias("switch_count"),
    )
    key_window = Window.partitionBy("key").orderBy("block")
    continues_period = col("first_value").eqNullSafe(lag("last_value").over(key_window))
    running_period_count = F.sum(flag(col("starts_anew")) + col("switch_count")).over(
        key_window
    )
    first_periods = block_summaries.withColumn(
        "starts_anew", lag("block").over(key_window).isNull() | ~continues_period
    ).select(
        "key",
        "block",
        "starts_anew",
        (running_period_count - col("switch_count")).alias("first_period"),
    )

    # Each entry counts towards its own period. One that starts a period emits a second row to close the previous one.
    period_number = col("first_period") + col("switches_so_far")
    starts_period = col("switches") | (col("opens") & col("starts_anew"))
    period_entries = (
        flagged.join(first_periods, ["key", "block"])
        .select(
            "key",
            "value",
            "time",
            period_number.alias("number"),
            starts_period.alias("starts_period"),
        )
        .withColumn("is_own", explode(array(lit(True), lit(False))))
        .filter(col("is_own") | (col("starts_period") & (col("number") > 1)))
    )
    is_own_period = col("is_own")
    return period_entries.groupBy(
        "key", (col("number") - flag(~is_own_period)).cast("int").alias("period_number")
    ).agg(
        F.max(when(is_own_period, col("value"))).alias("value"),
        F.max(when(is_own_period & col("starts_period"), col("time"))).alias(
            "valid_from"
        ),
        F.max(when(~is_own_period, col("time"))).alias("valid_to"),
        count_if(is_own_period).alias("change_count"),
    )
