"""Running totals, ranks and exact medians that avoid processing a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    spark_partition_id,
)

from orderlake.sources.scratch import materialize

_BLOCK = "_block"


def with_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], block_col: str
) -> DataFrame:
    """Range-partition ``df`` into evenly sized blocks and add a block id that increases with ``order_by``.

    The result is materialized to keep the block boundaries stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(block_col, spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``<name>`` (the inclusive running total) and ``<name>_total`` (the group total) for each amount.

    Rows are grouped by ``keys``, which must not be null, and sorted by ``order_by``, which must not have ties.
    A plain window would sort each group in a single task. Instead, rows are split into ordered blocks that
    are summed independently, and only the block totals are combined to compute each block's starting offset.

    ``block`` must be non-null and non-decreasing in the sort order, such as the date of a timestamp.
    If it is omitted, rows are range-partitioned into evenly sized blocks.
    """
    df = (
        with_range_blocks(df, [*keys, *order_by], _BLOCK)
        if block is None
        else df.withColumn(_BLOCK, block)
    )
    block_keys = [*keys, _BLOCK]

    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(block_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *block_keys,
            *(
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(
                    f"_{name}_offset"
                )
                for name in amounts
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in amounts),
        )
    )

    block_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
        )
        .join(offsets, block_keys)
        .withColumns({name: col(name) + col(f"_{name}_offset") for name in amounts})
        .drop(_BLOCK, *(f"_{name}_offset" for name in amounts))
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position`` column. The limit is applied before the window."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, block_size: int
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key, averaging the middle two values for even counts.

    Spark's ``median`` collects a group's distinct values in a single task. This builds a histogram instead and
    locates the median using running totals over blocks that span ``block_size`` consecutive integers.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("times"))
    )
    cumulative_histogram = running_totals(
        histogram,
        [value_col],
        {"up_to": col("times")},
        keys,
        floor(col(value_col) / block_size),
    )
    preceding_count = col("up_to") - col("times")
    cumulative_count = col("up_to")
    total = col("up_to_total")
    middle_values = cumulative_histogram.filter(
        (2 * preceding_count <= total) & (2 * cumulative_count >= total)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
