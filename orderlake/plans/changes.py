"""Parse the order change feed and derive the current state of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx

from orderlake.functions.measures import flag
from orderlake.functions.temporal import epoch_micros
from orderlake.operators.keys import latest_per_key
from orderlake.plans import silver, source
from orderlake.table import Table

# An order's state as of a given change. Full-extract rows have a null change_id and count as older than any change.
ORDER_VERSIONS = Table(
    "current_orders",
    {
        **source.ORDERS.columns,
        **silver.DELIVERY_METRICS,
        **source.CHANGES.columns_named("change_id", "changed_at"),
    },
    key=source.ORDERS.key,
)


def clean_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and parse their timestamps. ``bad_times`` counts the values that failed to parse."""
    non_null_count = sum(flag(isnotnull(name)) for name in source.ORDER_TIMESTAMPS)
    deduplicated = source.CHANGES.conform(changes).dropDuplicates(
        list(source.CHANGES.key)
    )
    parsed = silver.parse_order_timestamps(
        deduplicated.withColumn("time_texts", non_null_count)
    )
    return parsed.withColumn("bad_times", col("time_texts") - non_null_count).drop(
        "time_texts"
    )


def order_versions(changes: DataFrame) -> DataFrame:
    """Convert each raw change into a version of its silver order."""
    return ORDER_VERSIONS.conform(silver.clean_orders(changes))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the highest ``change_id`` for each order, regardless of arrival time."""
    return latest_per_key(versions, ORDER_VERSIONS.key, "change_id")


def split_by_ingestion_date(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into ``num_batches`` consecutive ``ingestion_date`` ranges with roughly equal row counts."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    ingestion_micros = epoch_micros("ingestion_date")
    boundaries = (
        changes.select(percentile_approx(ingestion_micros, quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_index = sum(
        (flag(ingestion_micros > boundary) for boundary in boundaries or ()), lit(0)
    )
    return [changes.filter(batch_index == i) for i in range(num_batches)]
