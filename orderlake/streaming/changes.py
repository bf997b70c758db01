"""Streams over the order change feed: bronze ingestion, current order state and stalled order detection."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.temporal import DAY, elapsed_micros, timestamp_ntz_literal
from orderlake.plans import bronze, silver, source
from orderlake.plans.changes import ORDER_VERSIONS, newest_versions, order_versions
from orderlake.plans.source import TIMESTAMP_TYPE
from orderlake.sources.lake import Lake
from orderlake.sources.merge_table import MergeTable
from orderlake.sources.scratch import cached
from orderlake.streaming.writers import create_checkpointed_writer, create_merge_writer
from orderlake.table import Table

LANDED_CHANGES = bronze.TABLES_BY_SOURCE[source.CHANGES]
TRACKED_ORDERS = replace(ORDER_VERSIONS, name="tracked_orders")
# An approved order is stalled unless it reaches one of RELEASE_STATUSES within HANDLING_LIMIT_HOURS.
RELEASE_STATUSES = ("shipped", "delivered", "canceled", "unavailable")
HANDLING_LIMIT_HOURS = 120

MILESTONES = Table(
    "order_milestones",
    {
        "order_id": "string",
        "approved_at": TIMESTAMP_TYPE,
        "released_at": TIMESTAMP_TYPE,
    },
    ("order_id",),
)
FEED_WATERMARK = Table("order_feed_clock", {"now": TIMESTAMP_TYPE})
# A flag is cleared by a tombstone: a later row with a null deadline.
STALLED_ORDERS = Table(
    "stalled_orders",
    {
        "order_id": "string",
        "approved_at": TIMESTAMP_TYPE,
        "deadline": TIMESTAMP_TYPE,
        "released_at": TIMESTAMP_TYPE,
        "batch": "bigint",
    },
    key=("order_id",),
    version="batch",
)


def land_changes(changes: DataFrame, lake: Lake) -> DataStreamWriter:
    """Idempotently append change events to the bronze table, partitioned by ingestion day.

    Events are deduplicated against the table itself, so no streaming state grows with the feed.
    """
    writer = create_checkpointed_writer(changes, lake, LANDED_CHANGES)
    return writer.foreachBatch(
        lambda batch_df, _: lake.bronze.append_new(LANDED_CHANGES, batch_df)
    )


def daily_intake(lake: Lake) -> DataFrame:
    """Count change events, distinct orders and events that arrived over 24 hours late, per ingestion day."""
    changes_by_day = lake.bronze.read(LANDED_CHANGES).groupBy(
        bronze.BY_INGESTION_DAY.name
    )
    return changes_by_day.agg(
        count("*").alias("change_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(elapsed_micros("changed_at", "ingestion_date") > DAY).alias(
            "late_changes"
        ),
    )


def _open_tracked_orders(lake: Lake) -> MergeTable:
    return lake.silver.stored(TRACKED_ORDERS, newest_versions)


def track_orders(changes: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert the latest change event for each order. Older events that arrive out of order have no effect."""
    return create_merge_writer(
        changes, lake, _open_tracked_orders(lake), order_versions
    )


def current_orders(lake: Lake) -> DataFrame:
    """Return the latest status and delivery metrics for each tracked order."""
    orders = _open_tracked_orders(lake).read()
    return orders.select(
        "order_id", "change_id", "order_status", "changed_at", *silver.DELIVERY_METRICS
    )


def watch_handling(changes: DataFrame, lake: Lake) -> DataStreamWriter:
    """Flag orders that were not released within ``HANDLING_LIMIT_HOURS`` of their approval.

    The watermark is the latest event time across all orders, so orders with no further events are flagged too.
    Each batch re-evaluates its own orders, which lets a late event clear a flag, and the orders whose
    deadline the watermark has just passed. Only changed flags are written.
    """
    milestones = lake.silver.stored(MILESTONES, _get_earliest_milestones)
    watermark_table = lake.silver.stored(FEED_WATERMARK)
    flags = lake.gold.stored(STALLED_ORDERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamps = batch_df.select("changed_at").unionByName(
            watermark_table.read(), allowMissingColumns=True
        )
        previous_watermark, watermark = timestamps.select(
            F.max("now"), F.max(coalesce("changed_at", "now"))
        ).first()
        if watermark is None or watermark_table.has(batch_id):
            return
        batch_milestones = _extract_milestones(batch_df)
        milestones.merge(batch_milestones, batch_id)
        newly_due = milestones.uncombined().filter(
            _is_past_deadline(watermark) & ~_is_past_deadline(previous_watermark)
        )
        with cached(
            batch_milestones.union(newly_due).select("order_id").distinct()
        ) as affected_orders:
            order_count = affected_orders.count()
            current_flags = _filter_active_flags(
                flags.lookup(affected_orders, "order_id", order_count)
            )
            desired_flags = _filter_overdue(
                milestones.lookup(affected_orders, "order_id", order_count), watermark
            )
            flags.merge(
                _diff_flags(current_flags, desired_flags).withColumn(
                    "batch", lit(batch_id)
                ),
                batch_id,
            )
        # Advance the watermark last, so a batch replayed after a crash finds the same orders due.
        watermark_table.replace(
            batch_df.sparkSession.range(1, numPartitions=1).select(
                timestamp_ntz_literal(watermark).alias("now")
            ),
            batch_id,
        )

    return create_checkpointed_writer(changes, lake, STALLED_ORDERS).foreachBatch(
        process_batch
    )


def stalled_orders(lake: Lake) -> DataFrame:
    """Return the orders currently flagged by ``watch_handling``."""
    return _filter_active_flags(lake.gold.stored(STALLED_ORDERS).read())


def _filter_active_flags(flags: DataFrame) -> DataFrame:
    return flags.filter(isnotnull("deadline")).drop("batch")


def _extract_milestones(changes: DataFrame) -> DataFrame:
    status = col("order_status")
    changed_at = col("changed_at")
    is_approval = status == "approved"
    is_release = status.isin(*RELEASE_STATUSES)
    return changes.filter(is_approval | is_release).select(
        "order_id",
        when(is_approval, changed_at).alias("approved_at"),
        when(is_release, changed_at).alias("released_at"),
    )


def _get_earliest_milestones(milestones: DataFrame) -> DataFrame:
    return milestones.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("approved_at", "released_at"))
    )


def _handling_limit() -> Column:
    return expr(f"INTERVAL {HANDLING_LIMIT_HOURS} HOURS")


def _is_past_deadline(watermark: datetime | None) -> Column:
    """Check whether the deadline has passed, as a predicate on ``approved_at`` that allows file skipping."""
    return (
        col("approved_at") < timestamp_ntz_literal(watermark) - _handling_limit()
        if watermark
        else lit(False)
    )


def _filter_overdue(milestones: DataFrame, watermark: datetime) -> DataFrame:
    past_deadline = milestones.filter(_is_past_deadline(watermark)).withColumn(
        "deadline", col("approved_at") + _handling_limit()
    )
    return past_deadline.filter(
        isnull("released_at") | (col("released_at") > col("deadline"))
    )


def _diff_flags(current_flags: DataFrame, desired_flags: DataFrame) -> DataFrame:
    """Return new or changed ``desired_flags``, plus a tombstone for each current flag that no longer applies."""
    details = struct("approved_at", "deadline", "released_at")
    joined = desired_flags.join(
        current_flags.select("order_id", details.alias("current")), "order_id", "full"
    )
    return joined.filter(~details.eqNullSafe(col("current")))
