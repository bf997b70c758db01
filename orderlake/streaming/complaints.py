"""Join late deliveries with negative reviews as they arrive, so customer support can follow up."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.temporal import DAY, elapsed_micros
from orderlake.operators.joins import prefilter_lookup
from orderlake.operators.keys import one_per_key
from orderlake.plans import silver, source
from orderlake.plans.source import DELIVERED_AT
from orderlake.shop import MAX_NEGATIVE_SCORE, MIN_SCORE
from orderlake.sources.lake import Lake, Layer
from orderlake.sources.merge_table import MergeTable
from orderlake.sources.scratch import cached
from orderlake.streaming.writers import create_checkpointed_writer
from orderlake.table import Table

# A review is attributed to a delivery if it was answered at most this many days before or after the delivery.
MAX_DAYS_APART = 14
_ANSWERED_AT = "review_answer_timestamp"
LATE_ORDERS = Table(
    "late_deliveries",
    silver.ORDERS.columns_named("order_id", DELIVERED_AT, "delay_diff_days"),
    source.ORDERS.key,
)
BAD_REVIEWS = Table(
    "bad_reviews",
    source.REVIEWS.columns_named(*source.REVIEWS.key, "review_score", _ANSWERED_AT),
    source.REVIEWS.key,
)
COMPLAINTS = Table(
    "late_order_complaints",
    {**BAD_REVIEWS.columns, "delay_diff_days": "int"},
    source.REVIEWS.key,
)


def pair_complaints(
    orders: DataFrame, reviews: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Idempotently append each match of a late order and a negative review, regardless of which arrives first.

    Either side can arrive arbitrarily late, so both are persisted in tables and each batch is joined with the
    stored rows for its orders. These are batch joins, so adaptive query execution can split skewed order keys.
    """
    is_negative = col("review_score").between(
        MIN_SCORE, MAX_NEGATIVE_SCORE
    ) & isnotnull(_ANSWERED_AT)
    events = LATE_ORDERS.conform(
        silver.clean_orders(orders).filter(col("is_delayed") == 1)
    ).unionByName(
        BAD_REVIEWS.conform(reviews.filter(is_negative)), allowMissingColumns=True
    )
    late_orders = _open_deduplicated_table(lake.silver, LATE_ORDERS)
    bad_reviews = _open_deduplicated_table(lake.silver, BAD_REVIEWS)
    complaints = _open_deduplicated_table(lake.gold, COMPLAINTS)
    join_keys = list(COMPLAINTS.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_events:
            event_count = distinct_events.count()
            new_orders = LATE_ORDERS.conform(
                distinct_events.filter(isnull("review_score"))
            )
            new_reviews = BAD_REVIEWS.conform(
                distinct_events.filter(isnotnull("review_score"))
            )
            late_orders.merge(new_orders, batch_id)
            bad_reviews.merge(new_reviews, batch_id)
            review_matches = new_reviews.join(
                prefilter_lookup(
                    late_orders.uncombined(), new_reviews, "order_id", event_count
                ),
                "order_id",
            )
            order_matches = prefilter_lookup(
                bad_reviews.uncombined(), new_orders, "order_id", event_count
            ).join(new_orders, "order_id")
            is_in_window = (
                F.abs(elapsed_micros(DELIVERED_AT, _ANSWERED_AT))
                <= MAX_DAYS_APART * DAY
            )
            existing = prefilter_lookup(
                complaints.uncombined(), distinct_events, "order_id", event_count
            )
            complaints.merge(
                review_matches.unionByName(order_matches)
                .filter(is_in_window)
                .join(existing, join_keys, "left_anti"),
                batch_id,
            )

    return create_checkpointed_writer(events, lake, COMPLAINTS).foreachBatch(
        process_batch
    )


def late_order_complaints(lake: Lake) -> DataFrame:
    """Return the order-review matches written by ``pair_complaints`` so far."""
    return _open_deduplicated_table(lake.gold, COMPLAINTS).uncombined()


def _open_deduplicated_table(layer: Layer, table: Table) -> MergeTable:
    return layer.stored(table, partial(one_per_key, key=table.key))
